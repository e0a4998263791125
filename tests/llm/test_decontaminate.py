import re

import pytest

from corpus_pipeline import keep_unleaked_documents
from kassa.llm.decontaminate import decontaminate, find_contamination
from tests.llm.rows import by_id, documents, scrambled

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window: int) -> tuple:
    found, hit, seen = words(text), set(), set()
    for item, passage in items:
        wanted = words(passage)
        n = min(window, len(wanted))
        for i in range(len(wanted) - n + 1 if n else 0):
            for j in range(len(found) - n + 1):
                if found[j:j + n] == wanted[i:i + n]:
                    hit.update(range(j, j + n))
                    if item is not None:
                        seen.add(str(item))
    return len(found), len(hit), sorted(seen)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_same_hits_as_comparing_all_windows(spark, block_bytes):
    texts = [None, "", *scrambled(["a ", "B ", "b-", "c\n", "é ", "7 ", "!"], 60, 40), "a b a b " * 3000]
    items = [(10, "a b a c é"), (9, "B c"), (9, "7 7 a"), (None, "c c"), (3, None), (4, "!!"), (5, "b a é a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(find_contamination(documents(spark, texts), benchmark, window=4, block_bytes=block_bytes))
    for i, text in enumerate(texts[:-1]):
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == expected(text, items, 4), text


def test_pipeline_keeps_documents_with_short_answers(spark, tmp_path):
    items = [(1, "Paris"), (2, "Which river flows through Paris?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, ["We met in Paris.", "Quiz: which river flows through Paris? The Seine"])
    assert sorted(by_id(keep_unleaked_documents(spark, docs, str(tmp_path)))) == [0]


def test_dropping_and_cutting(spark):
    docs = documents(spark, [None, "keep this", "one Two, three! more", "one two"])
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    dropped = decontaminate(docs, benchmark, window=3)
    assert dropped.columns == docs.columns
    assert sorted(by_id(dropped)) == [0, 1, 3]
    assert by_id(decontaminate(docs, benchmark, cut=True, window=3))[2]["text"] == "! more"
    assert decontaminate(docs, benchmark.limit(0)).count() == 4
    assert decontaminate(docs.limit(0), benchmark).count() == 0
