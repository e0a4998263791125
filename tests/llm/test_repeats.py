from collections import Counter

from kassa.llm.repeats import COVER, PERIOD, remove_repeats
from tests.llm.rows import by_id, documents, scrambled


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def expected(texts: list, length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    found = []
    for t in data:
        gone = {j for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1 for j in range(i, i + length)}
        found.append((len(t), len(gone), bytes(c for j, c in enumerate(t) if j not in gone)))
    return found


def test_same_bytes_as_comparing_all_strings(spark):
    texts = [None, "", *scrambled(["ab", "ba", "c", "é", "x y ", "aaaa"], 120, 60)]
    texts += texts[5:9] + [texts[6][7:40] + "tail", "z" * 3000]
    for length, period, cover, passes in [(12, 7, [1, 2, 4], 2), (30, 13, [0, 1, 3, 9], 1)]:
        found = by_id(remove_repeats(documents(spark, texts), length, period, cover, passes))
        for i, wanted in enumerate(expected(texts, length)):
            r = found[i]
            assert (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"])) == wanted, texts[i]


def test_long_texts_and_empty_tables(spark):
    unique = "".join(f"{i} " for i in range(400_000))
    docs = documents(spark, [unique + "end", "short", "begin" + unique[1000:1500]])
    found = by_id(remove_repeats(docs))
    assert [(s["start"], s["end"]) for s in found[0]["removed"]] == [(1000, 1500)]
    assert bytes(found[2]["kept"]) == b"begin"
    assert remove_repeats(docs.limit(0)).count() == 0
