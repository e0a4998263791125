"""All stages of the corpus pipeline on a small awkward table."""

import pytest

import corpus_pipeline
from tests.llm.rows import documents

WORDS = ("river stone window carry bright morning letter garden quiet hammer yellow station follow market "
         "silver basket autumn writer corner travel").split()


def prose(seed: int, length: int = 120) -> str:
    """Made-up sentences that repeat no three words."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 20]}{seed}{i}" for i in range(length)) + "."


@pytest.fixture
def tables(spark, tmp_path):
    quiz = "which twelve coloured pebbles did the old ferryman count before the bridge finally opened"
    texts = [prose(0), prose(0), None, "", "too short", prose(1) + " " + quiz, prose(2) + " write to me@example.com",
             prose(3) + " password = hunter2222secret ok", prose(4, 9_000)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in (0, 5, 6, 7, 8)), 0) for i in range(9)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", quiz), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_hand_on_what_they_keep(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality_rules"]) == {0, 1, 5, 6, 7, 8}
    assert len(kept["near_duplicates"]) == 5 and not {0, 1} <= set(kept["near_duplicates"])
    assert set(kept["decontamination"]) == set(kept["near_duplicates"]) - {5}
    masked = kept["personal_data"]
    assert masked[6].endswith("write to [EMAIL]") and masked[7].endswith("[SECRET] ok") and masked[8] == prose(4, 9_000)


def test_whole_run(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p["doc_id"] for p in pieces} in ({0, 6, 7, 8}, {1, 6, 7, 8})
