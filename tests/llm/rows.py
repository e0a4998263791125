"""Small tables of awkward documents, made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, spans string, row string"


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Documents with the given texts, columns whose names clash with those
    that operators use, and nulls in all of them now and then."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def scrambled(pieces: list[str], count: int, longest: int = 25, seed: int = 5) -> list[str]:
    """Texts of random pieces, the same ones each time."""
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(0, longest))) for _ in range(count)]
