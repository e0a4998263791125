"""Large steps are dealt into parts by size, however few parts the session asks for."""

import pytest
from pyspark.sql import functions as F
from kassa.sources.stages import reusable_stage

ASKED = 2
SETTINGS = {"spark.sql.shuffle.partitions": str(ASKED),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


@pytest.fixture
def shuffled(spark):
    """Makes rows that Spark must shuffle, in a session that asks for few parts of any size."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}

    def make(*_, **__):
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        return spark.range(20_000).groupBy("id").agg(F.lit("x").alias("item_type"))
    yield make
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stored_stage(spark, shuffled, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/input")
    stored = reusable_stage(spark, "small_parts", [f"{tmp_path}/input"], shuffled)
    assert len(stored.inputFiles()) > ASKED
    assert stored.count() == 20_000
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
