import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kassa.llm import packs as P
from tests.llm.rows import documents


def test_few_packs_are_read_or_joined_at_once(spark, monkeypatch):
    monkeypatch.setattr(P, "PACK_BYTES", 10)
    packs = P.gather(documents(spark, [f"text number {i}" for i in range(100)]).coalesce(1))
    groups = [file.metadata.row_group(i).num_rows for path in packs.inputFiles()
              for file in [pq.ParquetFile(path.removeprefix("file://"))] for i in range(file.num_row_groups)]
    assert sum(groups) == 100 and max(groups) <= P.PACKS_AT_ONCE
    sums = packs.select("pack", F.lit(0).cast("long").alias("range"), F.lit(b"12345678").alias("sums"))
    joined = P.with_sums(packs, {"sums": sums})
    assert joined.rdd.getNumPartitions() >= 100 / P.PACKS_AT_ONCE
    assert joined.where(F.size("sums") == 1).count() == 100
