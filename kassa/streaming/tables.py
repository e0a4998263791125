"""Keyed tables that micro-batches update in place.

A table is a folder of Parquet partitions, one per hash bucket of its key.  A
batch rewrites only the buckets that hold its keys: their old rows and the
batch's rows merge into a pending table, which then replaces these buckets.

A stopped job repeats its last batch.  If that batch's pending table is
complete, it is put in place again instead of merging twice, so nothing is
lost or counted double.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64


def _path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return fs.exists(hpath)


@dataclass
class KeyedTable:
    """One row per ``key``; ``merge`` gives the aggregates that join its versions.

    ``schema`` names the key, the merged columns and ``batch_id``, the last
    batch that changed the row.  Only one stream may write to a table: a batch
    that it repeats puts back the buckets as they were after that batch.
    Choose ``buckets`` so that one fits a task.
    """

    path: str
    key: str
    schema: T.StructType
    merge: Callable[[], list[Column]]
    buckets: int = BUCKETS
    _written: list[str] = field(default_factory=list)

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        if not _exists(spark, path):
            return spark.createDataFrame([], self._stored())
        return spark.read.schema(self._stored()).parquet(path)

    def _stored(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, f"{self.path}/rows").drop("bucket")

    def pending(self, batch_id: int) -> str:
        return f"{self.path}/pending/{batch_id}"

    def prepare(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` with the buckets they touch, beside the table."""
        spark = rows.sparkSession
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
               .withColumn("bucket", bucket).persist())
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        old = self._load(spark, f"{self.path}/rows").where(F.col("bucket").isin(touched))
        merged = (old.unionByName(new).repartition("bucket").groupBy("bucket", self.key)
                  .agg(*self.merge(), F.max("batch_id").alias("batch_id")))
        merged.write.mode("overwrite").partitionBy("bucket").parquet(self.pending(batch_id))
        new.unpersist()

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch into the table and return the rows it changed."""
        spark = rows.sparkSession
        if not _exists(spark, f"{self.pending(batch_id)}/_SUCCESS"):
            self.prepare(rows, batch_id)
            # A new batch proves that the one before it will not be repeated.
            for path in self._written:
                hpath, fs = _path(spark, path)
                fs.delete(hpath, True)
            self._written[:] = [self.pending(batch_id)]
        pending = self._load(spark, self.pending(batch_id))
        (pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.path}/rows"))
        return pending.where(F.col("batch_id") == batch_id).drop("bucket")
