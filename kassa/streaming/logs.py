"""Stream sources, quarantine and running a stream to its end.

Stream progress (which input files each batch covers) lives in the query's
checkpoint folder below the shared work root, so a restarted job resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FISCAL_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder (or file) of Parquet log rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write rows of one micro-batch as partition ``batch_id``; a replay of the
    same batch overwrites it with the same rows."""
    df.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
