"""Lookups that survive being stopped: a ledger of every attempt.

The ledger is a folder of Parquet files, one row per attempt.  Keys are looked
up in chunks, and each chunk's outcomes are added before the next one starts.
A run that was stopped goes on from the ledger: keys with a record and keys
whose attempts are used up are never looked up again, and an attempt whose
outcome was not stored is repeated under its old number.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.stages import materialize

ATTEMPT = "key string, attempt int, payload string, error string"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All attempts so far; none if the ledger does not exist yet."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], ATTEMPT)
    return spark.read.schema(ATTEMPT).parquet(path)


def outcomes(ledger: DataFrame) -> DataFrame:
    """``key, attempts, payload``: the attempts made and the record, if one came."""
    return ledger.groupBy("key").agg(F.max("attempt").alias("attempts"), F.max("payload").alias("payload"))


def _attempts(fetch: Callable[..., str | None], pause_seconds: float):
    def run(batches):
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                payload = error = None
                try:
                    payload = fetch(**request)
                    error = None if payload is not None else "not found"
                except Exception as exc:  # a failed lookup is recorded, not fatal
                    error = f"{type(exc).__name__}: {exc}"
                rows.append((request["key"], request["attempt"], payload, error))
                time.sleep(pause_seconds)
            yield pd.DataFrame(rows, columns=["key", "attempt", "payload", "error"])
    return run


def fetch_missing(requests: DataFrame, fetch: Callable[..., str | None], ledger_path: str,
                  max_attempts: int = 3, calls_per_second: float | None = None, tasks: int = 8,
                  chunk_keys: int = 100_000, retry_pause_seconds: float = 0.0) -> DataFrame:
    """Look up every key that has no record yet; ``key, attempts, payload`` per key.

    ``requests`` has one row per ``key``.  ``fetch(key, attempt, ...)`` returns a
    record's JSON text, or fails by returning None or raising; further columns
    of ``requests`` are passed to it by name.  A failed key is tried again after
    all others, up to ``max_attempts``, with a pause that doubles each time.

    At most ``tasks`` tasks call at once, each at its share of
    ``calls_per_second``, so all calls together keep to that limit.  A stopped
    run loses at most one chunk of ``chunk_keys`` outcomes.
    """
    spark = requests.sparkSession
    pause = tasks / calls_per_second if calls_per_second else 0.0
    requests = materialize(requests.where(F.col("key").isNotNull()), "requests")
    retry = 0
    while True:
        done = outcomes(read_ledger(spark, ledger_path))
        left = (requests.join(done, "key", "left").where("payload is null")
                .withColumn("attempt", F.coalesce("attempts", F.lit(0)) + 1)
                .where(F.col("attempt") <= max_attempts).drop("attempts", "payload"))
        left = materialize(left, "unfinished")
        chunks = math.ceil(left.count() / chunk_keys)
        if not chunks:
            return requests.select("key").join(done, "key", "left").withColumn(
                "attempts", F.coalesce("attempts", F.lit(0)))
        if retry:
            time.sleep(retry_pause_seconds * 2 ** (retry - 1))
        for chunk in range(chunks):
            due = left.where(F.pmod(F.xxhash64("key"), F.lit(chunks)) == chunk)
            (due.repartition(tasks, "key").mapInPandas(_attempts(fetch, pause), ATTEMPT)
             .write.mode("append").parquet(ledger_path))
        retry += 1


def fetched_records(found: DataFrame, schema: T.StructType) -> DataFrame:
    """The records that came, parsed with ``schema`` and stamped with their key."""
    parsed = found.where("payload is not null").select("key", F.from_json("payload", schema).alias("rec"))
    return parsed.select("key", *[F.col(f"rec.`{f.name}`") for f in schema.fields if f.name != "key"])
