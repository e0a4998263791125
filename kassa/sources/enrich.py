"""Enrichment by key through a caller-supplied lookup.

``enrich_by_key`` calls ``fetch(key) -> str | None`` (the record's JSON text,
or None when the lookup failed) for every key, inside executor tasks: keys
are spread over partitions and each task sends its keys through ``fetch``
in Arrow batches, optionally pausing between calls to respect a remote
rate limit.  A failing key records its error and the run goes on.  The
result is written once before splitting off failures, so no key is looked up
twice for one run.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.stages import stage

LOOKUP = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _lookup_batches(fetch: Callable[[str], str | None], pause_seconds: float):
    def run(batches):
        for pdf in batches:
            payloads, errors = [], []
            for key in pdf["key"]:
                try:
                    body = fetch(key)
                    payloads.append(body)
                    errors.append(None if body is not None else "not found")
                except Exception as exc:  # a failed lookup is recorded, not fatal
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield pd.DataFrame({"key": pdf["key"], "payload": payloads, "error": errors})
    return run


def lookup_keys(keys: DataFrame, fetch: Callable[[str], str | None],
                pause_seconds: float = 0.0, partitions: int | None = None) -> DataFrame:
    """``key, payload, error`` for every distinct non-null key."""
    distinct = keys.select("key").where(F.col("key").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "key")
    return distinct.mapInPandas(_lookup_batches(fetch, pause_seconds), LOOKUP)


def enrich_by_key(keys: DataFrame, fetch: Callable[[str], str | None], schema: T.StructType,
                  stage_path: str, pause_seconds: float = 0.0) -> DataFrame:
    """Look up each key, stamp the key on the parsed record, skip failures.

    All lookups, failed ones included, are staged at ``stage_path`` first;
    the returned rows are the successful ones, parsed with ``schema`` and
    carrying ``key`` (the looked-up key wins over any key in the payload).
    """
    looked_up = stage(lookup_keys(keys, fetch, pause_seconds), stage_path)
    ok = looked_up.where(F.col("error").isNull() & F.col("payload").isNotNull())
    parsed = ok.select("key", F.from_json("payload", schema).alias("rec"))
    fields = [F.col(f"rec.`{f.name}`").alias(f.name) for f in schema.fields if f.name != "key"]
    return parsed.select(*fields, "key")
