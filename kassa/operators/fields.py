"""Every field of the landed API responses, declared in ``kassa.schemas`` or not."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.sources.stages import materialize

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def _typed_paths(body: str):
    """The path and type of every value in a JSON text; the whole has no path."""
    left = [(None, json.loads(body, parse_int=float))]
    while left:
        path, value = left.pop()
        yield path, TYPES[type(value)]
        if isinstance(value, dict):
            left.extend((name if path is None else f"{path}.{name}", v) for name, v in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[]", v) for v in value)


def _count_paths(batches):
    for pdf in batches:
        for run_id, rows in pdf.groupby("run_id"):
            counts = Counter(found for body in rows["body"] for found in _typed_paths(body))
            # JSON can escape half a surrogate pair, which UTF-8 cannot hold.
            yield pd.DataFrame(
                [(run_id, rows["landed"].min(), path and path.encode("utf-8", "replace").decode(), kind, n)
                 for (path, kind), n in counts.items()],
                columns=["run_id", "landed", "path", "type", "values"])


def field_report(log: DataFrame) -> DataFrame:
    """``run_id, path, type, values, is_new`` of every value in a log's bodies.

    A path joins field names by dots and adds ``[]`` for each list entered, as
    in ``receipts[].key``.  ``values`` counts the run's values with this path
    and type, in repeated rows too.  ``is_new`` tells that no earlier run has
    them; runs are ordered by their first valid row.  Rows that are not one
    JSON object are left out.
    """
    valid = log.where(is_json_object(F.col("body"))).select(
        "run_id", F.unix_micros("fetched_at").alias("landed"), "body")
    found = materialize(
        valid.mapInPandas(_count_paths, "run_id long, landed long, path string, type string, values long")
        .groupBy("run_id", "path", "type").agg(F.sum("values").alias("values"), F.min("landed").alias("landed")),
        "log-fields")
    runs = found.where("path is null").select("run_id", F.struct("landed", "run_id").alias("run"))
    fields = found.where("path is not null").drop("landed").join(runs, "run_id")
    first = fields.groupBy("path", "type").agg(F.min("run").alias("first"))
    return fields.join(first, ["path", "type"]).select(
        "run_id", "path", "type", "values", (F.col("run") == F.col("first")).alias("is_new"))


def receipt_fields(page_log: DataFrame) -> DataFrame:
    """``key, fields``: all that the API listed of a receipt, as a variant.

    Fields come from the same listing as those of the receipts table: the
    earliest one.  ``variant_get(fields, '$.name', 'string')`` reads any field.
    """
    pages = page_log.where(is_json_object(F.col("body")))
    listed = F.try_variant_get(F.try_parse_json("body"), "$.receipts", "array<variant>")
    listings = pages.select("fetched_at", "run_id", "page_num", F.posexplode(listed).alias("pos", "fields"))
    order = F.struct("fetched_at", "run_id", "page_num", "pos")
    return (listings.withColumn("key", F.try_variant_get("fields", "$.key", "string"))
            .where(F.col("key").isNotNull())
            .groupBy("key").agg(F.min_by("fields", order).alias("fields")))
