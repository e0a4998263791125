"""Erasing receipts from the raw logs, all other content left as it was."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.json import is_json_object
from kassa.schemas import FISCAL_BODY, PAGE_BODY
from kassa.sources.stages import materialize

SPACE = re.compile(r"[ \t\r\n]*")


def cut_receipts(body: str, gone: set[int]) -> str:
    """A page's text without the receipts at the positions ``gone``.

    The text around them is copied, not written anew, so numbers and unknown
    fields stay as the API sent them.
    """
    decode = json.JSONDecoder(parse_int=float).raw_decode

    def past(at: int, marks: str) -> int:
        """The next place after spaces and one of ``marks``, if it comes next."""
        at = SPACE.match(body, at).end()
        return SPACE.match(body, at + 1).end() if body[at] in marks else at

    name, at = decode(body, past(0, "{"))
    while name != "receipts":
        _, at = decode(body, past(at, ":"))
        name, at = decode(body, past(at, ","))
    at = past(past(at, ":"), "[")
    start, position, kept = at, 0, []
    while body[at] != "]":
        _, end = decode(body, at)
        if position not in gone:
            kept.append(body[at:end])
        position, at = position + 1, past(end, ",")
    return body[:start] + ",".join(kept) + body[at:]


@F.pandas_udf(T.StringType())
def _cut(bodies: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([cut_receipts(body, set(at)) for body, at in zip(bodies, gone)])


def erase_from_pages(page_log: DataFrame, ids: DataFrame) -> DataFrame:
    """``run_id, page_num, fetched_at, erased, keys, body`` of every valid page,
    without the receipts whose ``key`` is in ``ids``.

    ``erased`` counts them and ``keys`` lists those left.  Rows that are not one
    JSON object go, as nobody can tell whose they are.
    """
    valid = page_log.where(is_json_object(F.col("body"))).select(
        F.monotonically_increasing_id().alias("row"), "run_id", "page_num", "fetched_at", "body",
        F.transform(F.from_json("body", PAGE_BODY)["receipts"], lambda r: r["key"]).alias("keys"))
    pages = materialize(valid, "pages")
    found = (pages.select("row", F.posexplode("keys").alias("at", "key")).join(ids, "key", "left_semi")
             .groupBy("row").agg(F.collect_set("at").alias("gone")))
    marked = pages.join(found, "row", "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    hit = F.size("gone") > 0
    # Python reads only the pages that change.
    changed = marked.where(hit).withColumn("body", _cut("body", "gone"))
    return changed.unionByName(marked.where(~hit)).select(
        "run_id", "page_num", "fetched_at", F.size("gone").cast("long").alias("erased"),
        F.filter("keys", lambda _, at: ~F.array_contains("gone", at)).alias("keys"), "body")


def erase_from_fiscal(fiscal_log: DataFrame, ids: DataFrame) -> DataFrame:
    """``run_id, fetched_at, keys, body`` of every valid fiscal row whose key is not in ``ids``."""
    rows = fiscal_log.where(is_json_object(F.col("body"))).select(
        "run_id", "fetched_at", "body", F.from_json("body", FISCAL_BODY)["key"].alias("key"))
    return rows.join(ids, "key", "left_anti").select("run_id", "fetched_at", F.array("key").alias("keys"), "body")
