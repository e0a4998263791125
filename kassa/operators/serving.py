"""Serving landed receipts: filtering, full records, text search, paging.

Search results are ordered by a distributed top-k (``orderBy`` + ``limit``):
only ``offset + limit`` rows are ever ranked.  Pages of all receipts are read
from a table that is stored in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.timestamps import parse_iso_local
from kassa.operators.joins import lookup_join
from kassa.operators.numbering import number_rows


#: Parts of the table of receipt details; a lookup reads those of its keys.
KEY_BUCKETS = 32
#: Receipts in each part of the table from which pages are read.
RANKS = 1_000_000


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def month_number(day: Column) -> Column:
    """Months since the year 0, by which landed receipts are stored."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def by_month(receipts: DataFrame) -> DataFrame:
    """Receipts with the ``month`` they were created in."""
    return receipts.withColumn("month", month_number(parse_iso_local(F.col("created_date"), "createdDate")))


def by_key(details: DataFrame) -> DataFrame:
    """Receipt details with the ``bucket`` that their key falls in."""
    return details.withColumn("bucket", key_bucket(F.col("key"))).repartition("bucket")


def only_in_buckets(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of a table stored by ``bucket``, from the files of wanted buckets
    alone.  There are few buckets, however many rows are wanted."""
    return stored.where(F.col("bucket").isin([r["bucket"] for r in wanted.select("bucket").distinct().collect()]))


def key_bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def filter_receipts(receipts: DataFrame, date_from: str | dt.date | None = None,
                    date_to: str | dt.date | None = None, inn: str | None = None,
                    kkt_owner: str | None = None) -> DataFrame:
    """Receipts created within ``[date_from, date_to]`` (calendar dates,
    inclusive), by exact seller tax id and till owner.  A null or empty
    parameter applies no filter; a null field fails any filter on it.

    If ``receipts`` are stored by ``month``, only the range's months are read.
    """
    day = F.to_date(parse_iso_local(F.col("created_date"), "createdDate"))
    cond = F.lit(True)
    stored_by_month = "month" in receipts.columns
    for limit, within in ((date_from, Column.__ge__), (date_to, Column.__le__)):
        if not _blank(limit):
            limit = F.lit(str(limit)).cast("date")
            cond = cond & within(day, limit)
            if stored_by_month:
                receipts = receipts.where(within(F.col("month"), month_number(limit)))
    if not _blank(inn):
        cond = cond & (F.col("inn") == F.lit(inn))
    if not _blank(kkt_owner):
        cond = cond & (F.col("kkt_owner") == F.lit(kkt_owner))
    return receipts.where(F.coalesce(cond, F.lit(False))).drop("month")


def receipt_details(receipts: DataFrame, brands: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Every landed receipt with its brand and current fiscal items."""
    with_brand = lookup_join(receipts, brands.select(
        "brand_id", F.col("name").alias("brand_name"), F.col("description").alias("brand_type")),
        "brand_id", "left")
    joined = with_brand.join(fiscal.select("key", "items", F.lit(True).alias("_has")), "key", "left")
    return joined.select(
        "key", parse_iso_local(F.col("created_date"), "createdDate").alias("created_at"),
        "brand_id", "brand_name", "brand_type", "inn", "kkt_owner", "total_sum", "items",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_fiscal"))


def receipts_by_id(details: DataFrame, ids: DataFrame) -> DataFrame:
    """Details of the receipts that ``ids`` (column ``receipt_id``) names, from
    details stored ``by_key``.

    One row per distinct non-null id, compared exactly; ``found`` is false and
    all details are null where no such receipt exists.
    """
    asked = ids.select("receipt_id").where(F.col("receipt_id").isNotNull()).distinct()
    keys = asked.select(F.col("receipt_id").alias("key"), key_bucket(F.col("receipt_id")).alias("bucket"))
    found = (only_in_buckets(details, keys).join(keys, ["bucket", "key"], "left_semi").drop("bucket")
             .withColumnRenamed("key", "receipt_id").withColumn("found", F.lit(True)))
    return asked.join(found, "receipt_id", "left").select(
        "receipt_id", F.coalesce("found", F.lit(False)).alias("found"),
        *[c for c in found.columns if c not in ("receipt_id", "found")])


def _newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("key").asc()]


def page_of_newest(rows: DataFrame, offset: int, limit: int, first_position: int) -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` in the order of creation, newest
    first, with their ``position``."""
    top = rows.orderBy(*_newest_first()).limit(offset + limit)
    pos = F.row_number().over(Window.orderBy(*_newest_first())) - 1 + first_position
    return top.select(pos.cast("int").alias("position"), "*").where(
        F.col("position") >= offset + first_position)


def search_receipts(details: DataFrame, query: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Receipts whose brand, till owner or any item name contains ``query``,
    case-insensitively (full Unicode lower-casing, no other folding);
    newest first, 1-based positions ``offset+1 .. offset+limit``."""
    q = F.lit(query.lower())
    hit = (F.coalesce(F.lower("brand_name").contains(q), F.lit(False))
           | F.coalesce(F.lower("kkt_owner").contains(q), F.lit(False))
           | F.coalesce(F.exists("items", lambda x: F.lower(x["name"]).contains(q)), F.lit(False)))
    matches = details.where(hit).select("key", "created_at", "brand_name")
    return page_of_newest(matches, offset, limit, 1).select("position", "key", "created_at", "brand_name")


def by_rank(receipts: DataFrame) -> DataFrame:
    """Receipts newest first, with their 0-based ``position`` and the ``part``
    of ``RANKS`` positions that it falls in."""
    rows = receipts.select("key", parse_iso_local(F.col("created_date"), "createdDate").alias("created_at"))
    return number_rows(rows, _newest_first(), "position").withColumn("part", F.floor(F.col("position") / RANKS))


def page_receipts(ranked: DataFrame, page_num: int = 0, limit: int = 10) -> DataFrame:
    """One page of receipts stored ``by_rank``; 0-based positions and has_more.

    However deep the page, only the parts that hold it are read.
    """
    first, after = page_num * limit, (page_num + 1) * limit
    rows = ranked.where(F.col("part").between(first // RANKS, after // RANKS)
                        & F.col("position").between(first, after))
    # One row more than the page tells whether others follow.
    has_more = F.max("position").over(Window.partitionBy()) == after
    return rows.select(F.col("position").cast("int").alias("position"), "key", "created_at",
                       has_more.alias("has_more")).where(F.col("position") < after)
