"""Receipt-level operators over the landed API logs.

All of them start from the *valid* rows (see ``kassa.sources.logs``).
Per-key choices ("the earliest listing", "the latest record") are single
``min``/``max`` aggregates over a struct whose leading fields are the
ordering, so Spark combines them map-side before the shuffle and no key's
rows are ever gathered into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.schemas import FISCAL_BODY
from kassa.sources.logs import valid_fiscal, valid_pages

RECEIPT_FIELDS = ["key", "brand_id", "created_date", "inn", "kkt_owner", "total_sum"]


def _receipt_columns(r: F.Column) -> list[F.Column]:
    return [
        r["key"].alias("key"),
        r["brandId"].alias("brand_id"),
        r["createdDate"].alias("created_date"),
        r["inn"].alias("inn"),
        r["kktOwner"].alias("kkt_owner"),
        r["totalSum"].alias("total_sum"),
    ]


def flatten_receipts(page_log: DataFrame) -> DataFrame:
    """One row per listed receipt, with the page it came from.

    A valid page whose receipts list is empty, null or absent gives one row
    of null receipt fields.
    """
    pages = valid_pages(page_log)
    exploded = pages.select("run_id", "page_num", F.col("page.hasMore").alias("has_more"),
                            F.explode_outer("page.receipts").alias("r"))
    return exploded.select("run_id", "page_num", *_receipt_columns(F.col("r")), "has_more")


def listings(page_log: DataFrame) -> DataFrame:
    """Every listing with a non-null key, with its page's fetch order.

    ``pos`` is the 0-based position in the page's receipts list.
    """
    pages = valid_pages(page_log)
    exploded = pages.select("run_id", "page_num", "fetched_at",
                            F.posexplode("page.receipts").alias("pos", "r"))
    return (exploded.select("run_id", "page_num", "fetched_at", "pos",
                            *_receipt_columns(F.col("r")))
            .where(F.col("key").isNotNull()))


def land_receipts(page_log: DataFrame) -> DataFrame:
    """The receipts table: one row per distinct non-null key.

    Fields come from the key's listing in the earliest-fetched row (ties by
    lowest run_id, page_num, list position); ``listings`` counts every
    listing of the key, verbatim repeated rows included.
    """
    ls = listings(page_log)
    first = F.min(F.struct("fetched_at", "run_id", "page_num", "pos",
                           *RECEIPT_FIELDS[1:])).alias("first")
    agg = ls.groupBy("key").agg(first, F.count(F.lit(1)).alias("listings"))
    return agg.select(
        "key",
        *[F.col(f"first.{c}").alias(c) for c in RECEIPT_FIELDS[1:]],
        F.col("first.fetched_at").alias("first_fetched_at"),
        "listings",
    )


def flatten_brands(page_log: DataFrame) -> DataFrame:
    """One row per brand mention; an empty or missing list gives one null row."""
    pages = valid_pages(page_log)
    exploded = pages.select("run_id", "page_num", F.explode_outer("page.brands").alias("b"))
    return exploded.select("run_id", "page_num", F.col("b.id").alias("brand_id"),
                           F.col("b.name").alias("name"),
                           F.col("b.description").alias("description"))


def brand_mentions(page_log: DataFrame) -> DataFrame:
    """Brand mentions with a non-null id."""
    return flatten_brands(page_log).where(F.col("brand_id").isNotNull())


def dedupe_brands(page_log: DataFrame) -> DataFrame:
    """The brand dimension: one row per brand id.

    The kept entry is the smallest ``(name, description)``, code-point order,
    null first; spelling variants are not merged.
    """
    smallest = F.min(F.struct("name", "description")).alias("b")
    return (brand_mentions(page_log).groupBy("brand_id").agg(smallest)
            .select("brand_id", "b.name", "b.description"))


def items_struct(items: F.Column) -> F.Column:
    """Reduce fiscal items to ``name, price, quantity``; null stays null."""
    return F.transform(items, lambda x: F.struct(
        x["name"].alias("name"),
        x["price"].cast("double").alias("price"),
        x["quantity"].cast("double").alias("quantity")))


def current_fiscal(fiscal_log: DataFrame) -> DataFrame:
    """Per key, the current fiscal record, fully parsed as ``rec``.

    The record is the valid row with the latest ``fetched_at`` (ties by the
    greatest run_id, then the greatest body text); ``records`` counts all
    valid rows of the key.  Only the winning body is re-parsed, so the
    shuffle carries one raw text per key and partition.
    """
    rows = valid_fiscal(fiscal_log).select(
        F.col("record.key").alias("key"), "fetched_at", "run_id", "body")
    latest = F.max(F.struct("fetched_at", "run_id", "body")).alias("latest")
    agg = rows.groupBy("key").agg(latest, F.count(F.lit(1)).alias("records"))
    return agg.select("key", F.col("latest.fetched_at").alias("fetched_at"),
                      F.from_json("latest.body", FISCAL_BODY).alias("rec"), "records")


def land_fiscal(fiscal_log: DataFrame) -> DataFrame:
    """The fiscal table: one current record per key (see ``current_fiscal``),
    items reduced to name, price and quantity."""
    return current_fiscal(fiscal_log).select(
        "key", "fetched_at",
        F.col("rec.dateTime").alias("date_time"),
        F.col("rec.totalSum").alias("total_sum"),
        items_struct(F.col("rec.items")).alias("items"),
        "records",
    )


def fiscal_records(fiscal_log: DataFrame) -> DataFrame:
    """Every valid fiscal row as ``key, run_id, fetched_at, body, record``."""
    return valid_fiscal(fiscal_log).select(
        F.col("record.key").alias("key"), "run_id", "fetched_at", "body", "record")


def explode_items(fiscal_log: DataFrame) -> DataFrame:
    """One row per purchased item of every valid fiscal row.

    Items null, absent or empty give one row with null position and fields.
    """
    recs = fiscal_records(fiscal_log)
    exploded = recs.select("key", F.posexplode_outer("record.items").alias("position", "it"))
    return exploded.select(
        "key", F.col("position").cast("int").alias("position"),
        F.col("it.name").alias("name"),
        F.col("it.price").alias("price"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.sum").alias("line_sum"),
    )


def receipt_keys_to_fetch(page_log: DataFrame, fiscal_log: DataFrame) -> DataFrame:
    """Distinct listed keys that no valid fiscal row carries yet."""
    listed = listings(page_log).select("key").distinct()
    fetched = fiscal_records(fiscal_log).select("key")
    return listed.join(fetched, "key", "left_anti")
