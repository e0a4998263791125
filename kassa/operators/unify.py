"""Mapping both receipt sources onto the unified line-item schema.

Unified columns: ``timestamp, brand_name, brand_type, item, item_price,
item_quantity, item_type, total`` (see ``kassa.schemas.LINE``).  API lines
carry brand and item but no category or total; CSV lines carry the shop as
the brand, a category and the check total repeated on each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.timestamps import parse_export_datetime, parse_iso_local
from kassa.operators.joins import lookup_join
from kassa.operators.numbering import number_rows
from kassa.operators.receipts import (dedupe_brands, fiscal_records, items_struct,
                                      land_fiscal, land_receipts, listings)
from kassa.schemas import LINE_COLUMNS


def _api_lines(receipts: DataFrame, brands: DataFrame, fiscal: DataFrame) -> DataFrame:
    """receipts(key, brand_id, created_date) x brands(brand_id, name,
    description) x fiscal(key, items) to unified lines."""
    branded = lookup_join(receipts.select("key", "brand_id", "created_date"),
                          brands.select("brand_id", F.col("name").alias("brand_name"),
                                        F.col("description").alias("brand_type")),
                          "brand_id", "inner")
    return item_lines(branded.join(fiscal.select("key", "items"), "key", "inner"))


def item_lines(purchases: DataFrame) -> DataFrame:
    """Unified lines of receipts with their brand and ``items``."""
    exploded = purchases.select("created_date", "brand_name", "brand_type",
                                F.explode_outer("items").alias("it"))
    return exploded.select(
        parse_iso_local(F.col("created_date"), "createdDate").alias("timestamp"),
        "brand_name", "brand_type",
        F.col("it.name").alias("item"),
        F.col("it.price").cast("double").alias("item_price"),
        F.col("it.quantity").cast("double").alias("item_quantity"),
        F.lit(None).cast("string").alias("item_type"),
        F.lit(None).cast("double").alias("total"),
    )


def scraped_line_items(page_log: DataFrame, fiscal_log: DataFrame) -> DataFrame:
    """API lines: one receipt per key, one fiscal record per key.

    Receipts without a known brand or without a fiscal record drop out; a
    record with no items gives one line of null item fields.
    """
    return _api_lines(land_receipts(page_log), dedupe_brands(page_log), land_fiscal(fiscal_log))


def scraped_line_items_literal(page_log: DataFrame, fiscal_log: DataFrame) -> DataFrame:
    """API lines without deduplication of receipts or fiscal records.

    Every listing joins every valid fiscal row of its key, so rerun copies
    multiply: a line appears (listings x fiscal rows) times.
    """
    recs = fiscal_records(fiscal_log).select("key", items_struct(F.col("record.items")).alias("items"))
    return _api_lines(listings(page_log), dedupe_brands(page_log), recs)


def tabular_line_items(check_headers: DataFrame, check_lines: DataFrame) -> DataFrame:
    """CSV lines: every header paired with every line of its check_id.

    A header without lines keeps one row of null item fields; lines without
    a header drop out.  ``total`` repeats the check's sum on each line.
    """
    joined = check_headers.join(check_lines, "check_id", "left")
    return joined.select(
        parse_export_datetime(F.col("datetime"), "datetime").alias("timestamp"),
        F.col("shop_name").alias("brand_name"),
        F.lit(None).cast("string").alias("brand_type"),
        F.col("name").alias("item"),
        F.col("price").cast("double").alias("item_price"),
        F.col("count").cast("double").alias("item_quantity"),
        F.col("category").alias("item_type"),
        F.col("sum").cast("double").alias("total"),
    )


def all_line_items(scraped: DataFrame, tabular: DataFrame) -> DataFrame:
    """Union both sources and number the lines as ``basket_id``.

    API rows come first, then CSV rows; within a source rows follow all
    eight columns ascending, nulls first, so identical rows are adjacent.
    """
    union = (scraped.select(*LINE_COLUMNS).withColumn("_source", F.lit(0))
             .unionByName(tabular.select(*LINE_COLUMNS).withColumn("_source", F.lit(1))))
    order = [F.col("_source").asc()] + [F.col(c).asc_nulls_first() for c in LINE_COLUMNS]
    return number_rows(union, order, "basket_id").drop("_source")
