"""Serving plans over the landed receipts: filter, details, search, pages.

Requests for a few receipts read stored tables, which are written once per set
of input files: receipts by month and by rank, details by key, and the search index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import receipts as R
from kassa.operators import search as X
from kassa.operators import serving as S
from kassa.plans import inputs as I
from kassa.sources.stages import reusable_stage
from kassa.sources.tables import table_path

EXAMPLE_IDS = ("e220a8397b1dcdaf", "910a2dec89025cc1", "910a2dec89025cc1", "910A2DEC89025CC1",
               "63033b0ca389c35a", "63cbe1e459320dd7", "0000000000000000")


def _stored(spark: SparkSession, tables_dir: str, name: str, logs: list[str], build: Callable[[], DataFrame],
            partition_by: str | None = None) -> DataFrame:
    return reusable_stage(spark, name, [table_path(tables_dir, t) for t in logs], build,
                          [partition_by] if partition_by else None)


def filter_receipts(spark: SparkSession, tables_dir: str, date_from: str | None = "2024-01-01",
                    date_to: str | None = "2024-03-31", inn: str | None = None,
                    kkt_owner: str | None = "") -> DataFrame:
    """Landed receipts by creation date range, seller tax id and till owner."""
    stored = _stored(spark, tables_dir, "receipts_by_month", ["page_log"],
                     lambda: S.by_month(R.land_receipts(I.page_log(spark, tables_dir))), "month")
    return S.filter_receipts(stored, date_from, date_to, inn, kkt_owner)


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = I.page_log(spark, tables_dir)
    return S.receipt_details(R.land_receipts(pages), R.dedupe_brands(pages),
                             R.land_fiscal(I.fiscal_log(spark, tables_dir)))


def stored_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "receipt_details_by_key", ["page_log", "fiscal_log"],
                   lambda: S.by_key(_details(spark, tables_dir)), "bucket")


def receipt_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed receipt with brand and fiscal items."""
    return _details(spark, tables_dir)


def receipts_by_id(spark: SparkSession, tables_dir: str, ids: Iterable[str | None] = EXAMPLE_IDS) -> DataFrame:
    """Details of the given receipts, telling which ids do not exist."""
    asked = spark.createDataFrame([(i,) for i in ids], "receipt_id string")
    return S.receipts_by_id(stored_details(spark, tables_dir), asked)


def search_receipts(spark: SparkSession, tables_dir: str, query: str = "молоко",
                    limit: int = 50, offset: int = 0) -> DataFrame:
    """Case-insensitive search by brand, till owner or item name, paged."""
    logs = ["page_log", "fiscal_log"]
    by_text = _stored(spark, tables_dir, "receipts_by_text", logs,
                      lambda: X.receipts_by_text(stored_details(spark, tables_dir)), "bucket")
    by_piece = _stored(spark, tables_dir, "texts_by_piece", logs, lambda: X.texts_by_piece(by_text))
    return X.search_index(by_piece, by_text, query, limit, offset)


def page_receipts(spark: SparkSession, tables_dir: str, page_num: int = 3,
                  limit: int = 10) -> DataFrame:
    """One page of landed receipts, newest first, with a has-more flag."""
    stored = _stored(spark, tables_dir, "receipts_by_rank", ["page_log"],
                     lambda: S.by_rank(R.land_receipts(I.page_log(spark, tables_dir))), "part")
    return S.page_receipts(stored, page_num, limit)
