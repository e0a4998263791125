"""Report and validation plans over the sources and unified lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import receipts as R
from kassa.operators import reports as Rep
from kassa.operators import sketches as S
from kassa.plans import inputs as I
from kassa.plans.lines import all_line_items, scraped_line_items, tabular_line_items


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and spend per category of the CSV export; unlabelled lines grouped."""
    return Rep.category_spend(tabular_line_items(spark, tables_dir))


def shop_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and spend per shop of the CSV export."""
    return Rep.shop_spend(tabular_line_items(spark, tables_dir))


def brand_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and spend per brand and month of the API lines."""
    return Rep.brand_monthly_spend(scraped_line_items(spark, tables_dir))


def daily_receipt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, brands and listed spend per purchase day."""
    return Rep.daily_receipt_counts(R.land_receipts(I.page_log(spark, tables_dir)))


def duplicate_fiscal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys fetched more than once: rows, runs and distinct bodies."""
    return Rep.duplicate_fiscal_keys(I.fiscal_log(spark, tables_dir))


def orphan_check_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose check has no header."""
    return Rep.orphan_check_lines(I.check_headers(spark, tables_dir), I.check_lines(spark, tables_dir))


def checks_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export checks that have no lines."""
    return Rep.checks_without_lines(I.check_headers(spark, tables_dir),
                                    I.check_lines(spark, tables_dir))


def check_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks whose stated sum differs from their lines by more than 0.01."""
    return Rep.check_total_mismatch(I.check_headers(spark, tables_dir),
                                    I.check_lines(spark, tables_dir))


def fiscal_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fiscal records whose total differs from their item sums."""
    return Rep.fiscal_total_mismatch(I.fiscal_log(spark, tables_dir))


def brand_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand ids mentioned with differing names or descriptions."""
    return Rep.brand_conflicts(I.page_log(spark, tables_dir))


def page_chain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest run, whether its pages form a complete chain."""
    return Rep.page_chain_check(I.page_log(spark, tables_dir))


def new_keys_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest run, newly discovered versus re-listed receipts."""
    return Rep.new_keys_per_run(I.page_log(spark, tables_dir))


def item_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spread per product name of the export."""
    return Rep.item_price_stats(I.check_lines(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names labelled with several categories."""
    return Rep.label_conflicts(I.check_lines(spark, tables_dir))


def receipt_join_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed receipts by the reason they are kept or lost in the API lines."""
    pages, fiscal = I.page_log(spark, tables_dir), I.fiscal_log(spark, tables_dir)
    return Rep.receipt_join_losses(R.land_receipts(pages), pages, fiscal)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest run: pages, receipts and fiscal records, with invalid lines."""
    return Rep.ingest_metrics(I.page_log(spark, tables_dir), I.fiscal_log(spark, tables_dir))


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct item texts over all unified lines."""
    return S.approx_distinct(all_line_items(spark, tables_dir), "item")


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 20 most frequent item texts with line counts."""
    return S.heavy_hitters(all_line_items(spark, tables_dir), "item", k=20)
