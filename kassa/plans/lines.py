"""Plans building the unified line-item table and its embedded form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import unify as U
from kassa.plans import inputs as I
from kassa.sources.rawlog import read_log_in_order
from kassa.sources.stages import reusable_stage
from kassa.sources.tables import table_path


def scraped_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API lines, one receipt and one fiscal record per key."""
    return U.scraped_line_items(I.page_log(spark, tables_dir), I.fiscal_log(spark, tables_dir))


def line_items_from_raw_logs(spark: SparkSession, page_log_dir: str, fiscal_log_dir: str) -> DataFrame:
    """API lines from gzip logs of bare responses, where a later line is newer."""
    return U.scraped_line_items(read_log_in_order(spark, page_log_dir),
                                read_log_in_order(spark, fiscal_log_dir))


def scraped_line_items_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API lines without deduplication: rerun copies of receipts and records multiply."""
    return U.scraped_line_items_literal(I.page_log(spark, tables_dir),
                                        I.fiscal_log(spark, tables_dir))


def tabular_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV-export lines, headers without lines kept."""
    return U.tabular_line_items(I.check_headers(spark, tables_dir), I.check_lines(spark, tables_dir))


LINE_INPUTS = ["page_log", "fiscal_log", "check_headers", "check_lines"]


def all_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sources unified and numbered; written as the line-item stage.

    The stage is built once per set of input files and read back by every
    later job over the same inputs.
    """
    def build() -> DataFrame:
        return U.all_line_items(scraped_line_items(spark, tables_dir),
                                tabular_line_items(spark, tables_dir))
    inputs = [table_path(tables_dir, t) for t in LINE_INPUTS]
    return reusable_stage(spark, "all_line_items", inputs, build)
