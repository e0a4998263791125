"""Erasing receipts from the logs and from the tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.timestamps import parse_iso_local
from kassa.operators import erase as E
from kassa.operators import receipts as R
from kassa.operators import unify as U
from kassa.plans import inputs as I
from kassa.session import new_run_dir
from kassa.sources.stages import materialize, stage, write_stage


def erase(page_log: DataFrame, fiscal_log: DataFrame, ids: DataFrame, run_dir: str) -> DataFrame:
    """Write both logs, and the tables built from them, without the receipts in ``ids``.

    ``ids`` has the column ``key`` and any number of rows.  The new tables stand
    below ``run_dir``: ``page_log``, ``fiscal_log``, ``receipts``, ``fiscal`` and
    ``scraped_line_items``.  Nothing is deleted: once they have taken the old
    tables' place, delete those, and stored stages below the work folder too.
    Returns the rows of both logs, with the keys left in each.
    """
    ids = materialize(ids.select("key").where("key is not null").distinct(), "erased-keys")
    pages = stage(E.erase_from_pages(page_log, ids), f"{run_dir}/erased_pages")
    fiscal = stage(E.erase_from_fiscal(fiscal_log, ids), f"{run_dir}/erased_fiscal")
    new_pages = stage(pages.drop("erased", "keys"), f"{run_dir}/page_log")
    new_fiscal = stage(fiscal.drop("keys"), f"{run_dir}/fiscal_log")
    write_stage(R.land_receipts(new_pages), f"{run_dir}/receipts")
    write_stage(R.land_fiscal(new_fiscal), f"{run_dir}/fiscal")
    write_stage(U.scraped_line_items(new_pages, new_fiscal), f"{run_dir}/scraped_line_items")
    columns = ["source", "run_id", "page_num", "fetched_at", "erased", "keys", "body"]
    return (pages.withColumn("source", F.lit("page")).select(columns).unionByName(
        fiscal.select(F.lit("fiscal").alias("source"), "*", F.lit(None).cast("int").alias("page_num"),
                      F.lit(0).cast("long").alias("erased")).select(columns)))


def erase_receipts(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Erase the receipts created in one year, as when their retention ends."""
    pages = I.page_log(spark, tables_dir)
    created = parse_iso_local(F.col("created_date"), "createdDate")
    ids = R.land_receipts(pages).where(F.year(created) == year).select("key")
    return erase(pages, I.fiscal_log(spark, tables_dir), ids, new_run_dir(spark, "erase"))
