"""Plans over the landed API logs: flattening, landing and ingest checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.operators import fields as Fl
from kassa.operators import receipts as R
from kassa.plans import inputs as I
from kassa.schemas import FISCAL_BODY
from kassa.session import new_run_dir
from kassa.sources.ledger import fetch_missing, fetched_records
from kassa.sources.logs import invalid_fiscal, invalid_pages
from kassa.sources.rawlog import append_jsonl_gz_text, read_jsonl
from kassa.sources.stages import stage, write_stage


def flatten_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed receipt of every valid page, with run and page."""
    return R.flatten_receipts(I.page_log(spark, tables_dir))


def flatten_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per brand mention of every valid page."""
    return R.flatten_brands(I.page_log(spark, tables_dir))


def dedupe_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand dimension, one row per brand id."""
    return R.dedupe_brands(I.page_log(spark, tables_dir))


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per purchased item of every valid fiscal record."""
    return R.explode_items(I.fiscal_log(spark, tables_dir))


def land_receipt_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the page log into the receipts table, one row per key.

    Invalid page lines go to a quarantine table beside it.  The table is
    written under the shared work folder and returned read back.
    """
    pages = I.page_log(spark, tables_dir)
    run = new_run_dir(spark, "receipts")
    write_stage(invalid_pages(pages), f"{run}/quarantine")
    return stage(R.land_receipts(pages), f"{run}/receipts")


def land_fiscal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the fiscal log into the fiscal table, one current record per key."""
    fiscal = I.fiscal_log(spark, tables_dir)
    run = new_run_dir(spark, "fiscal")
    write_stage(invalid_fiscal(fiscal), f"{run}/quarantine")
    return stage(R.land_fiscal(fiscal), f"{run}/fiscal")


def receipt_keys_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed keys that still need a fiscal lookup."""
    return R.receipt_keys_to_fetch(I.page_log(spark, tables_dir), I.fiscal_log(spark, tables_dir))


def append_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every valid fiscal response to a gzip JSON-lines log folder and
    return the folder read back as ``key, total_sum, items``."""
    fiscal = I.fiscal_log(spark, tables_dir)
    log_dir = f"{new_run_dir(spark, 'rawlog')}/fiscal_data"
    append_jsonl_gz_text(fiscal.where(is_json_object(F.col("body"))).select("body"), log_dir)
    back = read_jsonl(spark, log_dir, FISCAL_BODY)
    return back.select(F.col("key"), F.col("totalSum").alias("total_sum"),
                       R.items_struct(F.col("items")).alias("items"))


def log_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the API's responses per ingest run, with its types.

    The receipts' fields, undeclared ones included, are landed on the way as a
    table of variants (``receipt_fields``), so that a reported field can be read.
    """
    pages, fiscal = I.page_log(spark, tables_dir), I.fiscal_log(spark, tables_dir)
    run = new_run_dir(spark, "log-fields")
    write_stage(Fl.receipt_fields(pages), f"{run}/receipt_fields")
    reports = [Fl.field_report(log).select(F.lit(source).alias("source"), "*")
               for source, log in (("page", pages), ("fiscal", fiscal))]
    return stage(reports[0].unionByName(reports[1]), f"{run}/report")


def fetch_missing_records(requests: DataFrame, fetch: Callable[..., str | None], run_dir: str,
                          **limits) -> DataFrame:
    """Fetch a fiscal record for every requested key; ``key, fetched, attempts, total_sum``.

    Called again with the same ``run_dir``, it goes on where a stopped run
    ended.  The records are written to ``records`` below it.  For ``limits``
    see ``kassa.sources.ledger.fetch_missing``.
    """
    found = fetch_missing(requests, fetch, f"{run_dir}/attempts", **limits)
    records = stage(fetched_records(found, FISCAL_BODY), f"{run_dir}/records")
    return found.join(records.select("key", F.col("totalSum").alias("total_sum")), "key", "left").select(
        "key", F.col("payload").isNotNull().alias("fetched"), "attempts", "total_sum")
