"""Streaming plans: the ingest jobs run over the landed logs as file streams.

Each call starts from fresh folders below the shared work root and runs the
stream until all landed rows are processed.  Pass the same
``StreamFolders`` again to resume a stopped job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.embed import Encoder
from kassa.plans import inputs as I
from kassa.session import new_run_dir
from kassa.sources.tables import table_path
from kassa.streaming import jobs as J


def _stream_path(tables_dir: str, name: str) -> str:
    """A table as a file-stream path: a glob matching the table's file(s),
    so a single-file table and a folder of landed files both stream."""
    path = table_path(tables_dir, name)
    head, tail = path.rsplit("/", 1)
    return f"{head}/[{tail[0]}]{tail[1:]}"


def _folders(spark: SparkSession, name: str) -> J.StreamFolders:
    return J.StreamFolders(new_run_dir(spark, name))


def ingest_pages_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts table folded incrementally from the page log stream."""
    return J.ingest_pages_incremental(spark, _stream_path(tables_dir, "page_log"),
                                      _folders(spark, "stream-receipts"))


def stream_fiscal_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal table merged incrementally from the fiscal log stream."""
    return J.stream_fiscal_upsert(spark, _stream_path(tables_dir, "fiscal_log"),
                                  _folders(spark, "stream-fiscal"))


def stream_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run ingest metrics kept current from both log streams."""
    return J.stream_run_metrics(spark, _stream_path(tables_dir, "page_log"),
                                _stream_path(tables_dir, "fiscal_log"),
                                _folders(spark, "stream-metrics"))


def stream_daily_receipt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipt counts kept current from the page log stream."""
    return J.stream_daily_receipt_counts(spark, _stream_path(tables_dir, "page_log"),
                                         _folders(spark, "stream-daily"))


def stream_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API line items maintained from both log streams."""
    return J.stream_line_items(spark, _stream_path(tables_dir, "page_log"),
                               _stream_path(tables_dir, "fiscal_log"),
                               _folders(spark, "stream-lines"))


def stream_item_vectors(spark: SparkSession, tables_dir: str, load: Callable[[], Encoder]) -> DataFrame:
    """A vector for every product name of both line streams; ``load`` returns
    the encoder for names that the vector table lacks."""
    return J.stream_item_vectors(spark, _stream_path(tables_dir, "fiscal_log"),
                                 _stream_path(tables_dir, "check_lines"), I.name_vectors(spark, tables_dir),
                                 load, _folders(spark, "stream-vectors"))
