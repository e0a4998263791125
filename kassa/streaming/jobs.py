"""Structured Streaming ingest jobs over the landed API logs.

Every job reads its log(s) as a file stream, quarantines invalid lines,
reduces each micro-batch to one row per key and merges it into a keyed table
(see ``kassa.streaming.tables``).  All of them are restartable: stop a job at any
point and start it again with the same folders, and the final table is the
one a single batch run over the whole log would give.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.json import is_json_object
from kassa.operators import receipts as R
from kassa.operators import reports as Rep
from kassa.operators.embed import Encoder, encode_with
from kassa.operators.joins import lookup_join
from kassa.operators.unify import item_lines
from kassa.schemas import CHECK_LINES, FISCAL_BODY, PAGE_BODY
from kassa.streaming.logs import (FISCAL_LOG, PAGE_LOG, read_log_stream, run_to_completion,
                                  write_batch)
from kassa.streaming.tables import KeyedTable

RECEIPTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("inn", T.StringType()),
        T.StructField("kkt_owner", T.StringType()),
        T.StructField("total_sum", T.DoubleType()),
    ])),
    T.StructField("listings", T.LongType()),
    T.StructField("previous_date", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

FISCAL = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ])),
    T.StructField("records", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

#: A receipt's earliest listing and its newest fiscal record; either may be missing yet.
PURCHASES = T.StructType([RECEIPTS["key"], RECEIPTS["first"], FISCAL["latest"], T.StructField("batch_id", T.LongType())])

BRANDS = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("b", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ])),
    T.StructField("batch_id", T.LongType()),
])

DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("counts", T.StructType([
        T.StructField("batch", T.LongType()),
        T.StructField("receipts", T.LongType()),
        T.StructField("brands", T.LongType()),
        T.StructField("spend", T.DoubleType()),
    ])),
    T.StructField("batch_id", T.LongType()),
])

VECTORS = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("vector", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("embeddings", T.ArrayType(T.FloatType())),
    ])),
    T.StructField("batch_id", T.LongType()),
])

METRICS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pages", T.LongType()),
    T.StructField("invalid_pages", T.LongType()),
    T.StructField("receipts", T.LongType()),
    T.StructField("fiscal_records", T.LongType()),
    T.StructField("invalid_fiscal", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass
class StreamFolders:
    """Where a streaming job keeps its progress, quarantine and tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


# --- per-batch reductions -------------------------------------------------

def _receipt_batch(pages: DataFrame) -> DataFrame:
    valid = pages.where(is_json_object(F.col("body")))
    ls = valid.select("run_id", "page_num", "fetched_at",
                      F.posexplode(F.from_json("body", PAGE_BODY)["receipts"]).alias("pos", "r"))
    ls = ls.select("run_id", "page_num", "fetched_at", "pos",
                   F.col("r.key").alias("key"), F.col("r.brandId").alias("brand_id"),
                   F.col("r.createdDate").alias("created_date"), F.col("r.inn").alias("inn"),
                   F.col("r.kktOwner").alias("kkt_owner"),
                   F.col("r.totalSum").alias("total_sum")).where(F.col("key").isNotNull())
    return ls.groupBy("key").agg(
        F.min(F.struct("fetched_at", "run_id", "page_num", "pos", "brand_id", "created_date",
                       "inn", "kkt_owner", "total_sum")).alias("first"),
        F.count(F.lit(1)).alias("listings")).withColumn("previous_date", F.col("first.created_date"))


def _brand_batch(pages: DataFrame) -> DataFrame:
    valid = pages.where(is_json_object(F.col("body")))
    b = valid.select(F.explode(F.from_json("body", PAGE_BODY)["brands"]).alias("b"))
    b = b.select(F.col("b.id").alias("brand_id"), F.col("b.name").alias("name"),
                 F.col("b.description").alias("description")).where(F.col("brand_id").isNotNull())
    return b.groupBy("brand_id").agg(F.min(F.struct("name", "description")).alias("b"))


def _fiscal_batch(fiscal: DataFrame) -> DataFrame:
    rec = F.from_json("body", FISCAL_BODY)
    valid = fiscal.where(is_json_object(F.col("body")) & rec["key"].isNotNull())
    return valid.select(rec["key"].alias("key"), "fetched_at", "run_id", "body").groupBy("key").agg(
        F.max(F.struct("fetched_at", "run_id", "body")).alias("latest"),
        F.count(F.lit(1)).alias("records"))


def _page_metrics_batch(pages: DataFrame) -> DataFrame:
    ok = is_json_object(F.col("body"))
    listed = F.from_json("body", PAGE_BODY)["receipts"]
    return pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~ok).alias("invalid_pages"),
        F.sum(F.when(ok & listed.isNotNull(), F.size(listed)).otherwise(0)).cast("long").alias("receipts"),
        F.lit(0).cast("long").alias("fiscal_records"), F.lit(0).cast("long").alias("invalid_fiscal"))


def _fiscal_metrics_batch(fiscal: DataFrame) -> DataFrame:
    ok = is_json_object(F.col("body"))
    return fiscal.groupBy("run_id").agg(
        F.lit(0).cast("long").alias("pages"), F.lit(0).cast("long").alias("invalid_pages"),
        F.lit(0).cast("long").alias("receipts"),
        F.count_if(ok).alias("fiscal_records"), F.count_if(~ok).alias("invalid_fiscal"))


# --- tables -----------------------------------------------------------------

def receipts_table(folders: StreamFolders, name: str = "receipts") -> KeyedTable:
    """``previous_date`` is the purchase date before the row's last change."""
    return KeyedTable(folders.table(name), "key", RECEIPTS, lambda: [
        F.min("first").alias("first"), F.sum("listings").alias("listings"),
        F.min_by("first.created_date", "batch_id").alias("previous_date")])


def brands_table(folders: StreamFolders) -> KeyedTable:
    return KeyedTable(folders.table("brands"), "brand_id", BRANDS, lambda: [F.min("b").alias("b")])


def fiscal_table(folders: StreamFolders, name: str = "fiscal") -> KeyedTable:
    return KeyedTable(folders.table(name), "key", FISCAL, lambda: [
        F.max("latest").alias("latest"), F.sum("records").alias("records")])


def _summed_metrics() -> list[Column]:
    return [F.sum(f.name).alias(f.name) for f in METRICS.fields[1:-1]]


def purchases_table(folders: StreamFolders) -> KeyedTable:
    return KeyedTable(folders.table("purchases"), "key", PURCHASES, lambda: [
        F.min("first").alias("first"), F.max("latest").alias("latest")])


def metrics_table(folders: StreamFolders, log: str) -> KeyedTable:
    """What one log adds to the metrics of each run."""
    return KeyedTable(folders.table(f"metrics_{log}"), "run_id", METRICS, _summed_metrics)


def read_metrics(spark: SparkSession, tables: list[KeyedTable]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [t.read(spark) for t in tables])
    return rows.groupBy("run_id").agg(*_summed_metrics())


def vectors_table(folders: StreamFolders, source: str) -> KeyedTable:
    """Names that one stream brought; a name keeps the first vector it got."""
    return KeyedTable(folders.table(f"item_vectors_{source}"), "item", VECTORS,
                      lambda: [F.min_by("vector", "batch_id").alias("vector")])


def read_vectors(spark: SparkSession, tables: list[KeyedTable]) -> DataFrame:
    """Each name's vector.  Where both streams brought a name at the same time,
    the first table's counts."""
    rows = reduce(DataFrame.unionByName, [t.read(spark).withColumn("place", F.lit(i)) for i, t in enumerate(tables)])
    return rows.groupBy("item").agg(F.min_by("vector", "place").alias("vector"))


def daily_table(folders: StreamFolders) -> KeyedTable:
    """The counts of the newest batch that touched the day."""
    return KeyedTable(folders.table("daily"), "day", DAILY, lambda: [F.max("counts").alias("counts")])


def read_receipts(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return table.read(spark).select(
        "key", *[F.col(f"first.{c}").alias(c) for c in R.RECEIPT_FIELDS[1:]],
        F.col("first.fetched_at").alias("first_fetched_at"), "listings")


def read_brands(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return table.read(spark).select("brand_id", "b.name", "b.description")


def read_fiscal(spark: SparkSession, table: KeyedTable) -> DataFrame:
    rec = F.from_json("latest.body", FISCAL_BODY)
    return table.read(spark).select(
        "key", F.col("latest.fetched_at").alias("fetched_at"), rec["dateTime"].alias("date_time"),
        rec["totalSum"].alias("total_sum"), R.items_struct(rec["items"]).alias("items"), "records")


# --- jobs -------------------------------------------------------------------

def _quarantine_pages(folders: StreamFolders, batch: DataFrame, batch_id: int) -> None:
    write_batch(batch.where(~is_json_object(F.col("body"))), folders.quarantine("pages"), batch_id)


def _quarantine_fiscal(folders: StreamFolders, batch: DataFrame, batch_id: int) -> None:
    keyed = F.from_json("body", FISCAL_BODY)["key"].isNotNull()
    write_batch(batch.where(~(is_json_object(F.col("body")) & keyed)), folders.quarantine("fiscal"), batch_id)


def ingest_pages_incremental(spark: SparkSession, page_source: str, folders: StreamFolders,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert landed pages into the receipts table; returns the table."""
    receipts = receipts_table(folders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _quarantine_pages(folders, batch, batch_id)
        receipts.upsert(_receipt_batch(batch), batch_id)

    stream = read_log_stream(spark, page_source, PAGE_LOG, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), folders.checkpoint("pages"))
    return read_receipts(spark, receipts)


def stream_fiscal_upsert(spark: SparkSession, fiscal_source: str, folders: StreamFolders,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge fiscal lookups into the fiscal table; the newest record wins."""
    fiscal = fiscal_table(folders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _quarantine_fiscal(folders, batch, batch_id)
        fiscal.upsert(_fiscal_batch(batch), batch_id)

    stream = read_log_stream(spark, fiscal_source, FISCAL_LOG, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), folders.checkpoint("fiscal"))
    return read_fiscal(spark, fiscal)


def stream_run_metrics(spark: SparkSession, page_source: str, fiscal_source: str,
                       folders: StreamFolders, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-run ingest metrics current while both logs land."""
    by_pages, by_fiscal = metrics_table(folders, "pages"), metrics_table(folders, "fiscal")

    def merge_pages(batch: DataFrame, batch_id: int) -> None:
        by_pages.upsert(_page_metrics_batch(batch), batch_id)

    def merge_fiscal(batch: DataFrame, batch_id: int) -> None:
        by_fiscal.upsert(_fiscal_metrics_batch(batch), batch_id)

    pages = read_log_stream(spark, page_source, PAGE_LOG, max_files_per_trigger)
    fiscal = read_log_stream(spark, fiscal_source, FISCAL_LOG, max_files_per_trigger)
    run_to_completion(pages.writeStream.foreachBatch(merge_pages), folders.checkpoint("metrics_pages"))
    run_to_completion(fiscal.writeStream.foreachBatch(merge_fiscal), folders.checkpoint("metrics_fiscal"))
    return read_metrics(spark, [by_pages, by_fiscal])


def stream_daily_receipt_counts(spark: SparkSession, page_source: str, folders: StreamFolders,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily receipt counts current; each key counts once, on the day of
    its earliest-fetched listing.

    A batch recounts the days that its receipts are on now or were on before.
    """
    receipts, daily = receipts_table(folders, "daily_receipts"), daily_table(folders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _quarantine_pages(folders, batch, batch_id)
        changed = receipts.upsert(_receipt_batch(batch), batch_id)
        days = changed.select(F.explode(F.array("first.created_date", "previous_date")).alias("created_date"))
        days = Rep.with_created_at(days).select(F.to_date("created_at").alias("day")).distinct()
        listed = Rep.with_created_at(read_receipts(batch.sparkSession, receipts))
        listed = listed.withColumn("on", F.to_date("created_at"))
        recount = Rep.daily_receipt_counts(
            listed.join(days, F.col("on").eqNullSafe(F.col("day")), "left_semi")).withColumnRenamed("day", "on")
        counts = F.struct(F.lit(batch_id).cast("long").alias("batch"),
                          F.coalesce("receipts", F.lit(0)).alias("receipts"), "brands", "spend")
        daily.upsert(days.join(recount, F.col("on").eqNullSafe(F.col("day")), "left")
                     .select("day", counts.alias("counts")), batch_id)

    stream = read_log_stream(spark, page_source, PAGE_LOG, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), folders.checkpoint("daily"))
    # A day whose receipts have all moved to others is left with a count of 0.
    return (daily.read(spark).where("counts.receipts > 0")
            .select("day", "counts.receipts", "counts.brands", "counts.spend"))


def stream_line_items(spark: SparkSession, page_source: str, fiscal_source: str,
                      folders: StreamFolders, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the API line items as pages and fiscal records land, in any order.

    Both logs are one stream.  Its state is a table with a row per receipt: the
    earliest listing and the newest fiscal record.  A batch rewrites only the
    buckets of its receipts, and a newer record so replaces a receipt's lines.
    Reading the lines unfolds these rows; only brand names are looked up, as
    they can change for receipts of any age.
    """
    purchases, brands = purchases_table(folders), brands_table(folders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        pages, fiscal = (batch.where(F.col("log") == log).drop("log") for log in ("page", "fiscal"))
        _quarantine_pages(folders, pages, batch_id)
        _quarantine_fiscal(folders, fiscal.drop("page_num"), batch_id)
        purchases.upsert(_receipt_batch(pages).select("key", "first").unionByName(
            _fiscal_batch(fiscal).select("key", "latest"), allowMissingColumns=True), batch_id)
        brands.upsert(_brand_batch(pages), batch_id)

    pages = read_log_stream(spark, page_source, PAGE_LOG, max_files_per_trigger).withColumn("log", F.lit("page"))
    fiscal = read_log_stream(spark, fiscal_source, FISCAL_LOG, max_files_per_trigger).withColumn("log", F.lit("fiscal"))
    both = pages.unionByName(fiscal, allowMissingColumns=True)
    run_to_completion(both.writeStream.foreachBatch(merge), folders.checkpoint("lines"))
    return read_line_items(spark, purchases, brands)


def read_line_items(spark: SparkSession, purchases: KeyedTable, brands: KeyedTable) -> DataFrame:
    """The lines of all receipts that have a known brand and a fiscal record."""
    complete = purchases.read(spark).where("first is not null and latest is not null").select(
        F.col("first.brand_id").alias("brand_id"), F.col("first.created_date").alias("created_date"),
        R.items_struct(F.from_json("latest.body", FISCAL_BODY)["items"]).alias("items"))
    names = read_brands(spark, brands).select(
        "brand_id", F.col("name").alias("brand_name"), F.col("description").alias("brand_type"))
    return item_lines(lookup_join(complete, names, "brand_id"))


def stream_item_vectors(spark: SparkSession, fiscal_source: str, lines_source: str, stored: DataFrame,
                        load: Callable[[], Encoder], folders: StreamFolders,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a vector for every product name as purchases and export lines land.

    A name takes its vector from ``stored`` (``item, embeddings``) if it has one
    there, else from the encoder, which sees only names new to the table.
    """
    both = by_fiscal, by_lines = vectors_table(folders, "fiscal"), vectors_table(folders, "lines")
    stored = stored.where(F.col("embeddings").isNotNull()).select("item", "embeddings")

    def add(table: KeyedTable, names: DataFrame, batch_id: int) -> None:
        new = (names.where(F.col("item").isNotNull()).distinct()
               .join(read_vectors(names.sparkSession, both), "item", "left_anti"))
        known = stored.join(new, "item", "left_semi").dropDuplicates(["item"]).withColumn("source", F.lit("stored"))
        encoded = encode_with(new.join(stored, "item", "left_anti"), load).withColumn("source", F.lit("encoded"))
        table.upsert(known.unionByName(encoded).select(
            "item", F.struct("source", F.col("embeddings").cast("array<float>").alias("embeddings")).alias("vector")),
            batch_id)

    def add_purchased(batch: DataFrame, batch_id: int) -> None:
        _quarantine_fiscal(folders, batch, batch_id)
        add(by_fiscal, R.explode_items(batch).select(F.col("name").alias("item")), batch_id)

    def add_exported(batch: DataFrame, batch_id: int) -> None:
        add(by_lines, batch.select(F.col("name").alias("item")), batch_id)

    fiscal = read_log_stream(spark, fiscal_source, FISCAL_LOG, max_files_per_trigger)
    lines = read_log_stream(spark, lines_source, CHECK_LINES, max_files_per_trigger)
    run_to_completion(fiscal.writeStream.foreachBatch(add_purchased), folders.checkpoint("vectors_fiscal"))
    run_to_completion(lines.writeStream.foreachBatch(add_exported), folders.checkpoint("vectors_lines"))
    return read_vectors(spark, both).select("item", "vector.source", "vector.embeddings")
