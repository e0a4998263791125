"""Reports and validations over the sources and the unified lines.

Every report is a grouped aggregate that Spark combines map-side; none
gathers a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.functions.labels import sentinel_to_null
from kassa.functions.timestamps import parse_iso_local
from kassa.operators.joins import lookup_join
from kassa.operators.receipts import (brand_mentions, current_fiscal, fiscal_records,
                                      listings)
from kassa.sources.logs import parse_pages, valid_pages


def _spend() -> F.Column:
    both = F.col("item_price").isNotNull() & F.col("item_quantity").isNotNull()
    return F.coalesce(F.sum(F.when(both, F.col("item_price") * F.col("item_quantity"))),
                      F.lit(0.0)).alias("spend")


def spend_by(lines: DataFrame, *keys: F.Column) -> DataFrame:
    """Lines and spend (price x quantity where both are known) per key."""
    return (lines.where(F.col("item").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("lines"), _spend()))


def category_spend(tabular: DataFrame) -> DataFrame:
    """Per category (sentinel and null form one unlabelled group)."""
    return spend_by(tabular, sentinel_to_null(F.col("item_type")).alias("item_type"))


def shop_spend(tabular: DataFrame) -> DataFrame:
    return spend_by(tabular, F.col("brand_name"))


def brand_monthly_spend(scraped: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date(F.col("timestamp")), "month").alias("month")
    return spend_by(scraped, F.col("brand_name"), month)


def with_created_at(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("created_at", parse_iso_local(F.col("created_date"), "createdDate"))


def daily_receipt_counts(receipts: DataFrame) -> DataFrame:
    """Receipts, distinct brands and listed spend per purchase day."""
    day = F.to_date(parse_iso_local(F.col("created_date"), "createdDate")).alias("day")
    return receipts.groupBy(day).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("brand_id").alias("brands"),
        F.sum("total_sum").alias("spend"))


def duplicate_fiscal_keys(fiscal_log: DataFrame) -> DataFrame:
    """Keys with more than one valid fiscal row: rows, runs, distinct bodies."""
    return (fiscal_records(fiscal_log).groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("run_id").alias("runs"),
                 F.count_distinct("body").alias("distinct_bodies"))
            .where(F.col("records") > 1))


def orphan_check_lines(check_headers: DataFrame, check_lines: DataFrame) -> DataFrame:
    return check_lines.join(check_headers.select("check_id").distinct(), "check_id", "left_anti")


def checks_without_lines(check_headers: DataFrame, check_lines: DataFrame) -> DataFrame:
    per_check = check_headers.groupBy("check_id").agg(F.count(F.lit(1)).alias("header_rows"))
    return per_check.join(check_lines.select("check_id").distinct(), "check_id", "left_anti")


def check_total_mismatch(check_headers: DataFrame, check_lines: DataFrame,
                         tolerance: float = 0.01) -> DataFrame:
    """Checks whose stated sum differs from sum(price x count) of their lines."""
    line_value = F.coalesce(F.col("price") * F.col("count"), F.lit(0.0))
    totals = check_lines.groupBy("check_id").agg(F.sum(line_value).alias("lines_total"))
    sums = (check_headers.where(F.col("sum").isNotNull())
            .select("check_id", F.col("sum").alias("header_sum")).distinct())
    joined = sums.join(totals, "check_id")
    return (joined.withColumn("diff", F.col("header_sum") - F.col("lines_total"))
            .where(F.abs("diff") > tolerance)
            .select("check_id", "header_sum", "lines_total", "diff"))


def fiscal_total_mismatch(fiscal_log: DataFrame) -> DataFrame:
    """Current records whose paid total differs from the sum of item sums."""
    cur = current_fiscal(fiscal_log).where(F.size("rec.items") > 0)
    items_total = F.aggregate("rec.items", F.lit(0.0),
                              lambda acc, x: acc + F.coalesce(x["sum"], F.lit(0.0)))
    out = cur.select("key", F.col("rec.totalSum").alias("total_sum"),
                     items_total.alias("items_total"))
    return (out.where(F.col("total_sum") != F.col("items_total"))
            .withColumn("diff", F.col("total_sum") - F.col("items_total")))


def brand_conflicts(page_log: DataFrame) -> DataFrame:
    """Brand ids mentioned with more than one (name, description) pair."""
    m = brand_mentions(page_log)
    pairs = m.groupBy("brand_id", "name", "description").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("brand_id").agg(F.count(F.lit(1)).alias("variants"),
                                          F.sum("n").alias("mentions"))
            .where(F.col("variants") > 1))


def page_chain_check(page_log: DataFrame) -> DataFrame:
    """Per run: distinct pages, last page, gaps and whether it ended cleanly."""
    pages = valid_pages(page_log).select(
        "run_id", "page_num", (F.col("page.hasMore") == F.lit(False)).alias("last"))
    agg = pages.groupBy("run_id").agg(
        F.count_distinct("page_num").alias("pages"),
        F.max(F.struct("page_num", F.coalesce("last", F.lit(False)).alias("last"))).alias("top"))
    out = agg.select(
        "run_id", "pages", F.col("top.page_num").alias("max_page"),
        (F.col("top.page_num") + 1 - F.col("pages")).cast("long").alias("missing_pages"),
        F.col("top.last").alias("ends_clean"))
    return out.withColumn("complete", (F.col("missing_pages") == 0) & F.col("ends_clean"))


def new_keys_per_run(page_log: DataFrame) -> DataFrame:
    """Per run: keys listed, keys no earlier run listed, and re-listed keys.

    Runs are ordered by their earliest fetch (ties by run_id); the run
    table has one row per run and is broadcast when its measured size fits.
    """
    pages = valid_pages(page_log)
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    keys = listings(page_log).select("run_id", "key").distinct()
    first = (lookup_join(keys, runs, "run_id", "inner")
             .groupBy("key").agg(F.min(F.struct("run_start", "run_id")).alias("f"))
             .groupBy(F.col("f.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("new_keys")))
    listed = keys.groupBy("run_id").agg(F.count(F.lit(1)).alias("listed"))
    out = (runs.select("run_id").join(listed, "run_id", "left").join(first, "run_id", "left")
           .select("run_id", F.coalesce("listed", F.lit(0)).alias("listed"),
                   F.coalesce("new_keys", F.lit(0)).alias("new_keys")))
    return out.withColumn("seen_before", F.col("listed") - F.col("new_keys"))


def item_price_stats(check_lines: DataFrame) -> DataFrame:
    """Per product name: lines, priced lines, min, max and nearest-rank median.

    The median is found from per-(name, price) counts, so a very common
    product contributes its distinct prices, not its rows, to one group.
    """
    named = check_lines.where(F.col("name").isNotNull())
    stats = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    per_price = (named.where(F.col("price").isNotNull()).groupBy("name", "price")
                 .agg(F.count(F.lit(1)).alias("c")))
    upto = Window.partitionBy("name").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("name")
    cum = (per_price.withColumn("hi", F.sum("c").over(upto))
           .withColumn("n", F.sum("c").over(total))
           .withColumn("lo", F.col("hi") - F.col("c"))
           .withColumn("idx", F.floor((F.col("n") - 1) * 0.5 + 0.5)))
    median = cum.where((F.col("lo") <= F.col("idx")) & (F.col("idx") < F.col("hi"))).select(
        "name", F.col("price").alias("median_price"))
    return stats.join(median, "name", "left").select(
        "name", "lines", "priced", "min_price", "max_price", "median_price")


def label_conflicts(check_lines: DataFrame) -> DataFrame:
    """Names carrying two or more distinct categories, with the top one."""
    named = check_lines.where(F.col("name").isNotNull()).select(
        "name", sentinel_to_null(F.col("category")).alias("category"))
    per_label = named.groupBy("name", "category").agg(F.count(F.lit(1)).alias("n"))
    agg = per_label.groupBy("name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("category").isNotNull(), F.col("n")).otherwise(0)).alias("labelled"),
        F.count("category").alias("labels"),
        F.min(F.when(F.col("category").isNotNull(),
                     F.struct((-F.col("n")).alias("neg"), F.col("category")))).alias("top"))
    return (agg.where(F.col("labels") >= 2)
            .select("name", F.col("lines").cast("long").alias("lines"),
                    F.col("labelled").cast("long").alias("labelled"),
                    F.col("labels").cast("long").alias("labels"),
                    F.col("top.category").alias("top_label")))


def receipt_join_losses(receipts: DataFrame, page_log: DataFrame,
                        fiscal_log: DataFrame) -> DataFrame:
    """Why each landed receipt does or does not reach the unified lines."""
    known = brand_mentions(page_log).select("brand_id").distinct().withColumn("_known", F.lit(True))
    fetched = fiscal_records(fiscal_log).select("key").distinct().withColumn("_fetched", F.lit(True))
    tagged = (receipts.select("key", "brand_id")
              .join(known, "brand_id", "left").join(fetched, "key", "left"))
    reason = (F.when(F.col("brand_id").isNull(), "null_brand")
              .when(F.col("_known").isNull(), "unknown_brand")
              .when(F.col("_fetched").isNull(), "no_fiscal")
              .otherwise("kept"))
    return tagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("receipts"))


def ingest_metrics(page_log: DataFrame, fiscal_log: DataFrame) -> DataFrame:
    """Per run: pages, invalid pages, receipts listed, fiscal rows, invalid ones."""
    pages = parse_pages(page_log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("valid")).alias("invalid_pages"),
        F.sum(F.when(F.col("valid") & F.col("page.receipts").isNotNull(),
                     F.size("page.receipts")).otherwise(0)).cast("long").alias("receipts"))
    readable = is_json_object(F.col("body"))
    fiscal = fiscal_log.groupBy("run_id").agg(
        F.count_if(readable).alias("fiscal_records"),
        F.count_if(~readable).alias("invalid_fiscal"))
    joined = pages.join(fiscal, "run_id", "full")
    return joined.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                     ["pages", "invalid_pages", "receipts", "fiscal_records",
                                      "invalid_fiscal"]])
