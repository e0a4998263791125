"""What each account buys: the accounts behind the receipts, their spending and habits.

The logs name no accounts.  Each ingest run lists one account's receipts, so runs
that list a common receipt belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null
from kassa.functions.timestamps import parse_iso_local
from kassa.operators.components import connected_components
from kassa.operators.joins import lookup_join
from kassa.operators.receipts import listings
from kassa.sources.stages import materialize


def receipt_accounts(page_log: DataFrame) -> DataFrame:
    """``key, account, runs``: the account of every listed receipt.

    An account is known by the smallest ``run_id`` among its runs; ``runs``
    counts them.  Runs belong together also through a chain of other runs.
    """
    listed = materialize(listings(page_log).select("key", "run_id").distinct(), "listed")
    first = listed.groupBy("key").agg(F.min("run_id").alias("first"))
    links = listed.join(first, "key").select(F.col("run_id").alias("a"), F.col("first").alias("b")).distinct()
    roots = materialize(connected_components(links), "accounts")
    root = F.coalesce("root", "run_id").alias("account")
    accounts = (listed.select("run_id").distinct().join(roots.withColumnRenamed("node", "run_id"), "run_id", "left")
                .select("run_id", root))
    sizes = accounts.groupBy("account").agg(F.count("*").alias("runs"))
    known = accounts.join(sizes, "account").withColumnRenamed("run_id", "first")
    return lookup_join(first, known, "first").select("key", "account", "runs")


def _median(values: Column) -> Column:
    """The upper middle one of an array's values."""
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) * 0.5 + 0.5).cast("int"))


def restock_dates(purchases: DataFrame) -> DataFrame:
    """How often each account buys a product again, and when it is due.

    ``purchases`` has ``account, product, created_at``.  Only calendar days
    count, so a group holds no more dates than the calendar.
    """
    days = F.array_sort(F.collect_set(F.to_date("created_at")))
    bought = purchases.groupBy("account", "product").agg(days.alias("dates")).where(F.size("dates") > 1)
    gaps = F.zip_with(F.slice("dates", 2, F.size("dates") - 1), F.slice("dates", 1, F.size("dates") - 1), F.datediff)
    return bought.select(
        "account", "product", F.size("dates").cast("long").alias("days"), _median(gaps).alias("gap_days"),
        F.element_at("dates", -1).alias("last_day")).withColumn("due_day", F.date_add("last_day", F.col("gap_days")))


def product_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``item, item_type``: the category on most lines of the item's product.

    ``products`` has ``item, product``.  Of categories on equally many lines
    the smallest counts; items of products without any are left out.
    """
    votes = (lines.select("item", sentinel_to_null(F.col("item_type")).alias("item_type"))
             .where("item is not null and item_type is not null")
             .groupBy("item", "item_type").agg(F.count("*").alias("n"))
             .join(products, "item").groupBy("product", "item_type").agg(F.sum("n").alias("n")))
    best = votes.groupBy("product").agg(F.min(F.struct(-F.col("n"), "item_type"))["item_type"].alias("item_type"))
    return products.join(best, "product").select("item", "item_type")


def account_budget(receipts: DataFrame, fiscal: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """What each account paid per month and category: ``account, month, item_type, receipts, spend``.

    ``fiscal`` has each key's current record as ``rec``.  A receipt's total,
    discounts taken off, is shared over its items in proportion to their sums.
    Without items or sums it is one portion without a category, so no money is
    left out.
    """
    sums = F.transform(F.coalesce("rec.items", F.array()), lambda x: F.struct(
        x["name"].alias("item"), F.coalesce(x["sum"], F.lit(0.0)).alias("share")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.lit(1.0).alias("share")))
    shared = (receipts.join(fiscal.select("key", sums.alias("items")), "key", "left")
              .withColumn("all", F.aggregate("items", F.lit(0.0), lambda total, x: total + x["share"]))
              .withColumn("known", F.coalesce(F.col("all") != 0, F.lit(False)))
              .join(accounts.select("key", "account"), "key")
              .select("key", "account",
                      F.trunc(parse_iso_local(F.col("created_date"), "createdDate"), "month").alias("month"),
                      (F.coalesce("total_sum", F.lit(0.0)) / F.when(F.col("known"), F.col("all")).otherwise(1.0))
                      .alias("rate"),
                      F.explode(F.when(F.col("known"), F.col("items")).otherwise(whole)).alias("x"))
              .select("key", "account", "month", "x.item", (F.col("rate") * F.col("x.share")).alias("spend")))
    portions = lookup_join(shared, categories, "item", "left")
    return (portions.groupBy("account", "month", "item_type", "key").agg(F.sum("spend").alias("spend"))
            .groupBy("account", "month", "item_type").agg(F.count("*").alias("receipts"), F.sum("spend").alias("spend")))
