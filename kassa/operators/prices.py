"""Price movement by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null


def median_prices(lines: DataFrame, *by: str) -> DataFrame:
    """The columns ``by`` and ``price``, the median price of their lines.

    Of an even number of prices the upper middle one counts.  Equal prices
    are counted before they are ordered, so a common item stays small.
    """
    counts = lines.groupBy(*by, "item_price").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*by)
    ranked = counts.select(*by, "item_price", F.sum("n").over(group).alias("all"),
                           F.sum("n").over(group.orderBy("item_price")).alias("upto"))
    return (ranked.where(F.col("upto") > F.floor(F.col("all") / 2))
            .groupBy(*by).agg(F.min("item_price").alias("price")))


def category_price_index(lines: DataFrame) -> DataFrame:
    """Monthly price change per category, each item compared only with itself.

    An item takes part in a month if it also has a price in the month before.
    ``change`` is the geometric mean of the items' price ratios, and
    ``price_index`` the product of all changes so far.
    """
    rows = (lines.where("item is not null and timestamp is not null and item_price > 0")
            .select("item", F.trunc("timestamp", "MM").alias("month"), "item_price",
                    sentinel_to_null(F.col("item_type")).alias("item_type")))
    votes = rows.where("item_type is not null").groupBy("item", "item_type").agg(F.count("*").alias("n"))
    category = votes.groupBy("item").agg(F.min(F.struct(-F.col("n"), "item_type"))["item_type"].alias("item_type"))
    history = Window.partitionBy("item").orderBy("month")
    matched = (median_prices(rows, "item", "month")
               .select("item", "month", F.log(F.col("price") / F.lag("price").over(history)).alias("growth"),
                       F.lag("month").over(history).alias("last"))
               .where(F.col("last") == F.add_months("month", -1)))
    changes = (matched.join(category, "item", "left").groupBy("item_type", "month")
               .agg(F.count("*").alias("items"), F.avg("growth").alias("growth")))
    so_far = Window.partitionBy("item_type").orderBy("month")
    return changes.select("item_type", "month", "items", F.exp("growth").alias("change"),
                          F.exp(F.sum("growth").over(so_far)).alias("price_index"))
