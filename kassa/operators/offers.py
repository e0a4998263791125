"""Purchases that were on sale cheaper at about the same time.

The lowest price within a span of time around each purchase comes from running
minima (van Herk, 1992).  Time is cut into blocks as long as the span, so a span
is the end of one block and the start of the next.  No purchase meets the single
offers, and a block of a product holds each instant only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
DAY = 86_400 * SECOND


def _micros(local: Column) -> Column:
    """Microseconds on the local clock since the start of 1970."""
    seconds = F.hour(local) * 3600 + F.minute(local) * 60
    return (F.datediff(local, F.lit("1970-01-01").cast("date")).cast("long") * DAY + seconds.cast("long") * SECOND
            + (F.date_part(F.lit("SECOND"), local) * SECOND).cast("long"))


def best_offers(moments: DataFrame, offers: DataFrame, days: int) -> DataFrame:
    """``product, at, best``: the least offer up to ``days`` before or after ``at``.

    ``moments`` has ``product, at`` and ``offers`` has ``product, at, offer``,
    with times in microseconds and offers of any type that can be ordered.
    """
    span = 2 * days * DAY
    ends = moments.distinct().select("product", F.col("at").alias("moment"), F.explode(F.array(
        F.struct((F.col("at") - days * DAY).alias("at"), F.lit(True).alias("opens")),
        F.struct((F.col("at") + days * DAY).alias("at"), F.lit(False).alias("opens")))).alias("end"))
    points = (offers.groupBy("product", "at").agg(F.min("offer").alias("offer"))
              .unionByName(ends.select("product", "moment", "end.*"), allowMissingColumns=True)
              .withColumn("block", F.floor(F.col("at") / F.lit(span))))
    block = Window.partitionBy("product", "block")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    from_here = F.min("offer").over(block.orderBy(F.col("at").desc()).rangeBetween(*so_far))
    up_to_here = F.min("offer").over(block.orderBy("at").rangeBetween(*so_far))
    return (points.select("product", "moment", "opens", from_here.alias("after"), up_to_here.alias("before"))
            .where("moment is not null")
            .groupBy("product", F.col("moment").alias("at"))
            .agg(F.min(F.when(F.col("opens"), F.col("after")).otherwise(F.col("before"))).alias("best"))
            .where("best is not null"))


def cheaper_elsewhere(purchases: DataFrame, offers: DataFrame, days: int = 7) -> DataFrame:
    """Purchased items that a shop offered for less within ``days`` of the purchase.

    ``purchases`` has ``key, position, product, created_at, price, quantity``
    with prices in minor units, ``offers`` has ``product, timestamp, brand_name,
    item_price``.  Of shops with the lowest price the smallest name is given.
    """
    bought = (purchases.where("created_at is not null and price > 0")
              .withColumn("at", _micros(F.col("created_at"))).withColumn("paid", F.col("price") / 100))
    priced = (offers.where("timestamp is not null and brand_name is not null and item_price > 0")
              .select("product", _micros(F.col("timestamp")).alias("at"),
                      F.struct("item_price", "brand_name").alias("offer")))
    found = best_offers(bought.select("product", "at"), priced, days)
    return bought.join(found, ["product", "at"]).where("best.item_price < paid").select(
        "key", "position", "product", "paid", F.col("best.item_price").alias("best_price"),
        F.col("best.brand_name").alias("shop"),
        ((F.col("paid") - F.col("best.item_price")) * F.col("quantity")).alias("saving"))
