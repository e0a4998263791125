"""How expensive shops are, compared by the products that they have in common.

Each price is taken as a shop's level times an item's base price.  The levels and
base prices that fit all prices best, by least squares of logarithms, follow from
conjugate gradients (Hestenes and Stiefel, 1952) over the table of prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.components import connected_components
from kassa.operators.joins import fits_broadcast
from kassa.operators.prices import median_prices
from kassa.sources.stages import materialize

#: Share of the first error, squared, at which the levels count as settled.
SETTLED = 1e-22


def _sum(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0


def _beyond_items(prices: DataFrame, value: str) -> DataFrame:
    """``shop, pull``: by how much a shop's values exceed those of its items elsewhere."""
    usual = F.avg(value).over(Window.partitionBy("item"))
    return prices.select("shop", (F.col(value) - usual).alias("over")).groupBy("shop").agg(F.sum("over").alias("pull"))


def fit_levels(prices: DataFrame) -> DataFrame:
    """``shop, items, level``: the logarithm of each shop's level, up to a
    constant for each set of comparable shops.

    ``prices`` has one row per ``shop, item`` with the price's logarithm ``log_price``.
    """
    shops = materialize(prices.groupBy("shop").agg(F.count("*").alias("items"))
                        .join(_beyond_items(prices, "log_price"), "shop"), "shops")
    small = fits_broadcast(shops)
    error = F.col("error") * F.col("error") / F.col("items")
    state = shops.select("shop", "items", F.lit(0.0).alias("level"), F.col("pull").alias("error"),
                         (F.col("pull") / F.col("items")).alias("step"))
    first = left = _sum(state, error)
    while left > first * SETTLED:
        steps = state.select("shop", "step")
        pulls = _beyond_items(prices.join(F.broadcast(steps) if small else steps, "shop"), "step")
        state = materialize(state.join(pulls, "shop"), "levels")
        length = left / _sum(state, F.col("step") * F.col("pull"))
        state = state.select("shop", "items", (F.col("level") + length * F.col("step")).alias("level"),
                             (F.col("error") - length * F.col("pull")).alias("error"), "step")
        before, left = left, _sum(state, error)
        state = state.withColumn("step", F.col("error") / F.col("items") + left / before * F.col("step"))
    return state.select("shop", "items", "level")


def shop_price_levels(lines: DataFrame) -> DataFrame:
    """``shop, comparable, items, level`` of every named shop.

    Shops are comparable when they sell a common item, also through a chain of
    other shops; ``comparable`` names the first shop of the set, and the
    geometric mean of a set's levels is 1.
    """
    shop = F.lower(F.regexp_replace("brand_name", r"^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$", ""))
    rows = lines.where("item is not null and item_price > 0").withColumn("shop", shop).where("shop <> ''")
    prices = materialize(median_prices(rows, "shop", "item").select("shop", "item", F.log("price").alias("log_price")),
                         "shop-prices")
    links = prices.select(F.col("shop").alias("a"), F.min("shop").over(Window.partitionBy("item")).alias("b"))
    roots = connected_components(links.distinct()).select(F.col("node").alias("shop"), "root")
    levels = materialize(fit_levels(prices).join(roots, "shop", "left")
                         .select("shop", F.coalesce("root", "shop").alias("comparable"), "items", "level"), "levels")
    means = levels.groupBy("comparable").agg(F.avg("level").alias("mean"))
    return levels.join(means, "comparable").select(
        "shop", "comparable", "items", F.exp(F.col("level") - F.col("mean")).alias("level"))
