"""Usual prices over any range of days, from one small summary per category and day.

A summary is a KLL sketch (Karnin, Lang and Liberty, 2016), so its size depends
on ``SIZE`` and hardly on the number of prices.  Sketches merge without losing
accuracy: a range of days is read from the sketches of its days alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null

#: Prices a sketch keeps about as they are.  Fewer prices are summarised exactly,
#: more with ranks off by about 0.2 % of their number (standard deviation).
SIZE = 1000
#: A sketch only answers for ranks fixed in advance, so it is asked for a grid.
GRID = 1000
FENCE = 3.0


def daily_prices(lines: DataFrame) -> DataFrame:
    """``item_type, day, prices``: a sketch of each category's prices per day."""
    rows = lines.where("timestamp is not null and item is not null and item_price is not null")
    return (rows.groupBy(sentinel_to_null(F.col("item_type")).alias("item_type"), F.to_date("timestamp").alias("day"))
            .agg(F.kll_sketch_agg_double("item_price", F.lit(SIZE)).alias("prices")))


def _nearest_rank(grid: Column, n: Column, share: float) -> Column:
    """The price at position ``floor((n - 1) * share + 0.5)`` in ascending order."""
    position = F.floor((n - 1) * share + 0.5)
    return F.get(grid, F.round((position + 0.5) / n * GRID).cast("int"))


def _with_bands(ranges: DataFrame, kept: list[str]) -> DataFrame:
    """Quartiles and outlier fences of merged ``prices``."""
    ranks = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    grids = ranges.select(*kept, F.kll_sketch_get_n_double("prices").alias("lines"),
                          F.kll_sketch_get_quantile_double("prices", ranks).alias("grid"))
    bands = grids.select(*kept, "lines", *[_nearest_rank(F.col("grid"), F.col("lines"), share).alias(name)
                                           for name, share in (("p25", 0.25), ("p75", 0.75))])
    reach = FENCE * (F.col("p75") - F.col("p25"))
    return bands.select("*", (F.col("p25") - reach).alias("lower"), (F.col("p75") + reach).alias("upper"))


def price_bands(daily: DataFrame, days: int = 90) -> DataFrame:
    """For each category and day with prices, the bands of the last ``days`` days.

    A category has one sketch a day, so its window stays small at any size.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    last = Window.partitionBy("item_type").orderBy(number).rangeBetween(1 - days, 0)
    merged = daily.select("item_type", "day", F.collect_list("prices").over(last).alias("sketches")).select(
        "item_type", "day", F.reduce(F.slice("sketches", 2, F.size("sketches")), F.get("sketches", F.lit(0)),
                                     F.kll_sketch_merge_double).alias("prices"))
    return _with_bands(merged, ["item_type", "day"])


def bands_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Each category's bands over all days from ``first`` to ``last``."""
    merged = (daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
              .groupBy("item_type").agg(F.kll_merge_agg_double("prices").alias("prices")))
    return _with_bands(merged, ["item_type"])
