"""Approximate summaries for very large line tables.

* distinct items: HyperLogLog++ (``approx_count_distinct``).
* heavy hitters: each partition keeps exact counts of its ``capacity`` most
  frequent items (a per-partition top-m summary, computed with pandas on the
  partition's Arrow batches); summaries are merged by item with a grouped
  sum.  A dropped item had at most ``rows_in_partition / capacity`` rows in
  that partition, so every estimate undercounts by at most ``N / capacity``
  and only ``capacity`` rows per partition cross the shuffle.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(f"distinct_{column}s"))


def _partition_top(column: str, capacity: int):
    def run(batches):
        counts: Counter = Counter()
        for pdf in batches:
            counts.update(pdf[column].dropna().value_counts().to_dict())
        top = counts.most_common(capacity)
        yield pd.DataFrame({column: [k for k, _ in top],
                            "lines": pd.Series([v for _, v in top], dtype="int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, k: int = 20, capacity: int = 4000) -> DataFrame:
    """Up to ``k`` most frequent values of ``column`` with estimated counts."""
    schema = f"{column} string, lines long"
    summaries = df.select(column).where(F.col(column).isNotNull()).mapInPandas(
        _partition_top(column, capacity), schema)
    merged = summaries.groupBy(column).agg(F.sum("lines").cast("long").alias("lines"))
    return merged.orderBy(F.col("lines").desc(), F.col(column).asc()).limit(k)
