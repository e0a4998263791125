"""Dense row numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted once, each row is tagged
with its partition and its position inside it, the tagged rows are
written to the shared work folder (so a recomputed partition can never
renumber), and per-partition counts -- one small row per partition --
give each partition's starting offset through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.sources.stages import materialize


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a dense 0-based ``name`` column following ``order``.

    Rows equal on every ordering column get consecutive numbers.  The
    session needs a shared work folder (``spark.checkpoint.dir``).
    """
    tagged = materialize(df.orderBy(*order)
                         .select("*", F.spark_partition_id().alias("_part"),
                                 F.monotonically_increasing_id().alias("_mono")), "numbering")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mono").alias("_base"))
    # One row per partition: the window below is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_base",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    value = (F.col("_offset") + F.col("_mono") - F.col("_base")).cast("long").alias(name)
    return numbered.select(value, *[F.col(f"`{c}`") for c in df.columns])
