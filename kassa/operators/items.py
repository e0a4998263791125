"""Item-level operators: vectors attached to lines, representatives, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null
from kassa.operators.joins import lookup_join
from kassa.schemas import EMBEDDED_LINE_COLUMNS, NUMBERED_LINE_COLUMNS


def usable_vectors(name_vectors: DataFrame) -> DataFrame:
    """``item, embeddings`` rows whose vector is present."""
    return name_vectors.select("item", "embeddings").where(
        F.col("item").isNotNull() & F.col("embeddings").isNotNull())


def embedded_line_items(lines: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Every named line whose exact item text has a vector, plus the vector.

    The vector table grows with the catalog, not with purchases; it is
    broadcast when its measured size allows, else hot items are salted by
    ``basket_id`` so a very common product does not land in one task.
    """
    named = lines.where(F.col("item").isNotNull())
    joined = lookup_join(named, usable_vectors(name_vectors), "item", "inner",
                         spread_by=F.col("basket_id"))
    return joined.select(*EMBEDDED_LINE_COLUMNS)


def first_line_per_item(lines: DataFrame) -> DataFrame:
    """Each distinct non-null item's lowest-basket_id line (all columns).

    The lowest numbers are found first: they are aggregated by hash, while whole
    lines would have to be sorted, and a task would hold all of its input.
    """
    rest = [c for c in NUMBERED_LINE_COLUMNS if c != "item"]
    named = lines.where(F.col("item").isNotNull())
    lowest = named.groupBy("item").agg(F.min("basket_id").alias("basket_id"))
    agg = (named.join(lowest, ["item", "basket_id"]).groupBy("item")
           .agg(F.min(F.struct(*rest)).alias("f")))
    return agg.select(*[F.col("item") if c == "item" else F.col(f"f.{c}").alias(c)
                        for c in NUMBERED_LINE_COLUMNS])


def embedded_line_items_literal(lines: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """One representative line per distinct item (its lowest basket_id),
    kept when the item has a vector; repeat purchases vanish."""
    reps = first_line_per_item(lines)
    return reps.join(usable_vectors(name_vectors), "item", "inner").select(*EMBEDDED_LINE_COLUMNS)


def item_labels(lines: DataFrame) -> DataFrame:
    """Per distinct non-null item: its label and representative.

    ``label`` is the (sentinel-nulled) category of the item's lowest-basket_id
    labelled line; ``basket_id`` is that line's id, or the item's lowest
    basket_id when no line is labelled; ``lines`` counts the item's rows.
    Lines are first aggregated per item and label, which needs no sorting; only
    the few labels of each item are then compared.
    """
    pairs = (lines.where(F.col("item").isNotNull())
             .groupBy("item", sentinel_to_null(F.col("item_type")).alias("t"))
             .agg(F.min("basket_id").alias("basket_id"), F.count(F.lit(1)).alias("n")))
    labelled = F.min(F.when(F.col("t").isNotNull(), F.struct("basket_id", "t"))).alias("lab")
    agg = pairs.groupBy("item").agg(labelled, F.min("basket_id").alias("first_id"), F.sum("n").alias("lines"))
    return agg.select("item",
                      F.coalesce(F.col("lab.basket_id"), F.col("first_id")).alias("basket_id"),
                      F.col("lab.t").alias("item_type"), "lines")


def distinct_items(lines: DataFrame) -> DataFrame:
    """One row per distinct item text: representative basket_id, label, lines."""
    return item_labels(lines).select("item", "basket_id", "item_type", "lines")


def label_dictionary(labels: DataFrame, column: str = "item_type") -> DataFrame:
    """Distinct non-null labels numbered from 0 in code-point order.

    The dictionary holds one row per category, so its ordering window is
    bounded by the number of categories, not by lines or items.
    """
    distinct = labels.select(F.col(column).alias("label")).where(F.col("label").isNotNull()).distinct()
    return distinct.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                           .cast("int").alias("label_code"))


def encode_labels(items: DataFrame) -> DataFrame:
    """``item, item_type, label_code``: the label's number, or -1 unlabelled."""
    codes = label_dictionary(items).withColumnRenamed("label", "item_type")
    joined = lookup_join(items, codes, "item_type", "left")
    return joined.select("item", "item_type",
                         F.coalesce(F.col("label_code"), F.lit(-1)).cast("int").alias("label_code"))


def top_items(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent item texts: rank, item, lines.

    Counting is a map-side-combined aggregate; the final ordering is a
    distributed top-k, and only ``n`` rows are ranked.
    """
    counts = lines.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("item").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("item").asc()))
    return top.select(rank.cast("int").alias("rank"), "item", "lines")
