"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.sources.stages import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root);
    nodes that are their own root are left out.

    ``links`` has the columns ``a`` and ``b``.  Links are rewired in rounds
    until every node points to its root: first each node's larger neighbours,
    then its smaller ones are hung below its smallest neighbour.  The number of
    links never grows, no node's neighbours are gathered in one place, and
    each round is written to the shared work folder.
    """
    links = _hung(links.where("a != b"))
    before = None
    while True:
        links = materialize(_rewire(_rewire(links, larger=True), larger=False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _hung(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.join(least, "a")
    if larger:
        return _hung(hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    moved = hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _hung(moved.unionByName(least.select("a", F.col("least").alias("b"))))
