"""A Merkle manifest of a dataset: one root digest vouches for every row.

Rows are the leaves.  They stand in one tree per group (such as a language),
ordered by key; every run of eight nodes has the digest of their joined digests
as its parent, until one node is left, the group's subroot.  The subroots, in
the order of their groups, form the last tree, whose top is the root.

Spark builds a tree in aligned blocks of 512 nodes.  A block keeps each of its
levels as one string of 64 hex digits a node, so SQL substrings of fixed width
are whole runs to hash, and those beside a node are its siblings.  The tops of
the blocks are the nodes of the next, 512 times smaller round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.packs import store
from kassa.operators.joins import lookup_join
from kassa.operators.numbering import number_rows

FANOUT = 8
DIGITS = 64
#: Levels that one block holds below its top, and how many nodes that makes.
BLOCK_LEVELS = 3
BLOCK_NODES = FANOUT ** BLOCK_LEVELS
PATH = "array<struct<left: string, right: string>>"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as ``-`` if null, else as its length in
    bytes, a colon and the value, so that no two rows read the same."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return _sha256(F.concat(*[told(v) for v in values]))


def fold(leaf: Column, path: Column) -> Column:
    """The top of the tree that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: _sha256(F.concat(s["left"], node, s["right"])))


def _parents(level: Column) -> Column:
    run = FANOUT * DIGITS
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda i: _sha256(F.substring(level, i, F.lit(run)))), "")


def _siblings(level: Column, place: Column) -> Column:
    """The digests left and right of a node in its run."""
    first = (place - place % FANOUT) * DIGITS
    here = place * DIGITS
    return F.struct(F.substring(level, first + 1, here - first).alias("left"),
                    F.substring(level, here + DIGITS + 1, first + (FANOUT - 1) * DIGITS - here).alias("right"))


def _prove(nodes: DataFrame, last: bool = False) -> DataFrame:
    """For the ``item`` of each node, its ``path`` of siblings up to the
    ``root``, and its tree's ``subroot``.

    ``nodes`` has the ``tree``, the node's place ``at`` in it, the tree's
    ``size`` in nodes, the ``node`` and the ``item``.  ``last`` marks the tree
    of the subroots themselves.
    """
    block = F.floor(F.col("at") / BLOCK_NODES).cast("long").alias("block")
    blocks = nodes.groupBy("tree", "size", block).agg(
        F.array_sort(F.collect_list(F.struct("at", "node", "item"))).alias("run"))
    blocks = blocks.withColumn("level0", F.array_join(F.transform("run", lambda n: n["node"]), ""))

    # A tree of one block ends at its first lone node; other blocks have all levels.
    def ended(i: int) -> Column:
        return (F.col("size") <= BLOCK_NODES) & (F.length(f"level{i}") <= DIGITS)

    for i in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(ended(i), F.col(f"level{i}"))
                                   .otherwise(_parents(F.col(f"level{i}"))))
    blocks = store(blocks.withColumnRenamed(f"level{BLOCK_LEVELS}", "top"), "manifest-blocks")

    trees = blocks.agg(F.count("*").alias("blocks"), F.max("size").alias("size")).first()
    within = F.struct("tree", "block").alias("item")
    if (trees["size"] or 0) > BLOCK_NODES:
        above = _prove(blocks.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK_NODES).cast("long").alias("size"),
            F.col("top").alias("node"), within), last)
    elif not last:
        subroots = number_rows(blocks.select("tree", "block", "top"), [F.asc("tree")], "at")
        above = _prove(subroots.select(
            F.lit("").alias("tree"), "at", F.lit(trees["blocks"]).cast("long").alias("size"),
            F.col("top").alias("node"), within), last=True).withColumn("subroot", F.lit(None).cast("string"))
    else:
        above = blocks.select(within, F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"),
                              F.col("top").alias("root"))
    blocks = blocks.join(above.select("item.*", F.col("path").alias("above"), "subroot", "root"), ["tree", "block"])

    def siblings(at: Column) -> Column:
        found = [F.when(~ended(i), _siblings(F.col(f"level{i}"), F.floor(at % BLOCK_NODES / FANOUT ** i).cast("int")))
                 for i in range(BLOCK_LEVELS)]
        return F.filter(F.array(*found), lambda s: s.isNotNull())

    proven = F.transform("run", lambda n: F.struct(n["item"].alias("item"), siblings(n["at"]).alias("path")))
    return (blocks.select(F.coalesce("subroot", "top").alias("subroot"), "root", "above", F.inline(proven))
            .select("item", F.concat("path", "above").alias("path"), "subroot", "root"))


def build_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang",
                   received: Mapping[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs``: the ``key``, the row's digest ``leaf`` over
    ``columns``, its ``path`` of siblings up to the root, the ``subroot`` of its
    ``group`` and the ``root``.

    ``received`` checks a copy of the dataset: it names, for columns of the
    manifest, those that hold the copy's values.  Two more columns then tell
    the ``folded_root`` to which the copy's row leads and whether it is
    ``verified``.

    Nulls are values of their own and come first, as groups and as keys.
    Repeated keys are ordered by digest; equal rows stay separate leaves.  An
    empty text differs from a null one.  An empty table gives an empty manifest.
    Columns not named here play no part, whatever they are called.
    """
    copied = received or {}
    leaf = row_digest([F.col(f"`{c}`") for c in columns])
    now = row_digest([F.col(f"`{copied.get(c, c)}`") for c in columns]) if copied else F.lit(None).cast("string")
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-")).alias("tree"),
                       F.col(f"`{key}`").alias("key"), leaf.alias("leaf"), now.alias("now"))
    # Digests are written first, so that sorting doesn't read the texts again.
    placed = number_rows(store(rows, "manifest-leaves"), [F.asc("tree"), F.asc_nulls_first("key"), F.asc("leaf")], "at")
    trees = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    leaves = lookup_join(placed, trees, "tree", spread_by=F.col("at"))
    found = _prove(leaves.select("tree", (F.col("at") - F.col("first")).alias("at"), "size", F.col("leaf").alias("node"),
                                 F.struct("key", "leaf", "now").alias("item")))
    manifest = found.select(F.col("item.key").alias(key), "item.leaf", "path", "subroot", "root",
                            *([fold(F.col("item.now"), F.col("path")).alias("folded_root")] if copied else []))
    return manifest.withColumn("verified", F.col("folded_root") == F.col("root")) if copied else manifest
