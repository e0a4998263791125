"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of the hashes of
its word shingles have it.  Fingerprints that differ in few bits are linked.

Links are found by pigeonhole: the 64 bits are split into ``BLOCKS`` blocks,
and two fingerprints that differ in ``d`` bits agree in all but ``d`` of them.
So every choice of ``BLOCKS - d`` blocks is a join key, and candidates are
verified by their Hamming distance.  Only distinct fingerprints take part.
Within one key they are joined into chains, never into all pairs.  A key
shared by more than ``MOST`` fingerprints is split further by the same
principle, with keys that leave so few bits open that no group is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import per_text, text_bytes
from kassa.operators.components import connected_components
from kassa.sources.stages import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCKS = 6
FINE_BLOCKS = 16
#: Fingerprints compared in one group.  Keys of all but three of 16 blocks
#: leave 12 bits open, so no group of theirs is larger.
MOST = 1 << 12
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Shingles count as often as they occur.  A text with fewer words is one
    shingle; one without words has the fingerprint 0.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        ones += np.unpackbits(hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _scanner(shingle_words: int) -> Callable:
    return lambda text: (fingerprint(text, shingle_words),)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text of a column."""
    return per_text("bits long", partial(_scanner, shingle_words))(text)["bits"]


def _masks(blocks: int, differing: int) -> list[int]:
    """Bit masks of every choice of all but ``differing`` blocks, signed."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << z) - (1 << a) for a, z in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - differing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _chains(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Fingerprints reachable from each other by close pairs: the members of
    each such set but one, and that one."""
    while len(members) > 1:
        root, members = members[0], members[1:]
        reached = [root]
        while reached and len(members):
            near = np.bitwise_count(members ^ reached.pop()) <= max_bits
            if near.any():
                yield members[near], root
                reached.extend(members[near])
                members = members[~near]


def _link(batches: Iterator[pa.RecordBatch], max_bits: int):
    """Link the fingerprints of each key; rows come sorted by key.  A row with
    no ``b`` is a fingerprint whose key has too many."""
    held = [np.empty((0, 3), dtype=np.int64)]
    overflowing = None

    def groups(rows: np.ndarray):
        nonlocal overflowing
        a, b = [], []
        cuts = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
        for i in np.flatnonzero((ends - starts > 1) | (starts == 0)):
            group = rows[starts[i]:ends[i], 2]
            key = tuple(rows[starts[i], :2])
            if len(group) > MOST or key == overflowing:
                overflowing = key
                a.append(group)
                b.append(None)
                continue
            for near, root in _chains(group.view(np.uint64), max_bits):
                a.append(near.view(np.int64))
                b.append(int(np.uint64(root).view(np.int64)))
        sizes = [len(x) for x in a]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(a) if a else [], pa.int64()),
             pa.array([v for v, n in zip(b, sizes) for _ in range(n)], pa.int64())], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([*held, np.column_stack([c.to_numpy() for c in batch.columns])])
        last = np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0] if len(rows) else 0
        if len(rows) - last > MOST:
            last = len(rows)
        if last:
            yield groups(rows[:last])
        held = [rows[last:]]
    if len(held[0]):
        yield groups(held[0])


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits of
    each other, directly or over others.  ``prints`` has distinct ``bits``."""
    def linked(prints: DataFrame, blocks: int) -> DataFrame:
        keys = F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("i"),
                                            F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                                   for i, m in enumerate(_masks(blocks, max_bits))])).alias("k")
        rows = (prints.select("bits", keys).select("k.i", "k.key", "bits")
                .repartition("i", "key").sortWithinPartitions("i", "key", "bits"))
        return materialize(rows.mapInArrow(partial(_link, max_bits=max_bits), "a long, b long"), "links")

    links = linked(prints, BLOCKS)
    crowded = links.where("b is null").select(F.col("a").alias("bits")).distinct()
    links = links.where("b is not null")
    if not crowded.isEmpty():
        links = links.unionByName(linked(crowded, FINE_BLOCKS).where("b is not null"))
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document itself included.  Null and empty texts have the fingerprint 0
    and are linked like others.  Repeated rows stay, and a component whose ids
    are all null has a null id.
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("bits")),
                         "fingerprints")
    return _grouped(marked, max_bits).select("doc_id", "bits", "component_id")


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows with ``doc_id`` and ``bits``."""
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected_components(close_links(distinct.select("bits"), max_bits))
    rooted = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
              .select("bits", "least", F.coalesce("root", "bits").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("bits", "root", "component_id"), "bits")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with the input's columns.

    The row with the smallest ``doc_id`` stays; of repeated ids, any one row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    held = materialize(docs.select(row, "doc_id", fingerprints(F.col("text"), shingle_words).alias("bits"),
                                   F.monotonically_increasing_id().alias("place")), "documents")
    groups = _grouped(held.select("doc_id", "bits", "place"), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place"))
    kept = groups.groupBy("root").agg(first.alias("first")).select("first.place")
    return held.join(kept, "place", "left_semi").select("row.*")
