"""Mining hard negatives: vectors of another label that come close to a positive.

Every anchor is scored against all vectors, but most scores are only bounded.
Each vector stores the mean and the deviation of every segment of its
components.  For two segments of n components, the product of the means plus or
minus the product of the deviations, times n, encloses their inner product.  The
sum over all segments so bounds a score.  Pairs that cannot matter are ruled out
with one segment, then with four and with sixteen, and the rest scored exactly.

Anchors travel to the vectors in parts of bounded size; a task passes on only
the best rows of its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.packs import store
from kassa.operators.numbering import number_rows

#: Segments of a vector, from coarse to fine; each number divides the next.
LEVELS = [1, 4, 16]
#: Components become whole numbers of this fraction, so scores are exact.
STEPS = 256
#: Bytes of anchors that are sent to the vectors at once.
PART_BYTES = 32 << 20
#: Anchors that are scored against a batch of vectors at once.
TILE = 256
#: With a smaller share of pairs left, they are scored one by one.
SPARSE = 0.05
NEVER = -np.inf


class Side:
    """Some vectors with their labels, ids and segment summaries."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        self.row, self.id, self.label = (np.asarray(table.column(n)) for n in ("row", "vec_id", "label"))
        self.vector, means, deviations = (_grid(table.column(n)) for n in ("vector", "means", "deviations"))
        self.vector, squares = self.vector.astype(float), deviations ** 2
        self.levels = []
        for segments in LEVELS:
            mean = means.reshape(len(means), segments, -1).mean(2)
            spread = (squares + means ** 2).reshape(len(means), segments, -1).mean(2) - mean ** 2
            self.levels.append((mean, np.sqrt(np.maximum(spread, 0))))
        self.largest = float(np.abs(self.vector).max(initial=0))

    def take(self, rows) -> Side:
        part = object.__new__(Side)
        part.row, part.id, part.label, part.vector = self.row[rows], self.id[rows], self.label[rows], self.vector[rows]
        part.levels = [(m[rows], d[rows]) for m, d in self.levels]
        part.largest = self.largest
        return part


def _grid(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pa.compute.list_flatten(lists)).reshape(len(lists), -1)


def _scores(anchors: Side, points: Side, open_: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Scores of the pairs that are ``open_`` and may lie between the anchors'
    ``least`` and ``most``; the others get ``NEVER``."""
    width = anchors.vector.shape[1]
    reach = width * anchors.largest * points.largest
    slack = 1e-6 + 1e-9 * reach
    for (mean_a, dev_a), (mean_p, dev_p) in zip(anchors.levels, points.levels):
        share = width / mean_a.shape[1]
        middle, spread = share * (mean_a @ mean_p.T), share * (dev_a @ dev_p.T) + slack
        open_ = open_ & (middle + spread >= least[:, None]) & (middle - spread <= most[:, None])
    found = np.full(open_.shape, NEVER)
    a, p = anchors.vector, points.vector
    if np.count_nonzero(open_) < SPARSE * open_.size:
        i, j = open_.nonzero()
        found[i, j] = np.einsum("ij,ij->i", a[i], p[j])
    else:
        np.copyto(found, a @ p.T, where=open_)
    return found


def _best(scores: np.ndarray, points: Side, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with the ``count`` best scores of each anchor, ties by id, and the
    last of those scores, if there are so many."""
    if scores.shape[1] >= count:
        last = np.partition(scores, -count, axis=1)[:, -count]
    else:
        last = np.full(len(scores), NEVER)
    i, j = ((scores >= last[:, None]) & (scores > NEVER)).nonzero()
    order = np.lexsort((points.row[j], points.id[j], -scores[i, j], i))
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return i[place < count], j[place < count], last


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: pa.array(v.astype(np.int32 if n == "place" else np.int64))
                                       for n, v in columns.items()})


def _find_positives(batches: Iterator[pa.RecordBatch], anchors: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of the anchor's own label."""
    every = Side(anchors)
    least = np.full(len(every.row), NEVER)
    for batch in batches:
        points = Side(batch)
        for label in np.unique(points.label):
            same = points.take(points.label == label)
            here = np.flatnonzero(every.label == label)
            for at in np.split(here, range(TILE, len(here), TILE)):
                some = every.take(at)
                scores = _scores(some, same, some.row[:, None] != same.row, least[at], np.full(len(at), np.inf))
                i, j, last = _best(scores, same, count)
                least[at] = np.maximum(least[at], last)
                yield _rows(anchor=some.row[i], anchor_id=some.id[i], positive=same.row[j],
                            positive_id=same.id[j], score=scores[i, j])


def _find_negatives(batches: Iterator[pa.RecordBatch], anchors: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels within each positive's band of scores."""
    every = Side(anchors)
    low, high = (_grid(anchors.column(n)).astype(float) for n in ("lows", "highs"))
    for batch in batches:
        points = Side(batch)
        for at in np.split(np.arange(len(every.row)), range(TILE, len(every.row), TILE)):
            some = every.take(at)
            scores = _scores(some, points, some.label[:, None] != points.label, low[at].min(1), high[at].max(1))
            for k in range(low.shape[1]):
                within = (scores >= low[at, k, None]) & (scores <= high[at, k, None])
                i, j, last = _best(np.where(within, scores, NEVER), points, count)
                low[at, k] = np.maximum(low[at, k], last)
                yield _rows(anchor=some.row[i], place=np.full(len(i), k + 1), negative=points.row[j],
                            negative_id=points.id[j], score=scores[i, j])


def _summaries(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` filled up with zeros to ``width`` components, and the mean
    and deviation of each of their finest segments."""
    length = width // LEVELS[-1]
    added = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)
    segments = F.transform(F.sequence(F.lit(0), F.lit(LEVELS[-1] - 1)), lambda s: F.transform(
        F.slice("vector", s * length + 1, F.lit(length)), lambda x: x.cast("double")))
    spread = lambda s: length * added(F.transform(s, lambda x: x * x)) - F.pow(added(s), F.lit(2))
    return (vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
            .withColumn("segments", segments)
            .withColumn("means", F.transform("segments", lambda s: added(s) / length))
            .withColumn("deviations", F.transform("segments", lambda s: F.sqrt(F.greatest(spread(s), F.lit(0.0))) / length))
            .drop("segments"))


def _first(found: DataFrame, group: list[str], name: str, count: int) -> DataFrame:
    """The ``count`` best rows of each group, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), f"{name}_id", name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels whose score lies within
    ``band`` percent of the positive's.

    ``vectors`` has a whole number ``vec_id``, an ``embedding`` and a whole
    number ``label``; ``is_anchor`` tells which rows are anchors.  Components
    count in steps of 1/256, rounded down, and a score is the inner product of
    those numbers; scores are exact below 2^53.  Higher scores come first, then
    smaller ids.

    Rows with a null id, label, vector or component, or with a component that
    isn't finite, take no part.  Shorter vectors count as filled up with zeros.
    Repeated rows are rows of their own, so one can be the other's positive.
    An empty table and anchors without a positive give no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    # An anchor test may be null, as for a null column; such a row is none.
    usable = (vectors.withColumn("__anchor__", F.coalesce(is_anchor, F.lit(False)))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("__anchor__").alias("anchor"),
                      steps.alias("vector")))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // LEVELS[-1]) * LEVELS[-1]
    points = store(number_rows(_summaries(usable, width), [F.asc("label"), F.asc("vec_id"), F.asc("vector")], "row"),
                   "vectors")
    anchors = points.where("anchor").drop("anchor")
    parts = 1 + anchors.count() * width * 8 // PART_BYTES
    part = F.pmod(F.xxhash64("row"), F.lit(parts))

    def search(anchors: DataFrame, find, count: int, schema: str) -> DataFrame:
        found = []
        for i in range(parts):
            some = anchors.where(part == i).toArrow()
            if some.num_rows:
                found.append(store(points.drop("anchor").mapInArrow(partial(find, anchors=some, count=count), schema), "scores"))
        return reduce(DataFrame.unionByName, found) if found else points.sparkSession.createDataFrame([], schema)

    near = search(anchors, _find_positives, positives,
                  "anchor long, anchor_id long, positive long, positive_id long, score long")
    near = store(_first(near, ["anchor"], "positive", positives).where("score >= 0"), "positives")

    # An anchor with fewer positives gets empty bands for the rest.
    bound = lambda value, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.coalesce(
        F.element_at(F.map_from_entries(F.collect_list(F.struct("rank", value))), k), F.lit(none)))
    bands = near.groupBy(F.col("anchor").alias("row")).agg(
        bound(F.expr(f"({band[0]} * score + 99) div 100"), 1).alias("lows"),
        bound(F.expr(f"({band[1]} * score) div 100"), 0).alias("highs"))
    far = search(anchors.join(bands, "row"), _find_negatives, negatives,
                 "anchor long, place int, negative long, negative_id long, score long")
    far = _first(far, ["anchor", "place"], "negative", negatives)
    pairs = near.select("anchor", "anchor_id", F.col("rank").alias("place"), "positive_id",
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
