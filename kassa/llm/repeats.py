"""Removal of long passages that stand more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else.  That takes the order of all suffixes only as far as telling
which of them agree in their first ``LENGTH`` bytes.  As in blockwise suffix
sorting with a difference cover:

1. Suffixes at the positions of a difference cover are sorted first, by their
   first bytes.  Any two equal long strings have covered positions at the same
   distance from their starts, fewer than ``PERIOD`` bytes in, so a suffix can
   only tie with another for ``LENGTH`` bytes if its next covered ones tie.
2. The suffixes left, and only those, are sorted by their first ``LENGTH``
   bytes, one block of the order after the other, which bounds memory and
   disk.

Strings are compared by 64-bit hashes, and matches are not checked against the
bytes.  Two different strings with equal hashes would both be removed if their
suffixes are among those left in step 2.  The expected number of such pairs grows
with the square of the corpus: about 2 for 30 GB of text, 2,000 for 1 TB.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kassa.llm import packs as P

LENGTH = 200
#: Every distance modulo the period lies between two positions of the cover.
PERIOD = 133
COVER = [1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121]
PASSES = 4

STEP = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def _powers(factor: int, count: int) -> np.ndarray:
    found = np.full(count, factor, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class Hasher:
    """Hashes of equally long strings within a text, from running sums."""

    def __init__(self, longest: int):
        self.powers = _powers(FACTOR, STEP + longest)
        self.inverses = _powers(pow(FACTOR, -1, 2 ** 64), STEP)

    def hashes(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The hash of ``length`` bytes from each of the sorted ``starts``."""
        found = np.empty(len(starts), dtype=np.uint64)
        for low in range(0, len(text), STEP):
            a, z = np.searchsorted(starts, [low, low + STEP])
            if a < z:
                part = BYTE_VALUES[text[low:low + STEP + length]]
                part *= self.powers[:len(part)]
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part)))
                at = starts[a:z] - low
                found[a:z] = (sums[at + length] - sums[at]) * self.inverses[at]
        return P.mixed(found)


class Repeats:
    """The two sorting steps within one pack."""

    def __init__(self, length: int, period: int, cover: list[int]):
        self.length, self.period = length, period
        self.shared = length - period + 1  # equal bytes from the covered position on
        self.covered = np.isin(np.arange(period), cover)
        self.hasher = Hasher(length)

    def covered_suffixes(self, pack: P.Pack) -> tuple[np.ndarray, np.ndarray]:
        """Covered positions with enough text after them, and their hashes."""
        ends = np.cumsum(pack.sizes)
        starts = [np.flatnonzero(np.resize(self.covered, max(0, size - self.shared + 1))) + end - size
                  for size, end in zip(pack.sizes.tolist(), ends.tolist()) if size >= self.length]
        at = np.concatenate([*starts, np.empty(0, np.int64)]).astype(np.int64)
        return at, self.hasher.hashes(np.frombuffer(pack.text, np.uint8), at, self.shared)

    def open_suffixes(self, pack: P.Pack, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that tie with another as far as the cover tells, and the
        hashes of their first ``length`` bytes."""
        at, hashes = self.covered_suffixes(pack)
        tied = at[_repeated(hashes, P.sums_in(row, "covered"))]
        change = np.zeros(len(pack.text) + 1, dtype=np.int32)
        np.add.at(change, np.maximum(tied - self.period + 1, 0), 1)
        np.add.at(change, tied + 1, -1)
        possible = np.cumsum(change[:-1]) > 0
        for size, end in zip(pack.sizes.tolist(), np.cumsum(pack.sizes).tolist()):
            possible[max(end - size, end - self.length + 1):end] = False
        starts = np.flatnonzero(possible)
        return starts, self.hasher.hashes(np.frombuffer(pack.text, np.uint8), starts, self.length)

    def removed(self, pack: P.Pack, row: dict) -> np.ndarray:
        """Which bytes of the pack lie in a repeated string."""
        starts, hashes = self.open_suffixes(pack, row)
        again = starts[_repeated(hashes, P.sums_in(row, "open"))]
        change = np.zeros(len(pack.text) + 1, dtype=np.int32)
        change[again] += 1
        change[again + self.length] -= 1
        return np.cumsum(change[:-1]) > 0


def _repeated(hashes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Which of a pack's hashes stand elsewhere too, given how often each
    distinct one stands in the corpus."""
    _, place = np.unique(hashes, return_inverse=True)
    return sums[place] > 1


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(hashes, return_counts=True)


def _cut(batches: Iterator[pa.RecordBatch], repeats: tuple, schema: pa.Schema):
    finder = Repeats(*repeats)
    for batch in batches:
        for _, pack, row in P.packs_of(batch):
            gone, end, rows = finder.removed(pack, row), 0, []
            for doc, text in zip(pack.ids, pack.texts()):
                own = gone[end:end + len(text)]
                end += len(text)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0])))).tolist()
                kept = np.frombuffer(text, np.uint8)[~own].tobytes() if edges else text
                rows.append((doc, len(text), list(zip(edges[::2], edges[1::2])), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class _Keys:
    """The keys of one sorting step; tables are built once per task."""

    def __init__(self, step: str, repeats: tuple):
        self.step, self.repeats, self.finder = step, repeats, None

    def __call__(self, pack: P.Pack, row: dict):
        self.finder = self.finder or Repeats(*self.repeats)
        if self.step == "covered":
            return _counted(self.finder.covered_suffixes(pack)[1])
        return _counted(self.finder.open_suffixes(pack, row)[1])


def remove_repeats(docs: DataFrame, length: int = LENGTH, period: int = PERIOD,
                   cover: list[int] = COVER, passes: int = PASSES) -> DataFrame:
    """Every document without the bytes that lie in a repeated string.

    Returns ``doc_id``; ``n_bytes`` of the UTF-8 text; ``removed``, the runs of
    removed bytes; and ``kept``, the other bytes.  All copies of a passage go,
    the first one too, and strings are judged on the text as given.  Null and
    short texts stay as they are (null as empty); repeated rows are repeats.
    ``cover`` must hold every distance modulo ``period``, which must be less
    than ``length``.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    kind = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    repeats = length, period, cover
    packs = P.gather(docs)
    ranges = P.key_ranges(packs, len(cover) / period)
    covered = P.sum_keys(packs, _Keys("covered", repeats), ranges)
    packs = P.store(P.with_sums(packs, {"covered": covered}), "covered", P.PACKS_AT_ONCE)
    opened = P.sum_keys(packs, _Keys("open", repeats), P.key_ranges(packs, 0.5), passes)
    return P.with_sums(packs, {"open": opened}).mapInArrow(
        partial(_cut, repeats=repeats, schema=to_arrow_schema(kind)), kind)
