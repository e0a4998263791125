"""Removal of benchmark passages from a training corpus.

Each benchmark item is cut into windows of consecutive normalised words.  The
windows are broadcast as sorted hashes; each document's words are scanned once
against them, and a hash hit counts only if the words themselves agree.

The benchmark is read in blocks of at most ``block_bytes`` of text, so the
broadcast index has a fixed size bound whatever the benchmark's size: with
more than one block, documents pass through the blocks one after the other.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import letter_words, per_text, with_fields
from kassa.sources.stages import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)

FOUND = ("n_words long, n_hit long, items array<string>, "
         "hit_runs array<struct<start: long, end: long>>")


def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` word numbers."""
    n = len(ids) - length + 1
    h = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        h = h * FACTOR + ids[j:j + n]
    return h ^ (h >> np.uint64(29))


class WindowIndex:
    """The windows of a block of benchmark items, by length.

    An item shorter than a window is one window of its own length; an item
    without words has none.  A window is kept as its hash and its place among
    the words of all items, so the index takes about 20 bytes a word.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names, counts, words = [], [], array("I")
        for item_id, text in items:
            before = len(words)
            words.extend(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in letter_words(text))
            self.names.append(item_id)
            counts.append(len(words) - before)
        self.words = np.array(words, dtype=np.uint32)
        owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        lengths = np.minimum(window, np.array(counts, dtype=np.int64))
        last_starts = np.cumsum(counts, dtype=np.int64) - lengths
        self.by_length = []
        for length in np.unique(lengths[lengths > 0]):
            starts = np.flatnonzero((lengths[owner] == length) & (np.arange(len(owner)) <= last_starts[owner]))
            hashes = _hashes(self.words, int(length))[starts]
            order = np.lexsort((owner[starts], hashes))
            hashes, starts = hashes[order], starts[order]
            # A window that an item repeats is kept once.
            again = (hashes[1:] == hashes[:-1]) & (owner[starts[1:]] == owner[starts[:-1]])
            for j in range(length):
                again &= self.words[starts[1:] + j] == self.words[starts[:-1] + j]
            kept = np.concatenate(([True], ~again))
            starts = starts[kept]
            self.by_length.append((int(length), hashes[kept], starts.astype(np.int32), owner[starts]))

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items found."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), dtype=np.uint32, count=len(words))
        edges = np.zeros(len(ids) + 1, dtype=np.int64)
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        items: set[int] = set()
        for length, hashes, places, owners in self.by_length:
            if len(ids) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            wanted = _hashes(ids, length)[starts]
            first = np.searchsorted(hashes, wanted)
            last = np.searchsorted(hashes, wanted, side="right")
            for k in np.flatnonzero(last > first):
                start, rows = starts[k], slice(first[k], last[k])
                same = np.ones(last[k] - first[k], dtype=bool)
                for j in range(length):
                    same &= self.words[places[rows] + j] == ids[start + j]
                if same.any():
                    edges[start] += 1
                    edges[start + length] -= 1
                    items.update(owners[rows][same].tolist())
        return np.cumsum(edges[:-1]) > 0, {self.names[i] for i in items} - {None}


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    step = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [(int(a), int(b)) for a, b in zip(step[::2], step[1::2])]


def _scanner(index) -> Callable:
    """Scan a text and add the finds to those of earlier blocks."""
    scan = index.value.scan

    def one(row: dict) -> tuple:
        words = letter_words(row["text"])
        hit, items = scan(words)
        for run in row["hit_runs"] or []:
            hit[run["start"]:run["end"]] = True
        return len(words), int(hit.sum()), sorted(items.union(row["items"] or [])), _runs(hit)
    return one


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` plus what the benchmark left in them.

    Adds ``n_words``; ``n_hit``, the words inside a benchmark window;
    ``items``, the sorted ids of the items found; and ``hit_runs``, the runs of
    affected words, counted from 0, end exclusive.  Input columns with these
    names are replaced.  A null text has no words, an empty benchmark finds
    nothing, equal rows give equal results, and an item without an id marks
    words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    names = ["n_words", "n_hit", "items", "hit_runs"]
    hit_runs = F.lit(None).cast("array<struct<start: long, end: long>>")
    found_items = F.lit(None).cast("array<string>")
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        index = spark.sparkContext.broadcast(
            WindowIndex([(r["id"], r["text"]) for r in block.collect()], window))
        scan = per_text(FOUND, partial(_scanner, index))
        docs = with_fields(docs, scan(F.struct(
            F.col("text").alias("text"), hit_runs.alias("hit_runs"),
            found_items.alias("items"))), names)
        hit_runs, found_items = F.col("hit_runs"), F.col("items")
        if b < blocks - 1:
            docs = materialize(docs, "decontaminate")
    return docs


def _cut_words(text: str | None, runs: list) -> str | None:
    """The text without the given runs of words."""
    if not runs:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for run in runs:
        kept.append(text[at:places[run["start"]][0]])
        at = places[run["end"] - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, cut: bool = False,
                  least_words: int = 1, **options) -> DataFrame:
    """The corpus without benchmark passages, with its own columns.

    Documents that hold a benchmark window are dropped; with ``cut`` they stay
    and lose the affected words only.  Items of fewer than ``least_words`` words
    are left out, as clean documents hold such texts too.
    """
    benchmark = benchmark.where(F.regexp_count("text", F.lit(WORD.pattern)) >= least_words)
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row__")
    found = find_contamination(docs.select("text", held), benchmark, **options)
    if not cut:
        return found.where("n_hit = 0").select("__row__.*")
    shorter = F.udf(_cut_words, "string")("text", "hit_runs")
    return found.select(F.col("__row__").withField(
        "text", shorter).alias("r")).select("r.*")
