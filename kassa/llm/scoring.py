"""Scoring texts with an n-gram language model learned from the corpus.

The model is a weighted automaton.  Its states are the contexts seen in
training; an arc for each n-gram seen carries the word's probability there and
leads to the next context; a failure arc carries the weight of backing off to
the next shorter context.  A text is scored in one traversal from left to
right, which carries the state and adds up logarithms.

Counts are smoothed with the shorter context's probabilities as a prior of
weight ``PRIOR``; at the bottom, each word has 0.1 added to its count.

The automaton of a whole corpus has as many arcs as the corpus has distinct
n-grams, so it is never gathered: each pack of documents gets the counts of the
n-grams that occur in it, and builds just the part that its texts traverse.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kassa.llm import packs as P

ORDER = 2
PRIOR = 300.0
ADDED = 0.1
HELD_OUT_OF = 10
#: The end of a text; no word is empty.
END = b""
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id) -> bool:
    """Whether a document is kept out of training, by its id's checksum."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % HELD_OUT_OF == 0


class Tokens:
    """The tokens of a pack, numbered, one text after the other."""

    def __init__(self, pack: P.Pack):
        vocabulary: dict[bytes, int] = defaultdict(count().__next__)
        number = vocabulary.__getitem__
        texts = [[*map(number, text.lower().split()), number(END)] for text in pack.texts()]
        self.lengths = np.array([len(t) for t in texts])
        self.ids = np.fromiter((w for t in texts for w in t), dtype=np.int64, count=self.lengths.sum())
        words = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], dtype=np.uint64)
        self.words = words[self.ids]
        self.position = np.arange(len(self.ids)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.training = np.repeat([not held_out(i) for i in pack.ids], self.lengths)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Where an n-gram ends that lies within one text, and its hash."""
        ends = np.flatnonzero(self.position >= order - 1)
        found = np.zeros(len(ends), dtype=np.uint64)
        for back in range(order - 1, -1, -1):
            found = found * FACTOR + self.words[ends - back]
        return ends, P.mixed(found)


class _Counts:
    """The n-grams of a pack with their number in its training texts."""

    def __init__(self, order: int):
        self.order = order

    def __call__(self, pack: P.Pack, row: dict):
        tokens = Tokens(pack)
        ends, hashes = tokens.ngrams(self.order)
        found, place = np.unique(hashes, return_inverse=True)
        return found, np.bincount(place, weights=tokens.training[ends], minlength=len(found))


class Automaton:
    """The part of the model that the texts of a pack traverse.

    State 0 is the empty context.  ``arcs`` leads from state and word to
    probability and next state, ``failures`` from a state to the weight of
    backing off and the shorter context.
    """

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], total: int, distinct: int, prior: float):
        self.words = int(tokens.ids.max(initial=0)) + 1
        self.arcs: dict[int, tuple[float, int]] = {}
        self.failures: list[tuple[float, int]] = [(0.0, 0)]
        size = len(tokens.ids)
        state = np.zeros(size, dtype=np.int64)  # context that ends at each token
        seen = np.zeros(size)  # its count
        chance = np.full(size, np.nan)
        for order, known in enumerate(counts, 1):
            ends, hashes = tokens.ngrams(order)
            _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            at = ends[first]
            if order == 1:
                value, source = (known + ADDED) / (total + ADDED * (distinct + 1)), np.zeros(len(at), np.int64)
                self.count, self.base = known[place], np.log10(value)[place]
                arc = np.ones(len(at), dtype=bool)
            else:
                value = (known + prior * chance[at]) / (seen[at - 1] + prior)
                source, arc = state[at - 1], known > 0
            shorter = state[at]
            target = shorter.copy()
            if order < len(counts):  # the n-gram is itself a context
                new = np.flatnonzero(known > 0)
                target[new] = len(self.failures) + np.arange(len(new))
                back = np.log10(prior / (known[new] + prior))
                self.failures += zip(back.tolist(), shorter[new].tolist())
            keys = source * self.words + tokens.ids[at]
            self.arcs.update(zip(keys[arc].tolist(), zip(np.log10(value[arc]).tolist(), target[arc].tolist())))
            longest = np.zeros(size)
            longest[ends], chance[ends], state[ends] = known[place], value[place], target[place]
            seen = longest

    def score(self, text: list[int]) -> float:
        """The log10 probability of a text's tokens."""
        state, total, arcs, words = 0, 0.0, self.arcs, self.words
        for word in text:
            while (arc := arcs.get(state * words + word)) is None:
                weight, state = self.failures[state]
                total += weight
            total += arc[0]
            state = arc[1]
        return total


def _score(batches: Iterator[pa.RecordBatch], order: int, total: int, distinct: int, prior: float,
           schema: pa.Schema):
    for batch in batches:
        for _, pack, row in P.packs_of(batch):
            tokens = Tokens(pack)
            counts = [P.sums_in(row, f"counts{n}") for n in range(1, order + 1)]
            model = Automaton(tokens, counts, total, distinct, prior)
            ids, rows, end = tokens.ids.tolist(), [], 0
            for doc, length in zip(pack.ids, tokens.lengths.tolist()):
                own = slice(end, end := end + length)
                rows.append((doc, held_out(doc), length, int((model.count[own] > 0).sum()), total,
                             float(model.base[own].sum()), model.score(ids[own])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def score_texts(docs: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """The log10 probability of every text under a model of the corpus.

    One document in ten, chosen by id, is held out of training.  Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens`` of the whole corpus,
    ``base_score`` (single words only) and ``score``.  Null and empty texts are
    an end alone; repeated rows count repeatedly.
    """
    kind = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("held_out", T.BooleanType()),
        *[T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")],
        *[T.StructField(n, T.DoubleType()) for n in ("base_score", "score")]])
    packs = P.gather(docs)
    ranges = P.key_ranges(packs, 0.15)
    counts = {f"counts{n}": P.sum_keys(packs, _Counts(n), ranges) for n in range(1, order + 1)}
    words = counts["counts1"].agg(F.sum("total").alias("total"), F.sum("n_distinct").alias("distinct")).first()
    return P.with_sums(packs, counts).mapInArrow(partial(
        _score, order=order, total=words["total"] or 0, distinct=words["distinct"] or 0, prior=prior,
        schema=to_arrow_schema(kind)), kind)
