"""Packing tokenised documents into training sequences.

Documents are cut into pieces of at most one sequence.  Full pieces are
sequences already.  The others are placed online by the sum-of-squares rule:
with ``n[h]`` open sequences filled to level ``h``, a piece goes where the sum
of ``n[h]**2`` ends up smallest, which keeps the levels balanced and so finds
an exact fit for most pieces.  The level array has one entry per level,
whatever the number of documents.

Each Spark partition packs its own rows, so nothing is shuffled.  What is
still open at the end of a partition is cut anew into full sequences, and the
last tokens into sequences of falling powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Tokens a worker gathers before it hands rows on.
OUT_TOKENS = 1 << 20


#: How byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the ``tokenizers`` library, for the faster
    ``tiktoken``, which gives the same ids if ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    # In such files, printable Latin-1 characters stand for their own bytes
    # and characters from 256 on for the other bytes in order.
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    vocabulary = {k: i for k, i in held["model"]["vocab"].items() if k not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))]
              for m in held["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids don't follow the order of merges")
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, special_tokens=special,
        mergeable_ranks={bytes(byte[c] for c in k): i for k, i in vocabulary.items()})


class SumOfSquares:
    """Open sequences by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)  # levels 1 .. size - 1 are in use
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece into the best open or a new sequence; return it if full."""
        n, size = self.count, self.size
        # Change of the sum of squares on leaving level h and reaching h + length;
        # new sequences leave no level, and full ones are not counted.
        cost = 2 * (n[length:size + 1] - n[:size + 1 - length] + 1)
        cost[0] = 2 * n[length] + 1
        cost[-1] = 1 - 2 * n[size - length] if length < size else 0
        cost[1:][n[1:size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = int(cost.argmin())
        sequence = self.open[level].pop() if level else []
        n[level] -= level > 0
        sequence.append(piece)
        if level + length == size:
            return sequence
        n[level + length] += 1
        self.open[level + length].append(sequence)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all sequences that are still open."""
        return [p for level in self.open for s in level for p in s]


def _recut(pieces: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Lay pieces end to end and cut them into full sequences, the last tokens
    into sequences of falling powers of two."""
    left = sum(len(p[2]) // 4 for p in pieces)
    room, sequence = 0, []
    for doc, start, ids, total in pieces:
        while ids:
            if not room:
                if sequence:
                    yield sequence
                room, sequence = min(size, 1 << left.bit_length() - 1), []
            part, ids = ids[:4 * room], ids[4 * room:]
            n = len(part) // 4
            sequence.append((doc, start, part, total))
            start, room, left = start + n, room - n, left - n
    if sequence:
        yield sequence


def _pack(batches: Iterator[pa.RecordBatch], path: str, size: int, schema: pa.Schema):
    encode, levels = load_encoding(path).encode_to_numpy, SumOfSquares(size)
    number = TaskContext.get().partitionId() << 40
    end = np.array([END_ID], dtype="<u4").tobytes()
    rows, tokens = [], 0

    def add(sequence: list[tuple]) -> None:
        nonlocal number, tokens
        offset = 0
        for doc, start, ids, total in sequence:
            rows.append((doc, start, len(ids) // 4, total, number, offset, ids))
            offset += len(ids) // 4
        number, tokens = number + 1, tokens + offset

    def out() -> pa.RecordBatch:
        nonlocal tokens
        made = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        tokens = 0
        return made

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
            total = len(ids) // 4
            for start in range(0, total, size):
                piece = (doc, start, ids[4 * start:4 * (start + size)], total)
                if full := levels.place(piece, len(piece[2]) // 4):
                    add(full)
            if tokens > OUT_TOKENS:
                yield out()
    for sequence in _recut(levels.rest(), size):
        add(sequence)
        if tokens > OUT_TOKENS:
            yield out()
    if rows:
        yield out()


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, the same on every
    executor.  A document is its token ids and then one end id, so a null or
    empty text is the end id alone.  Returns a row per piece: ``doc_id``;
    ``start``, the piece's first token in its document; ``length``;
    ``doc_tokens``; ``sequence_id`` and ``offset``, where it lies; and
    ``token_ids``, little-endian 32-bit numbers.  Repeated rows are packed
    repeatedly; other columns are ignored.
    """
    long = T.LongType()
    kind = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *[T.StructField(n, long) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")],
        T.StructField("token_ids", T.BinaryType())])
    pack = partial(_pack, path=tokenizer, size=size, schema=to_arrow_schema(kind))
    return docs.select("doc_id", "text").mapInArrow(pack, kind)
