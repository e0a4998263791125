"""Corpus-wide sums for keys of which a corpus has as many as characters.

Documents are gathered into packs of a few megabytes.  A pack's distinct keys
are sorted as one array and sent out in slices, one per key range, so Spark
moves arrays instead of a row per key.  Each range is summed by itself, in
memory that the number of ranges bounds, and the sums return to the packs in
the order of their keys.  A key that stands everywhere is sent once per pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kassa.llm.texts import text_bytes
from kassa.session import new_run_dir
from kassa.sources.stages import shuffles_removed

PACK_BYTES = 2 << 20
RANGE_KEYS = 1 << 20
#: Packs that a task reads at once, and about as many as it joins with sums.
PACKS_AT_ONCE = 8


class Pack(NamedTuple):
    """Some documents: their ids, their sizes in bytes and their joined texts."""

    ids: list
    sizes: np.ndarray
    text: bytes

    def texts(self) -> Iterator[bytes]:
        at = 0
        for size in self.sizes.tolist():
            yield self.text[at:at + size]
            at += size


def store(df: DataFrame, label: str, read_at_once: int | None = None) -> DataFrame:
    """Write a table compactly to the shared work folder and read it back.

    Spark decodes thousands of rows of a row group at once.  ``read_at_once``
    limits a row group's rows, for rows of several megabytes.
    """
    path = new_run_dir(df.sparkSession, label)
    writer = df.write.option("compression", "zstd")
    if read_at_once:
        writer = writer.option("parquet.block.row.count.limit", read_at_once)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gather(docs: DataFrame) -> DataFrame:
    """The packs of all documents, a row each."""
    kind = T.StructType([
        T.StructField("pack", T.LongType()), T.StructField("ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("text", T.BinaryType())])
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def out() -> pa.RecordBatch:
            row = [number], [ids], [[len(t) for t in texts]], [b"".join(texts)]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(text_bytes(text.as_py()))
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield out()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield out()

    return store(docs.select("doc_id", "text").mapInArrow(run, kind), "packs", PACKS_AT_ONCE)


def packs_of(batch: pa.RecordBatch) -> Iterator[tuple[int, Pack, dict]]:
    """Each row's pack number, pack and other columns."""
    for i in range(batch.num_rows):
        row = {n: batch.column(n)[i] for n in batch.schema.names}
        pack = Pack(row.pop("ids").as_py(), np.array(row.pop("sizes").as_py(), dtype=np.int64),
                    row.pop("text").as_py())
        yield row.pop("pack").as_py(), pack, row


def key_ranges(packs: DataFrame, keys_per_byte: float) -> int:
    """A power of two of key ranges that keeps each at about ``RANGE_KEYS``."""
    size = packs.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 << max(3, int(size * keys_per_byte / RANGE_KEYS).bit_length())


def _send(batches, keys: Callable, ranges: int, first: int, last: int):
    edges = np.arange(first, last, dtype=np.uint64) * np.uint64(2 ** 64 // ranges)
    for batch in batches:
        for number, pack, row in packs_of(batch):
            found, values = keys(pack, row)
            cuts = [*np.searchsorted(found, edges).tolist(),
                    len(found) if last == ranges else
                    int(np.searchsorted(found, np.uint64(last * (2 ** 64 // ranges))))]
            spans = [(first + i, a, z) for i, (a, z) in enumerate(zip(cuts, cuts[1:])) if a < z]
            yield pa.RecordBatch.from_pydict({
                "range": pa.array([s[0] for s in spans], pa.int64()),
                "pack": pa.array([number] * len(spans), pa.int64()),
                "keys": pa.array([found[a:z].tobytes() for _, a, z in spans], pa.binary()),
                "values": pa.array([values[a:z].astype("<u4").tobytes() for _, a, z in spans], pa.binary())})


def _sum(table: pa.Table) -> pa.Table:
    """Sum the values of each key over all packs."""
    keys = [np.frombuffer(k.as_buffer(), "<u8") for k in table.column("keys")]
    values = np.concatenate([np.frombuffer(v.as_buffer(), "<u4") for v in table.column("values")])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, weights=values, minlength=len(distinct)).astype("<i8")
    back = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
    rest = [0] * (len(keys) - 1)
    return pa.table({
        "pack": table.column("pack"), "range": table.column("range"),
        "sums": pa.array([b.tobytes() for b in back], pa.binary()),
        "n_distinct": pa.array([int((sums > 0).sum()), *rest], pa.int64()),
        "total": pa.array([int(sums.sum()), *rest], pa.int64())})


def sum_keys(packs: DataFrame, keys: Callable, ranges: int, passes: int = 1) -> DataFrame:
    """For each pack and key range, the corpus-wide sums of the pack's keys.

    ``keys`` maps a pack and its row's other columns to sorted distinct 64-bit
    keys and their values.  Summing takes ``passes`` over the packs, one group
    of ranges at a time, which divides the space it needs.  One row of each
    range also has the range's number of keys with a positive sum and total.
    """
    found = []
    for i in range(passes):
        part = partial(_send, keys=keys, ranges=ranges, first=ranges * i // passes, last=ranges * (i + 1) // passes)
        sent = packs.mapInArrow(part, "range long, pack long, keys binary, values binary")
        found.append(store(sent.groupBy("range").applyInArrow(
            _sum, "pack long, range long, sums binary, n_distinct long, total long"), "sums"))
    both = found[0]
    for more in found[1:]:
        both = both.unionByName(more)
    return both


def with_sums(packs: DataFrame, sums: dict[str, DataFrame]) -> DataFrame:
    """Packs with the sums of their keys as one binary column per name.

    A task gets about ``PACKS_AT_ONCE`` packs, however large the corpus: it
    holds all their sums at once, which Spark cannot spill.
    """
    tasks = max(1, -(-packs.count() // PACKS_AT_ONCE))
    packs = packs.repartition(tasks, "pack")
    for name, table in sums.items():
        ordered = F.array_sort(F.collect_list(F.struct("range", "sums")))
        joined = F.transform(ordered, lambda s: s["sums"])
        packs = packs.join(table.repartition(tasks, "pack").groupBy("pack").agg(joined.alias(name)), "pack", "left")
    return packs


def sums_in(row: dict, name: str) -> np.ndarray:
    """The sums of a pack's keys, in the order of the keys."""
    parts = row[name].as_py() or []
    return np.frombuffer(b"".join(parts), "<i8")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all key ranges."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
