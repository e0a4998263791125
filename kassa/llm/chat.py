"""Formatting conversations for supervised training, with loss masks.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three marks are
single tokens of their own, so tokens never straddle the border between
template and text.  Any ``<|`` inside a role or text gets a backslash between
its two characters (and one more if it has some already), which keeps texts
from posing as marks and can be undone exactly.

A conversation is rendered whole and encoded once, with the offset of each
token.  The assistant's turns are spans of the rendered text; binary search
over the sorted token offsets turns them into token ranges, the loss mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
LEARNED_ROLE = "assistant"
#: A conversation longer than this is rendered and encoded in parts that end
#: with a turn, so that one conversation of any length fits in memory.
PART_CHARS = 1 << 21


def escape(text: str) -> str:
    """Make every ``<|`` harmless."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns and the span of each text to learn from."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), learned


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(r), unescape(t)) for r, t in TURN_PATTERN.findall(formatted)]


def token_ranges(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The range of tokens that lie in each span; empty spans have none.

    ``offsets`` holds the start and end of each token in order.
    """
    spans = [s for s in spans if s[0] < s[1]]
    if not spans:
        return []
    starts, ends = np.array(spans).T
    first = np.searchsorted(offsets[:, 1], starts, side="right")
    last = np.searchsorted(offsets[:, 0], ends, side="left")
    return list(zip(first.tolist(), last.tolist()))


def load_tokenizer(path: str):
    """The tokenizer with the template's marks as tokens of their own."""
    from tokenizers import Tokenizer, processors

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def _format(batches: Iterator[pa.RecordBatch], path: str, schema: pa.Schema):
    tokenizer = load_tokenizer(path)
    rows: list[tuple] = []
    held: list[tuple[str, str]] = []
    current, part, chars = None, 0, 0

    def finish() -> None:
        nonlocal chars
        text, spans = render(held)
        code = tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(code.offsets, dtype=np.int64).reshape(-1, 2)
        ranges = token_ranges(offsets, spans)
        learned = [(int(offsets[a, 0]), int(offsets[z - 1, 1])) for a, z in ranges]
        rows.append((current, part, text, code.ids, ranges, learned))
        held.clear()
        chars = 0

    def out() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return made

    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (conv != current or chars > PART_CHARS):
                finish()
                part = part + 1 if conv == current else 0
            current = conv
            held.append((role or "", text or ""))
            chars += len(text or "")
        if rows:
            yield out()
    if held:
        finish()
        yield out()


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Render and encode conversations, given as a row per turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; equal turn
    numbers are ordered by role and text, nulls come first, and a null role or
    text is empty.  Returns ``conv_id``, ``part`` (0, and more only for very
    long conversations), ``formatted``, ``token_ids``, ``loss_tokens`` (ranges
    of tokens to learn from) and ``loss_chars`` (the same in code points).

    A conversation's turns are streamed through one task in order, a part at a
    time.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    kind = T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("part", T.LongType()),
        T.StructField("formatted", T.StringType()), T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("loss_tokens", span), T.StructField("loss_chars", span)])
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(partial(_format, path=tokenizer, schema=to_arrow_schema(kind)), kind)


def _digest(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    current, n_turns, loss_chars, chars = None, 0, 0, 0
    turns = loss = None

    def out() -> pa.RecordBatch:
        row = (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    for batch in batches:
        for conv, part, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
            if part == 0:
                if turns:
                    yield out()
                current, n_turns, loss_chars, chars = conv, 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in parse(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for s in spans:
                learned = unescape(formatted[s["start"]:s["end"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
            chars += len(formatted)
    if turns:
        yield out()


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return a row for each.

    ``formatted`` must come straight from ``format_conversations``, whose
    tasks hold the parts of a conversation together and in order.  Returns
    ``conv_id``; ``n_turns``; ``turns_sha256`` of each turn's role and text,
    each followed by a line break; ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask; and ``formatted_chars``.
    """
    kind = T.StructType([
        T.StructField("conv_id", formatted.schema["conv_id"].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])
    return formatted.select("conv_id", "part", "formatted", "loss_chars").mapInArrow(
        partial(_digest, schema=to_arrow_schema(kind)), kind)
