"""Shared steps of operators that read each document's text in Python.

Columns other than the text never leave the JVM: a worker gets Arrow batches
of texts alone and returns one struct per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Maps ASCII letters to lower case and every ASCII character that is neither
#: a letter nor a digit to a space; bytes of other characters stay.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def text_bytes(text: str | None) -> bytes:
    """The text as UTF-8; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters, as UTF-8."""
    return text_bytes(text).translate(WORD_BYTES).split()


def per_text(schema: str, start: Callable[[], Callable[[str | None], tuple]]):
    """A column function that maps a text to a struct, given as a tuple.

    ``start`` runs once per worker task and returns the function applied to
    each text, so indexes and automata are set up once.
    """
    kind = T.StructType.fromDDL(schema)
    arrow = to_arrow_type(kind)

    @F.arrow_udf(returnType=kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = start()
        for texts in batches:
            yield pa.array([one(t.as_py()) for t in texts], type=arrow)

    return run


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the named fields of a struct column; a column of ``df``
    that has one of these names is replaced."""
    held = "__result__"
    keep = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return (df.withColumn(held, result)
            .select(*[F.col(f"`{c}`") for c in keep],
                    *[F.col(held)[n].alias(n) for n in names]))


def sha256_of_joined(items: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def span_strings(spans: Column) -> Column:
    """``kind:start:end`` of each struct of an array."""
    return F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
