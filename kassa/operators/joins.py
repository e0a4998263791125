"""Joins of a large fact table to a lookup table, safe against hot keys.

The lookup side is broadcast only after its size has been *measured* (an
aggregate over the lookup rows, not a planner estimate).  Beyond the limit
the join shuffles, and keys that hold a large share of the fact rows (a
carrier bag on a tenth of all lines, one brand on a quarter of receipts) are
salted: their fact rows spread over ``salt_buckets`` sub-keys and the few
matching lookup rows are copied to each sub-key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.stages import materialize

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 16


def _column_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(dt, T.ArrayType) and isinstance(
            dt.elementType, (T.FloatType, T.IntegerType)):
        size = F.size(c) * 4
    elif isinstance(dt, T.ArrayType) and isinstance(
            dt.elementType, (T.DoubleType, T.LongType)):
        size = F.size(c) * 8
    elif isinstance(dt, (T.ByteType, T.BooleanType)):
        size = F.lit(1)
    elif isinstance(dt, (T.IntegerType, T.FloatType, T.DateType, T.ShortType)):
        size = F.lit(4)
    elif isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType,
                         T.TimestampNTZType)):
        size = F.lit(8)
    else:
        size = F.octet_length(F.to_json(F.struct(c)))
    return F.coalesce(size, F.lit(0)).cast("long")


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s rows, measured with one aggregate pass."""
    widths = [_column_bytes(f) for f in df.schema.fields]
    row = reduce(lambda a, b: a + b, widths, F.lit(ROW_OVERHEAD_BYTES).cast("long"))
    total = df.select(F.sum(row).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return measured_bytes(df) <= max_bytes


def hot_keys(facts: DataFrame, key: str, share: float = 0.01,
             sample_fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Keys holding more than ``share`` of the fact rows, from a sample.

    At most ``1/share`` keys can pass, so the result is small by construction.
    """
    sample = facts.select(key).where(F.col(key).isNotNull()).sample(
        fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return counts.select(key).limit(0)
    return counts.where(F.col("count") > share * total).select(key)


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = 64, spread_by: Column | None = None,
                hot_share: float = 0.01) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key`` (``inner`` or ``left``).

    ``lookup`` is broadcast when its measured size fits; otherwise hot keys
    are salted.  ``spread_by`` picks a fact row's salt (default: a hash of
    the whole row); a unique row id spreads even verbatim duplicates.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    # Written once, the lookup side is measured and joined without being
    # computed twice from its (possibly large) source.
    lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup, max_broadcast_bytes):
        return facts.join(F.broadcast(lookup), key, how)

    # Both sides must salt the same keys, so the sample is taken only once.
    hot = materialize(hot_keys(facts, key, share=hot_share), "hot-keys").withColumn("_hot", F.lit(True))
    spread = spread_by if spread_by is not None else F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])
    salted_facts = (facts.join(F.broadcast(hot), key, "left")
                    .withColumn("_salt", F.when(F.col("_hot"), F.pmod(spread, F.lit(salt_buckets)))
                                .otherwise(F.lit(0)))
                    .drop("_hot"))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = (lookup.join(F.broadcast(hot), key, "left")
                     .withColumn("_salt", F.explode(salts))
                     .drop("_hot"))
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")
