"""Finding secrets, told apart from examples by who else has them.

Candidates are found by pattern.  A password or key that stands in documents of
many owners is a widely copied example; one that a single owner has looks live.
So the hashes of all candidates are counted by distinct repositories and owners
over the whole corpus, and each find says how many have it.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.joins import lookup_join
from kassa.sources.stages import materialize

VALUE = "[A-Za-z0-9+/_.=-]"
#: Patterns by kind, each with the group that holds the secret and the least
#: length of that group.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(""" + VALUE + "+)", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]{24,})", 24),
    ("github", "(gh[oprsu]_[A-Za-z0-9]{36,})", 40),
    ("webtoken", r"(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})", 30),
    ("private_key", "(-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----)", 27),
]
#: A value that at most so many owners have counts as theirs.
OWNERS = 1


def _matches(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Non-overlapping matches, leftmost first: kind, start, end and the hash
    of the secret.

    Each extracted piece is a match with the text since the one before, so
    running lengths give the positions.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{pattern}"), F.lit(0))

    def add(found: Column, piece: Column) -> Column:
        match = F.regexp_substr(piece, F.lit(pattern))
        value = F.regexp_extract(match, pattern, 1)
        end = found["at"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), (end - F.length(match)).cast("long").alias("start"),
                        end.cast("long").alias("end"), F.xxhash64(value).alias("hash"))
        return F.struct(end.alias("at"), F.when(
            F.length(value) >= least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, hash: bigint>>")
    return F.when(text.rlike(pattern), F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda a: a["spans"])).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by kind and start."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(text, *p) for p in PATTERNS])


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source",
                 owners: int = OWNERS) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document.

    Each secret has its kind, start and end (code points, end exclusive), the
    number of distinct ``repositories`` and ``owners`` that have its value
    anywhere in the corpus, and ``live``: whether at most ``owners`` of them
    do.  Secrets are sorted by start, then by kind in the order of
    ``PATTERNS``.  A null or empty text has none; a null owner is one of its
    own; repeated rows stay.
    """
    held = materialize(docs.select(
        F.monotonically_increasing_id().alias("place"), "doc_id",
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        candidates(F.col("text")).alias("spans")), "candidates")
    each = held.select("place", "repository", "owner", F.inline("spans"))
    spread = each.groupBy("hash").agg(F.count_distinct("repository").alias("repositories"),
                                      F.count_distinct("owner").alias("owners"))
    order = F.array_position(F.array(*[F.lit(p[0]) for p in PATTERNS]), F.col("kind"))
    secret = F.struct("start", order.alias("order"), "kind", "end", "repositories", "owners",
                      (F.col("owners") <= owners).alias("live"))
    found = (each.drop("repository", "owner").join(spread, "hash")
             .groupBy("place").agg(F.array_sort(F.collect_list(secret)).alias("secrets")))
    return held.join(found, "place", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def mask_secrets(docs: DataFrame, owner: str = "source", owners: int = OWNERS) -> DataFrame:
    """``docs`` with live-looking secrets replaced by ``[SECRET]``.

    Widely copied examples stay, as do null and empty texts and texts without
    secrets.  Equal rows are masked alike.
    """
    key = F.sha2("text", 256)
    held = materialize(docs.select(key.alias("__key__"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                                   F.inline(candidates(F.col("text")))), "candidates")
    live = (held.groupBy("hash").agg(F.count_distinct("owner").alias("owners"))
            .where(F.col("owners") <= owners).select("hash"))
    spans = held.join(live, "hash").groupBy("__key__").agg(
        F.array_sort(F.collect_set(F.struct("start", (-F.col("end")).alias("end")))).alias("__live__"))

    def replace(done: Column, span: Column) -> Column:
        """The text up to the end of a span that starts behind the last one."""
        new = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"].cast("int") - done["at"]),
                       F.lit("[SECRET]"))
        behind = span["start"] >= done["at"]
        return F.struct(F.when(behind, new).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], -span["end"].cast("int")).alias("at"))

    masked = F.aggregate("__live__", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), replace,
                         lambda d: F.concat(d["text"], F.substring(F.col("text"), d["at"] + 1, F.length("text"))))
    return (lookup_join(docs.withColumn("__key__", key), spans, "__key__", "left")
            .withColumn("text", F.when(F.col("__live__").isNull(), F.col("text")).otherwise(masked))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
