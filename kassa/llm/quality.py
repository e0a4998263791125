"""Quality rules with risk-controlled thresholds.

Each document gets a defect score, the largest of its measures relative to a
typical limit for that measure.  How high a score a document may have is
decided per stratum (by default its language) on labelled documents: a cutoff
is safe if an exact binomial test shows, after correction for all cutoffs and
strata tried, that it rejects no more than a share ``risk`` of good documents.
Of the safe cutoffs, the one that removes most poor documents net of good ones
is used.  A stratum with too few labels for any safe cutoff keeps all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.expressions import let, total
from kassa.operators.joins import lookup_join
from kassa.sources.stages import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Largest share of good documents that a stratum's cutoff may reject, and the
#: chance that any cutoff of any stratum breaks this.
RISK = 0.01
ERROR = 0.05
CUTOFFS = [0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _characters(text: Column, kinds: str) -> Column:
    """How many characters of a text are among ``kinds``."""
    return F.length(text) - F.length(F.translate(text, kinds, ""))


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur more than once.

    Windows are sorted by hash, so that equal ones are neighbours; each
    repeated window then adds the words up to the next one's start.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]).alias("hash"), i.alias("at")))
    starts = let(F.sort_array(windows), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda w, k: (F.get(s, k - 1)["hash"] == w["hash"])
                 | (F.get(s, k + 1)["hash"] == w["hash"])), lambda w: w["at"])))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(let(starts, lambda s: total(
        F.transform(s, lambda at, k: F.least(F.get(s, k + 1) - at, F.lit(WINDOW)).cast("long")))))


def measures(text: Column) -> Column:
    """A struct of a text's measures; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in word triples that occur more than once; and
    ``capitals``, the share of capitals A-Z among the characters of words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    chars = F.length(F.translate(text, SPACES, "")).cast("long")
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        chars.alias("word_chars"),
        _characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        (_characters(text, CAPITALS) / F.greatest(chars, F.lit(1))).alias("capitals")))


def fails_basic_rules(m: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def defect_score(m: Column) -> Column:
    """The largest measure relative to its typical limit: one symbol in two
    words, 40 % capitals, 30 % repeated words, one repeated line in 20 words."""
    words = F.greatest(m["n_words"], F.lit(1))
    return F.greatest(m["n_symbols"] / words / 0.5, m["capitals"] / 0.4,
                      m["n_repeat_words"] / words / 0.3, m["n_dup_lines"] / words / 0.05)


def most_allowed(n: Column, risk: float, error: Column) -> Column:
    """The largest ``k`` for which at most ``k`` of ``n`` events have a chance
    of ``error`` or less if each has the chance ``risk``; -1 if none has.

    Sums the binomial distribution's terms, each from the logarithm of the
    one before; the result lies below the mean, where the sum stops.
    """
    n = n.cast("double")
    first = F.struct((n * F.log(F.lit(1 - risk))).alias("term"), F.lit(0.0).alias("sum"),
                     F.lit(-1).cast("long").alias("k"))

    def add(a: Column, i: Column) -> Column:
        reached = a["sum"] + F.exp(a["term"])
        return F.struct(
            (a["term"] + F.log(F.greatest(n - i, F.lit(1e-300)) / (i + 1)) + F.log(F.lit(risk / (1 - risk)))).alias("term"),
            reached.alias("sum"), F.when(reached <= error, i.cast("long")).otherwise(a["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(n * risk).cast("int")), first, add, lambda a: a["k"])


def safe_cutoffs(scored: DataFrame, risk: float = RISK, error: float = ERROR,
                 cutoffs: list[float] = CUTOFFS) -> DataFrame:
    """``stratum`` and ``cutoff`` for each stratum that has a safe cutoff.

    ``scored`` has ``stratum``, ``score`` and ``good`` of labelled documents.
    """
    good, out = F.col("good"), F.col("score") >= F.col("cutoff")
    counts = materialize(
        scored.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
        .groupBy("stratum", "cutoff").agg(
            F.count_if(good).alias("n"), F.count_if(good & out).alias("lost"),
            F.count_if(~good & out).alias("caught")), "cutoffs")
    tests = F.lit(error / max(1, counts.count()))
    safe = counts.where(F.col("lost") <= most_allowed(F.col("n"), risk, tests)).where("caught > lost")
    return safe.groupBy("stratum").agg(F.max_by(
        "cutoff", F.struct(F.col("caught") - F.col("lost"), "cutoff")).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str], stratum: str = "lang",
                  risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The columns ``keep`` of every document, and the verdict on it.

    Adds ``quality``, a struct of the measures, ``base_failed`` and ``kept``.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows with nulls
    are ignored, repeated ones count repeatedly.  A null stratum is one of its
    own.  Without labels, only the basic rules reject.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    held = materialize(docs.select(
        row, "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        measures(F.col("text")).alias("m")), "measures").withColumn("score", defect_score(F.col("m")))
    passing = held.where(~fails_basic_rules(F.col("m"))).select("doc_id", "stratum", "score")
    known = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = safe_cutoffs(passing.join(known, "doc_id"), risk, error)
    judged = lookup_join(held, cutoffs, "stratum", "left")
    failed = fails_basic_rules(F.col("m"))
    verdict = F.col("m").withField("base_failed", failed).withField(
        "kept", ~failed & F.coalesce(F.col("score") < F.col("cutoff"), F.lit(True)))
    return judged.select("row.*", verdict.alias("quality"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, with the input's columns."""
    held = docs.withColumn("__row__", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return judge_quality(held, labels, ["__row__"], **options).where("quality.kept").select("__row__.*")
