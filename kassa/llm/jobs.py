"""Jobs over a folder of tables: each applies one operator to its whole table
and reports the result per row in comparable columns, with texts and spans as
digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import chat
from kassa.llm.decontaminate import find_contamination
from kassa.llm.expressions import total
from kassa.llm.licenses import find_licenses
from kassa.llm.manifest import build_manifest
from kassa.llm.negatives import mine_hard_negatives
from kassa.llm.packing import pack_sequences
from kassa.llm.pages import extract_main_text
from kassa.llm.private_data import find_private_data
from kassa.llm.quality import MEASURES, judge_quality
from kassa.llm.repeats import remove_repeats
from kassa.llm.scoring import score_texts
from kassa.llm.secrets import find_secrets
from kassa.llm.simhash import near_duplicate_groups
from kassa.llm.texts import sha256_of_joined, span_strings
from kassa.sources.tables import read_table

#: Spans of these kinds are counted and digested.
PRIVATE_KINDS = ["email", "ip", "card", "phone"]
SECRET_KINDS = ["assign", "access", "hex"]


#: Columns of documents that their manifest vouches for.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _span_columns(spans: Column, kinds: list[str]) -> list[Column]:
    """The number of spans of each kind, their digest, and all spans as text."""
    def of(*chosen: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*chosen))

    base = of(*kinds)
    return [*[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds], 
            sha256_of_joined(span_strings(base)).alias("base_sha256"),
            F.array_join(span_strings(spans), ",").alias("spans")]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and what is left."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    gone = total(F.transform("removed", lambda s: s["end"] - s["start"]))
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model learned from the corpus."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_columns(F.col("private_spans"), PRIVATE_KINDS))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in every document."""
    found = find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256_of_joined(F.col("items")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and how many of them look live."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *_span_columns(F.col("secrets"), SECRET_KINDS), live.alias("n_live"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels"), ["doc_id"])
    return judged.select("doc_id", *[F.col("quality")[m].alias(m) for m in [*MEASURES, "base_failed", "kept"]])


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    notices = F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0)).alias("score"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back and digested."""
    return chat.digest_conversations(chat.format_conversations(turns, tokenizer_path()))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether their ``received_text`` fits it."""
    found = build_manifest(docs, MANIFEST_COLUMNS, received={"text": "received_text"})
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", "verified")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
