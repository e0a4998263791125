"""Prepare a corpus for training: drop poor documents, near duplicates and
benchmark leaks, mask personal data and secrets, and pack the rest into sequences.

Each stage reads what the one before it wrote, so a lost executor or a stopped
run costs one stage at most.  Null texts count as empty and so are poor; rows
with the same id are judged each by itself, until one of equal texts is left.
Further columns pass through to the last stage, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.llm.decontaminate import decontaminate
from kassa.llm.jobs import tokenizer_path
from kassa.llm.packing import pack_sequences
from kassa.llm.private_data import mask_private_data
from kassa.llm.quality import drop_poor_documents
from kassa.llm.secrets import mask_secrets
from kassa.llm.simhash import drop_near_duplicates
from kassa.sources.stages import materialize
from kassa.sources.tables import read_table

#: Shorter benchmark items, such as one-word answers, are no sign of a leak.
LEAST_LEAK_WORDS = 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), least_words=LEAST_LEAK_WORDS)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data and live-looking secrets."""
    return mask_private_data(mask_secrets(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_distinct_documents),
    ("decontamination", keep_unleaked_documents),
    ("personal_data", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
