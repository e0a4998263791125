"""Plans over the unified lines: vectors, profile, representatives, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null
from kassa.operators import impute as M
from kassa.operators import items as It
from kassa.operators import quality as Q
from kassa.plans import inputs as I
from kassa.plans.lines import LINE_INPUTS, all_line_items
from kassa.session import new_run_dir
from kassa.sources.stages import in_small_parts, reusable_stage, stage
from kassa.sources.tables import table_path

PROFILED_COLUMNS = ["item_quantity", "item_price"]


def embedded_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named line with its item's vector; written as a stage, built
    once per set of input files."""
    def build() -> DataFrame:
        return It.embedded_line_items(all_line_items(spark, tables_dir),
                                      I.name_vectors(spark, tables_dir))
    inputs = [table_path(tables_dir, t) for t in LINE_INPUTS + ["name_vectors"]]
    return reusable_stage(spark, "embedded_line_items", inputs, build)


def embedded_line_items_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One representative line (lowest basket_id) per item with a vector."""
    return in_small_parts(spark, lambda: It.embedded_line_items_literal(
        all_line_items(spark, tables_dir), I.name_vectors(spark, tables_dir)), "first-lines")


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One representative row per distinct item text, preferring labelled lines."""
    return It.distinct_items(all_line_items(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer label code per distinct item, -1 when unlabelled."""
    return It.encode_labels(It.distinct_items(all_line_items(spark, tables_dir)))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent item texts over all unified lines."""
    return It.top_items(all_line_items(spark, tables_dir), 100)


def _profiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = embedded_line_items(spark, tables_dir)
    return emb.withColumn("item_type", sentinel_to_null(F.col("item_type")))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the embedded lines, the sentinel counted as null."""
    return Q.null_profile(_profiled(spark, tables_dir))


def iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, 3-IQR fences and outlier counts of quantity and price."""
    return Q.iqr_outlier_report(embedded_line_items(spark, tables_dir), PROFILED_COLUMNS)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded lines with quantity or price outside the 3-IQR fences."""
    return Q.outlier_rows(embedded_line_items(spark, tables_dir), PROFILED_COLUMNS,
                          keep=["basket_id", "item", "item_price", "item_quantity"])


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of quantity and price in one pass."""
    return Q.approx_quartiles(embedded_line_items(spark, tables_dir), PROFILED_COLUMNS)


def _clustered_items(spark: SparkSession, tables_dir: str):
    emb = embedded_line_items(spark, tables_dir)
    labels = It.item_labels(emb.select("basket_id", "item", "item_type")).select("item", "item_type")
    return emb, M.clusters_from_vectors(labels, I.name_vectors(spark, tables_dir))


def cluster_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority label of each (stand-in) item cluster."""
    _, items = _clustered_items(spark, tables_dir)
    return M.cluster_majority(items)


def impute_from_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded lines with missing categories filled; written as a stage."""
    emb, items = _clustered_items(spark, tables_dir)
    return stage(M.impute_lines(emb, items),
                 f"{new_run_dir(spark, 'imputed')}/cleaned_line_items")


def cleaning_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, items, clusters, noise items, filled and output lines."""
    emb, items = _clustered_items(spark, tables_dir)
    imputed = stage(M.impute_lines(emb, items, keep_own=True),
                    f"{new_run_dir(spark, 'imputed')}/cleaned_line_items")
    return M.cleaning_metrics(emb, items, imputed)


def imputed_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, items and filled lines per category after imputation."""
    def count() -> DataFrame:
        emb, items = _clustered_items(spark, tables_dir)
        return M.imputed_category_counts(M.impute_lines(emb, items, keep_own=True))
    return in_small_parts(spark, count, "category-counts")


def imputation_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out item labels that cluster majorities recover."""
    emb, items = _clustered_items(spark, tables_dir)
    reps = It.item_labels(emb.select("basket_id", "item", "item_type")).select("item", "basket_id")
    return M.holdout_accuracy(items, reps)


def cleaned_line_items_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table in literal mode: labelled representatives only, nothing filled."""
    lit = embedded_line_items_literal(spark, tables_dir)
    return lit.where(sentinel_to_null(F.col("item_type")).isNotNull())
