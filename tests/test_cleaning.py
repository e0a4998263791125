"""Embedding, profiling and imputation plans, against DuckDB SQL."""

import pytest

from kassa.plans import cleaning, cleaning_sql
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (cleaning.embedded_line_items, cleaning_sql.EMBEDDED_LINE_ITEMS_SQL),
    (cleaning.embedded_line_items_literal, cleaning_sql.EMBEDDED_LINE_ITEMS_LITERAL_SQL),
    (cleaning.distinct_items, cleaning_sql.DISTINCT_ITEMS_SQL),
    (cleaning.encode_labels, cleaning_sql.ENCODE_LABELS_SQL),
    (cleaning.top_items, cleaning_sql.TOP_ITEMS_SQL),
    (cleaning.null_profile, cleaning_sql.NULL_PROFILE_SQL),
    (cleaning.iqr_outlier_report, cleaning_sql.IQR_OUTLIER_REPORT_SQL),
    (cleaning.outlier_rows, cleaning_sql.OUTLIER_ROWS_SQL),
    (cleaning.cluster_majority, cleaning_sql.CLUSTER_MAJORITY_SQL),
    (cleaning.impute_from_clusters, cleaning_sql.IMPUTE_FROM_CLUSTERS_SQL),
    (cleaning.cleaned_line_items_literal, cleaning_sql.CLEANED_LINE_ITEMS_LITERAL_SQL),
    (cleaning.cleaning_metrics, cleaning_sql.CLEANING_METRICS_SQL),
    (cleaning.imputed_category_counts, cleaning_sql.IMPUTED_CATEGORY_COUNTS_SQL),
    (cleaning.imputation_holdout_accuracy, cleaning_sql.IMPUTATION_HOLDOUT_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(tables_dir, sql))
