"""Plan shape and partitioning independence."""

import pytest
from pyspark.sql import functions as F

from kassa.operators.numbering import number_rows
from kassa.plans import cleaning, ingest, lines, reports, serving


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.land_receipt_pages, ingest.land_fiscal_records, lines.scraped_line_items,
    lines.tabular_line_items, cleaning.embedded_line_items, cleaning.distinct_items,
    cleaning.impute_from_clusters, cleaning.outlier_rows, reports.new_keys_per_run,
    reports.item_price_stats, reports.label_conflicts, serving.receipt_details,
    serving.search_receipts,
], ids=lambda f: f.__name__)
def test_no_cartesian_products(spark, sf0001, job):
    plan = _physical(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_numbering_ignores_input_partitioning(spark):
    # Made-up rows for the test, with repeated and null values.
    rows = [(i % 7 if i % 5 else None, f"x{i % 11}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    one = number_rows(df.coalesce(1), order, "n").orderBy("n").collect()
    many = number_rows(df.repartition(13), order, "n").orderBy("n").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
    assert [r["n"] for r in one] == list(range(500))
