"""Report, validation and serving plans, against DuckDB SQL."""

import pytest

from kassa.plans import reports, reports_sql, serving, serving_sql
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (reports.category_spend, reports_sql.CATEGORY_SPEND_SQL),
    (reports.shop_spend, reports_sql.SHOP_SPEND_SQL),
    (reports.brand_monthly_spend, reports_sql.BRAND_MONTHLY_SPEND_SQL),
    (reports.daily_receipt_counts, reports_sql.DAILY_RECEIPT_COUNTS_SQL),
    (reports.duplicate_fiscal_keys, reports_sql.DUPLICATE_FISCAL_KEYS_SQL),
    (reports.orphan_check_lines, reports_sql.ORPHAN_CHECK_LINES_SQL),
    (reports.checks_without_lines, reports_sql.CHECKS_WITHOUT_LINES_SQL),
    (reports.check_total_mismatch, reports_sql.CHECK_TOTAL_MISMATCH_SQL),
    (reports.fiscal_total_mismatch, reports_sql.FISCAL_TOTAL_MISMATCH_SQL),
    (reports.brand_conflicts, reports_sql.BRAND_CONFLICTS_SQL),
    (reports.page_chain_check, reports_sql.PAGE_CHAIN_CHECK_SQL),
    (reports.new_keys_per_run, reports_sql.NEW_KEYS_PER_RUN_SQL),
    (reports.item_price_stats, reports_sql.ITEM_PRICE_STATS_SQL),
    (reports.label_conflicts, reports_sql.LABEL_CONFLICTS_SQL),
    (reports.receipt_join_losses, reports_sql.RECEIPT_JOIN_LOSSES_SQL),
    (reports.ingest_metrics, reports_sql.INGEST_METRICS_SQL),
    (serving.filter_receipts, serving_sql.FILTER_RECEIPTS_SQL),
    (serving.receipt_details, serving_sql.RECEIPT_DETAILS_SQL),
    (serving.search_receipts, serving_sql.SEARCH_RECEIPTS_SQL),
    (serving.page_receipts, serving_sql.PAGE_RECEIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(tables_dir, sql))


def test_approx_distinct_within_three_percent(spark, sf0001):
    exact = duck_rows(sf0001, f"SELECT count(*) FROM ({reports_sql.TOP_ITEM_COUNTS_SQL})")[0][0]
    est = reports.approx_distinct_items(spark, sf0001).first()[0]
    assert abs(est - exact) <= 0.03 * exact


def test_heavy_hitters_bounds(spark, odd):
    exact = dict(duck_rows(odd, reports_sql.TOP_ITEM_COUNTS_SQL))
    n = sum(exact.values())
    got = {r["item"]: r["lines"] for r in reports.approx_top_items(spark, odd).collect()}
    assert len(got) <= 20
    for item, count in exact.items():
        if count > 0.02 * n:
            assert item in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n
