"""Landing, flattening and unifying the receipt sources, against DuckDB SQL."""

import pytest

from kassa.plans import ingest, ingest_sql, lines, lines_sql
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ingest.flatten_receipts, ingest_sql.FLATTEN_RECEIPTS_SQL),
    (ingest.flatten_brands, ingest_sql.FLATTEN_BRANDS_SQL),
    (ingest.dedupe_brands, ingest_sql.DEDUPE_BRANDS_SQL),
    (ingest.explode_items, ingest_sql.EXPLODE_ITEMS_SQL),
    (ingest.land_receipt_pages, ingest_sql.LAND_RECEIPT_PAGES_SQL),
    (ingest.land_fiscal_records, ingest_sql.LAND_FISCAL_RECORDS_SQL),
    (ingest.receipt_keys_to_fetch, ingest_sql.RECEIPT_KEYS_TO_FETCH_SQL),
    (lines.scraped_line_items, lines_sql.SCRAPED_LINE_ITEMS_SQL),
    (lines.scraped_line_items_literal, lines_sql.SCRAPED_LINE_ITEMS_LITERAL_SQL),
    (lines.tabular_line_items, lines_sql.TABULAR_LINE_ITEMS_SQL),
    (lines.all_line_items, lines_sql.ALL_LINE_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(tables_dir, sql))


def test_reingestion_changes_nothing_but_counts(spark, sf0001):
    from pyspark.sql import functions as F

    from kassa.operators import receipts as R
    from kassa.operators import unify as U
    from kassa.plans import inputs as I

    pages, fiscal = I.page_log(spark, sf0001), I.fiscal_log(spark, sf0001)
    twice_pages, twice_fiscal = pages.unionAll(pages), fiscal.unionAll(fiscal)
    once = R.land_receipts(pages)
    again = R.land_receipts(twice_pages)
    doubled = once.withColumn("listings", F.col("listings") * 2)
    assert_same_rows(spark_rows(again), spark_rows(doubled))
    assert_same_rows(spark_rows(U.scraped_line_items(twice_pages, twice_fiscal)),
                     spark_rows(U.scraped_line_items(pages, fiscal)))
    literal = U.scraped_line_items_literal(twice_pages, twice_fiscal).count()
    assert literal == 4 * U.scraped_line_items_literal(pages, fiscal).count()


def test_later_appends_win(spark, tmp_path):
    """Made-up records of one receipt: the log got an old one first each time."""
    from kassa.plans.lines import line_items_from_raw_logs
    from kassa.sources.rawlog import append_jsonl_gz_text

    page = '{"receipts":[{"key":"k","brandId":1,"createdDate":"2024-01-01T00:00:00"}],"brands":[{"id":1,"name":"b"}]}'
    append = lambda body, log: append_jsonl_gz_text(spark.createDataFrame([(body,)], "body string"), f"{tmp_path}/{log}")
    append(page, "pages")
    for i in range(12):
        append(f'{{"key":"k","items":[{{"name":"item {i}","price":1,"quantity":1}}]}}', "fiscal")
        if i in (0, 1, 10, 11):
            lines = line_items_from_raw_logs(spark, f"{tmp_path}/pages", f"{tmp_path}/fiscal")
            assert [r["item"] for r in lines.collect()] == [f"item {i}"]
