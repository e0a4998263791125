"""The stored tables that requests for a few receipts read."""

import re

import pytest

from kassa.operators import search as X
from kassa.operators import serving as S
from kassa.operators.receipts import land_receipts
from kassa.plans import inputs as I
from kassa.plans import serving
from tests.conftest import assert_same_rows, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_index_finds_what_reading_all_names_finds(spark, request, which):
    """Queries of any length, with other case, spaces, and no hit at all."""
    tables_dir = request.getfixturevalue(which)
    details = serving.receipt_details(spark, tables_dir).checkpoint()
    by_text = X.receipts_by_text(details).checkpoint()
    by_piece = X.texts_by_piece(by_text).checkpoint()
    for query in ["МОЛОКО", "моло", "ко ", "м", "", "1л", "нет такого", "%_", "ооо"]:
        for limit, offset in [(50, 0), (7, 20)]:
            assert_same_rows(spark_rows(X.search_index(by_piece, by_text, query, limit, offset)),
                             spark_rows(S.search_receipts(details, query, limit, offset)))


def test_requests_read_only_their_parts(spark, sf0001):
    months = _plan(serving.filter_receipts(spark, sf0001))
    assert "PartitionFilters: [isnotnull(month" in months and "from_json" not in months
    # The id is made up.
    one = _plan(serving.receipts_by_id(spark, sf0001, ["e220a8397b1dcdaf"]))
    assert "PartitionFilters: [isnotnull(bucket" in one and "from_json" not in one
    search = _plan(serving.search_receipts(spark, sf0001))
    assert "In(piece, [" in search and re.search(r"PartitionFilters: \[[^]]*bucket", search)
    pages = _plan(serving.page_receipts(spark, sf0001))
    assert "PartitionFilters: [isnotnull(part" in pages and "from_json" not in pages


def test_pages_follow_on_each_other(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "RANKS", 64)
    receipts = land_receipts(I.page_log(spark, odd))
    S.by_rank(receipts).write.partitionBy("part").parquet(f"{tmp_path}/ranked")
    ranked = spark.read.parquet(f"{tmp_path}/ranked")
    keys = [r["key"] for r in S.page_of_newest(ranked.select("key", "created_at"), 0, 10**6, 0).collect()]
    size = len(keys) // 4
    for page in range(6):
        rows = sorted(S.page_receipts(ranked, page, size).collect())
        first = page * size
        assert [(r["position"], r["key"]) for r in rows] == list(enumerate(keys))[first:first + size]
        assert all(r["has_more"] == (first + size < len(keys)) for r in rows)
    assert S.page_receipts(S.by_rank(receipts.where("false"))).collect() == []
