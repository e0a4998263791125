"""A small hand-made receipt set covering the unify and cleaning semantics.

All rows are made up for the test: two listing pages and an empty last
page, four fiscal records (k3 has no brand, k4 no items, k5's lookup
failed), three checks (check 3 has no lines) and five lines (the sentinel,
doubled quotes in a name, a null label and an orphan on check 9).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from kassa.operators import receipts as R
from kassa.operators import unify as U

PAGES = [
    '{"receipts":[{"key":"k1","brandId":1,"createdDate":"2024-03-05T10:00:00"},'
    '{"key":"k2","brandId":2,"createdDate":"2024-03-04T11:30:00"}],'
    '"brands":[{"id":1,"name":"Альфа","description":"Продукты"},'
    '{"id":2,"name":"Бета","description":"Аптека"}],"hasMore":true}',
    '{"receipts":[{"key":"k3","brandId":null,"createdDate":"2024-03-03T09:00:00"},'
    '{"key":"k4","brandId":1,"createdDate":"2024-03-02T18:00:00"},'
    '{"key":"k5","brandId":2,"createdDate":"2024-03-01T08:00:00"}],'
    '"brands":[{"id":1,"name":"Альфа","description":"Продукты"},'
    '{"id":2,"name":"Бета","description":"Аптека"}],"hasMore":true}',
    '{"receipts":[],"brands":[],"hasMore":false}',
]
FISCAL = [
    '{"key":"k1","items":[{"name":"Молоко 1л","price":89.9,"quantity":2},'
    '{"name":"Хлеб","price":45.0,"quantity":1}]}',
    '{"key":"k2","items":[{"name":"Аспирин","price":120.0,"quantity":1}]}',
    '{"key":"k3","items":[{"name":"Вода","price":30.0,"quantity":1}]}',
    '{"key":"k4","items":[]}',
]
HEADERS = [(1, "Гамма", "2024-01-05 09:00:00", 224.8), (2, "Дельта", "2024-01-06 12:15:00", 310.0),
           (3, "Гамма", "2024-01-07 20:45:00", 0.0)]
LINES = [(1, "Молоко 1л", 89.9, 2.0, "Молочные"), (1, "Хлеб", 45.0, 1.0, "Не определена"),
         (2, 'Сыр "Гауда", 200г', 250.0, 1.0, "Молочные"), (2, "Кефир", 60.0, 1.0, None),
         (9, "Сок", 99.0, 1.0, "Напитки")]
ITEMS = ["Молоко 1л", "Хлеб", "Аспирин", 'Сыр "Гауда", 200г', "Кефир"]


@pytest.fixture(scope="module")
def tables(spark):
    t0 = dt.datetime(2024, 3, 6, 12, 0, 0)
    pages = spark.createDataFrame(
        [(1, i, t0 + dt.timedelta(seconds=i), b) for i, b in enumerate(PAGES)],
        "run_id long, page_num int, fetched_at timestamp, body string")
    fiscal = spark.createDataFrame([(1, t0 + dt.timedelta(minutes=1 + i), b) for i, b in enumerate(FISCAL)],
                                   "run_id long, fetched_at timestamp, body string")
    headers = spark.createDataFrame(HEADERS, "check_id long, shop_name string, datetime string, sum double")
    lines = spark.createDataFrame(LINES, "check_id long, name string, price double, count double, category string")
    vectors = spark.createDataFrame([(name, [float(i == j) for j in range(8)]) for i, name in enumerate(ITEMS)],
                                    "item string, embeddings array<float>")
    return pages, fiscal, headers, lines, vectors


def test_unify_counts(spark, tables):
    pages, fiscal, headers, lines, vectors = tables
    assert R.flatten_receipts(pages).count() == 6
    scraped = U.scraped_line_items(pages, fiscal)
    assert scraped.count() == 4
    assert scraped.where(F.col("item").isNull()).count() == 1
    tabular = U.tabular_line_items(headers, lines)
    assert tabular.count() == 5
    all_lines = U.all_line_items(scraped, tabular).orderBy("basket_id").collect()
    assert [r["basket_id"] for r in all_lines] == list(range(9))
    assert all(r["total"] is None for r in all_lines[:4]) and all(r["total"] is not None for r in all_lines[4:])
    assert sum(r["item"] == 'Сыр "Гауда", 200г' for r in all_lines) == 1


def test_reruns_multiply_only_in_literal_mode(spark, tables):
    pages, fiscal, *_ = tables
    p2, f3 = pages.unionAll(pages), fiscal.unionAll(fiscal).unionAll(fiscal)
    assert U.scraped_line_items(p2, f3).count() == 4
    assert U.scraped_line_items_literal(p2, f3).count() == 24
