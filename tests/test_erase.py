"""Erasing receipts from the logs."""

import json
from collections import Counter

import pytest

from kassa.operators.erase import cut_receipts
from kassa.operators.receipts import land_fiscal, land_receipts
from kassa.plans import inputs as I
from kassa.plans import serving
from kassa.plans.erase import erase, erase_receipts
from tests.conftest import assert_same_rows, canon_rows, spark_rows


def test_only_the_receipts_are_cut():
    # Made-up page for the test, with the same list in another field.
    body = ' {"old" : [{"key":"a"}], "receipts" :[ {"key":"a","x":1.10}, null , {"key":"b"}],"z":[1,"]"]} '
    assert cut_receipts(body, {0}) == ' {"old" : [{"key":"a"}], "receipts" :[ null,{"key":"b"}],"z":[1,"]"]} '
    assert json.loads(cut_receipts(body, {0, 1, 2})) == {"old": [{"key": "a"}], "receipts": [], "z": [1, "]"]}
    assert json.loads(cut_receipts(body, {2}))["receipts"] == [{"key": "a", "x": 1.1}, None]


def parsed(rows):
    for r in rows:
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            yield r, body


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_a_year_is_erased(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    gone = {r["key"] for r in serving.receipt_details(spark, tables_dir).collect()
            if r["created_at"] and r["created_at"].year == 2023}
    expected = []
    for r, body in parsed(I.page_log(spark, tables_dir).collect()):
        listed = body.get("receipts")
        left = listed and [x for x in listed if x["key"] not in gone]
        erased = len(listed or []) - len(left or [])
        if erased:
            body["receipts"] = left
        expected.append(("page", r["run_id"], r["page_num"], r["fetched_at"], erased,
                         None if listed is None else [x["key"] for x in left], json.dumps(body)))
    for r, body in parsed(I.fiscal_log(spark, tables_dir).collect()):
        if body.get("key") not in gone:
            expected.append(("fiscal", r["run_id"], None, r["fetched_at"], 0, [body.get("key")], json.dumps(body)))
    got = erase_receipts(spark, tables_dir).collect()
    assert gone and any(r["erased"] for r in got)
    assert_same_rows(canon_rows([(*r[:-1], json.dumps(json.loads(r["body"]))) for r in got]), canon_rows(expected))
    given = Counter(r["body"] for t in (I.page_log, I.fiscal_log) for r in t(spark, tables_dir).collect())
    assert not Counter(r["body"] for r in got if not r["erased"]) - given


def test_tables_are_written_without_them(spark, odd, tmp_path):
    pages, fiscal = I.page_log(spark, odd), I.fiscal_log(spark, odd)
    ids = land_receipts(pages).select("key").where("key < '8'")
    erase(pages, fiscal, ids, str(tmp_path))
    for name, table in (("receipts", land_receipts(pages)), ("fiscal", land_fiscal(fiscal))):
        assert_same_rows(spark_rows(spark.read.parquet(f"{tmp_path}/{name}")),
                         spark_rows(table.join(ids, "key", "left_anti")))
    others = serving.receipt_details(spark, odd).join(ids, "key", "left_anti").where("items is not null")
    lines = spark.read.parquet(f"{tmp_path}/scraped_line_items")
    assert 0 < lines.count() <= others.selectExpr("explode(items)").count()
    assert erase(pages.where("false"), fiscal.where("false"), ids, f"{tmp_path}/none").collect() == []
