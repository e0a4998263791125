"""The report of log fields, and receipts landed with all their fields."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from kassa.operators.fields import field_report, receipt_fields
from kassa.operators.receipts import land_receipts
from kassa.plans import inputs as I
from kassa.plans.ingest import log_field_report
from tests.conftest import assert_same_rows, canon_rows, spark_rows

LOG = "run_id long, page_num int, fetched_at timestamp, body string"


def _log(spark, rows):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(run, i, start + dt.timedelta(hours=hour), body)
                                  for i, (run, hour, body) in enumerate(rows)], LOG)


def test_paths_types_and_news(spark):
    # Made-up bodies for the test; run 2 was fetched before run 1.
    log = _log(spark, [
        (1, 5, '{"a": {"b": [1, "x", null, [true]]}, "A": 2.5}'), (1, 5, '{"A": 7}'), (1, 5, '{"A": 7}'),
        (2, 1, '{"A": 1, "": {"": []}}'), (2, 1, '{"A": '), (2, 1, '[1]'), (2, 0, None), (3, 9, '{}'),
        (3, 9, '{"A": "1", "big": ' + "9" * 500 + ', "half \\ud800": 1}')])
    assert spark_rows(field_report(log)) == canon_rows([
        (1, "a", "object", 1, True), (1, "a.b", "array", 1, True), (1, "a.b[]", "number", 1, True),
        (1, "a.b[]", "string", 1, True), (1, "a.b[]", "null", 1, True), (1, "a.b[]", "array", 1, True),
        (1, "a.b[][]", "boolean", 1, True), (1, "A", "number", 3, False), (2, "A", "number", 1, True),
        (2, "", "object", 1, True), (2, ".", "array", 1, True), (3, "A", "string", 1, True),
        (3, "big", "number", 1, True), (3, "half ?", "number", 1, True)])


def test_nothing_landed(spark):
    assert field_report(_log(spark, [])).collect() == []


def _expected(rows, source):
    counts, landed = Counter(), {}

    def walk(run, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "number")
        if path is not None:
            counts[run, path, kind] += 1
        for name, v in value.items() if isinstance(value, dict) else ():
            walk(run, name if path is None else path + "." + name, v)
        for v in value if isinstance(value, list) else ():
            walk(run, path + "[]", v)

    for r in rows:
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            landed[r["run_id"]] = min(landed.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
            walk(r["run_id"], None, body)
    seen, report = set(), []
    for run in sorted(landed, key=lambda run: (landed[run], run)):
        of_run = {k: n for k, n in counts.items() if k[0] == run}
        report += [(source, *k, n, k[1:] not in seen) for k, n in of_run.items()]
        seen |= {k[1:] for k in of_run}
    return report


def test_report_of_both_logs(spark, odd):
    expected = (_expected(I.page_log(spark, odd).collect(), "page")
                + _expected(I.fiscal_log(spark, odd).collect(), "fiscal"))
    assert_same_rows(spark_rows(log_field_report(spark, odd)), canon_rows(expected))


def test_undeclared_fields_stay_readable(spark, odd, tmp_path):
    # Made-up pages for the test; the second listing of k is the earlier one.
    log = _log(spark, [(1, 5, '{"receipts": [{"key": "k", "bonus": 3}]}'),
                       (1, 2, '{"receipts": [{"key": "k", "bonus": {"points": 7}}, {"key": null}]}'),
                       (1, 1, '{"receipts": null}'), (1, 1, '{"receipts"')])
    receipt_fields(log).write.parquet(f"{tmp_path}/fields")
    back = spark.read.parquet(f"{tmp_path}/fields")
    assert [tuple(r) for r in back.select("key", F.variant_get("fields", "$.bonus.points", "int")).collect()] == [("k", 7)]
    pages = I.page_log(spark, odd)
    sums = receipt_fields(pages).select("key", F.try_variant_get("fields", "$.totalSum", "double"))
    assert_same_rows(spark_rows(sums), spark_rows(land_receipts(pages).select("key", "total_sum")))
