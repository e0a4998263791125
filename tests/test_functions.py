"""Column helpers: timestamp parsing, JSON validity, sentinel, stand-in clusters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.functions.labels import sentinel_to_null
from kassa.functions.timestamps import parse_export_datetime, parse_iso_local


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-07T21:02:17", dt.datetime(2024, 3, 7, 21, 2, 17)),
    ("2024-03-07T21:02:17.496", dt.datetime(2024, 3, 7, 21, 2, 17, 496000)),
    ("2024-02-03T03:43:23+03:00", dt.datetime(2024, 2, 3, 0, 43, 23)),
    ("2024-02-03T03:43:23-0130", dt.datetime(2024, 2, 3, 5, 13, 23)),
    ("2024-02-03T03:43:23Z", dt.datetime(2024, 2, 3, 3, 43, 23)),
    ("2024-01-01T01:00:00.5+03:00", dt.datetime(2023, 12, 31, 22, 0, 0, 500000)),
    (None, None),
])
def test_iso_local(spark, text, expected):
    assert _one(spark, parse_iso_local, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2023-07-26 12:58:43", dt.datetime(2023, 7, 26, 12, 58, 43)),
    ("2023-07-26T12:58:43", dt.datetime(2023, 7, 26, 12, 58, 43)),
    ("2023-07-26 12:58:43.123456", dt.datetime(2023, 7, 26, 12, 58, 43, 123456)),
    (None, None),
])
def test_export_datetime(spark, text, expected):
    assert _one(spark, parse_export_datetime, text) == expected


@pytest.mark.parametrize("bad", ["26.07.2023 12:58", "2023-13-26 12:58:43", "2023-07-26", " 2023-07-26 12:58:43"])
def test_bad_datetime_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        _one(spark, parse_export_datetime, bad)


def test_json_object_validity(spark):
    rows = [('{"a": 1}', True), ('{"a": 1', False), ("[1]", False), ("null", False),
            ("", False), (None, False), ('{"a": "x"}', True)]
    df = spark.createDataFrame(rows, "body string, ok boolean")
    got = [(r["ok"], r["v"]) for r in df.select("ok", is_json_object(F.col("body")).alias("v")).collect()]
    assert all(a == b for a, b in got)


def test_sentinel_to_null(spark):
    rows = [("Не определена",), ("не определена",), ("Молочные",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(sentinel_to_null(F.col("c"))).collect()]
    assert got == [None, "не определена", "Молочные", None]


def test_raw_log_round_trip(spark, odd):
    import tempfile

    from kassa.plans import inputs as I
    from kassa.sources.rawlog import append_jsonl_gz_text, read_raw_lines

    folder = tempfile.mkdtemp(prefix="kassa-rawlog-") + "/log"
    bodies = I.fiscal_log(spark, odd).select("body")
    append_jsonl_gz_text(bodies, folder)
    append_jsonl_gz_text(bodies, folder)
    back = read_raw_lines(spark, folder)
    assert back.count() == 2 * bodies.count()
    assert back.exceptAll(bodies.unionAll(bodies)).count() == 0
