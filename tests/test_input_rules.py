"""Rules for what the inputs may hold, each on a few hand-written rows."""

import pytest
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.functions.timestamps import parse_export_datetime, parse_iso_local
from kassa.operators.joins import lookup_join
from kassa.operators.reports import ingest_metrics


def test_only_one_whole_json_object_is_valid(spark):
    # Deliberately broken texts among valid ones.
    cases = {'{"a":1}': True, ' {} ': True, '{"a":{"b":[1,"}"]}}': True, '{"a":1}{"b":2}': False,
             '{"a":1} x': False, "{'a':1}": False, '{"a":1': False, "[1]": False, "1": False, "": False,
             '{"a":1},"b":{}': False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "body string")
    got = {r[0]: r[1] for r in df.select("body", is_json_object(F.col("body"))).collect()}
    assert got == {**cases, None: False}


def test_fiscal_objects_without_a_key_count_as_records(spark):
    pages = spark.createDataFrame([], "run_id long, page_num int, fetched_at timestamp, body string")
    fiscal = spark.createDataFrame([(1, None, '{"totalSum":5}'), (1, None, '{"key":"k"}'), (1, None, "{")],
                                   "run_id long, fetched_at timestamp, body string")
    row = ingest_metrics(pages, fiscal).first()
    assert (row["fiscal_records"], row["invalid_fiscal"]) == (2, 1)


@pytest.mark.parametrize("parse, text", [(parse_iso_local, "2024-01-02T03:04:05\n"),
                                         (parse_export_datetime, "2024-01-02 03:04:05\n")])
def test_dates_with_a_line_break_fail(spark, parse, text):
    with pytest.raises(Exception, match="unparsable"):
        spark.createDataFrame([(text,)], "t string").select(parse(F.col("t"))).collect()


def test_shuffled_lookup_matches_a_plain_join(spark):
    facts = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, 7).when(
        F.col("id") % 5 > 0, F.col("id") % 50).alias("key"))
    lookup = spark.range(40).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    for how in ("inner", "left"):
        got = lookup_join(facts, lookup, "key", how, max_broadcast_bytes=0)
        wanted = facts.join(lookup, "key", how)
        assert got.count() == wanted.count()
        assert got.select(wanted.columns).exceptAll(wanted).isEmpty()
