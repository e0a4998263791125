"""Fetching missing records: attempts, retries, and stopping at any point."""

import json

import pytest

from kassa.plans.ingest import fetch_missing_records
from kassa.sources.ledger import read_ledger

# Made up for the test: a service that refuses each key a number of times.
REQUESTS = [(f"k{i}", i % 5, None if i % 7 == 3 else float(i)) for i in range(60)]


def service(log_dir, broken=()):
    def fetch(key, attempt, refusals, total):
        with open(f"{log_dir}/{key}", "a") as calls:
            calls.write(f"{attempt}\n")
        if (key, attempt) in broken:
            raise SystemExit("the executor was lost")
        if attempt <= refusals:
            raise ConnectionError("refused")
        return None if total is None else json.dumps({"totalSum": float(total), "key": "another"})
    return fetch


def expected(max_attempts=3):
    rows = []
    for key, refusals, total in REQUESTS:
        fetched = total is not None and refusals < max_attempts
        rows.append((key, fetched, refusals + 1 if fetched else max_attempts, total if fetched else None))
    return sorted(rows)


def table(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(REQUESTS, "key string, refusals int, total double").selectExpr(
        "key", "refusals", "string(total) as total")


def test_retries_and_used_up_attempts(spark, requests, tmp_path):
    (tmp_path / "calls").mkdir()
    found = table(fetch_missing_records(requests, service(tmp_path / "calls"), f"{tmp_path}/run", chunk_keys=25))
    assert found == expected()
    for key, _, attempts, _ in found:
        assert (tmp_path / "calls" / key).read_text().split() == [str(n + 1) for n in range(attempts)]


def test_a_stopped_run_goes_on(spark, requests, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    run = f"{tmp_path}/run"
    with pytest.raises(Exception):
        fetch_missing_records(requests, service(calls, broken={("k6", 2)}), run, chunk_keys=10)
    stored = {(r["key"], r["attempt"]) for r in read_ledger(spark, f"{run}/attempts").collect()}
    assert stored and ("k6", 2) not in stored
    before = {f.name: f.read_text() for f in calls.iterdir()}
    assert table(fetch_missing_records(requests, service(calls), run, chunk_keys=10)) == expected()
    for f in calls.iterdir():
        again = f.read_text()[len(before.get(f.name, "")):].split()
        assert not {(f.name, int(n)) for n in again} & stored
    settled = {f.name: f.read_text() for f in calls.iterdir()}
    assert table(fetch_missing_records(requests, service(calls), run)) == expected()
    assert settled == {f.name: f.read_text() for f in calls.iterdir()}


def test_no_keys(spark, requests, tmp_path):
    assert table(fetch_missing_records(requests.where("false"), service(tmp_path), f"{tmp_path}/run")) == []
