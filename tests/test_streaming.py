"""Streaming ingest: stop-and-restart equals one batch run over the whole log."""

import datetime as dt
import os
import tempfile

import pytest

from kassa.operators import receipts as R
from kassa.operators import reports as Rep
from kassa.operators import unify as U
from kassa.plans import inputs as I
from kassa.streaming import jobs as J
from tests.conftest import assert_same_rows, spark_rows


def _split(df, folder, parts):
    """Land ``df`` as ``parts`` files, in table order, returning their paths."""
    rows = df.collect()
    paths = []
    size = -(-len(rows) // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        df.sparkSession.createDataFrame(rows[i * size:(i + 1) * size], df.schema) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture
def landed(spark, odd):
    """Page and fiscal logs of the odd tables cut into five landings each."""
    root = tempfile.mkdtemp(prefix="kassa-stream-")
    pages = _split(I.page_log(spark, odd), os.path.join(root, "stage_pages"), 5)
    fiscal = _split(I.fiscal_log(spark, odd), os.path.join(root, "stage_fiscal"), 5)
    return root, pages, fiscal


def _land(paths, target, upto):
    os.makedirs(target, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(target, os.path.basename(p))
        if not os.path.exists(dest):
            os.symlink(p, dest)


def _stream_dir(target):
    return os.path.join(target, "*", "*.parquet")


def test_receipts_survive_restarts(spark, odd, landed):
    root, pages, _ = landed
    src = os.path.join(root, "pages")
    folders = J.StreamFolders(os.path.join(root, "work"))
    for upto in (2, 2, 4, 5):
        _land(pages, src, upto)
        got = J.ingest_pages_incremental(spark, _stream_dir(src), folders, max_files_per_trigger=1)
    expected = R.land_receipts(I.page_log(spark, odd))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_fiscal_newest_record_wins_across_restarts(spark, odd, landed):
    root, _, fiscal = landed
    src = os.path.join(root, "fiscal")
    folders = J.StreamFolders(os.path.join(root, "work"))
    for upto in (1, 3, 5):
        _land(list(reversed(fiscal)), src, upto)
        got = J.stream_fiscal_upsert(spark, _stream_dir(src), folders, max_files_per_trigger=1)
    expected = R.land_fiscal(I.fiscal_log(spark, odd))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_lines_daily_and_metrics_after_restarts(spark, odd, landed):
    root, pages, fiscal = landed
    psrc, fsrc = os.path.join(root, "pages"), os.path.join(root, "fiscal")
    folders = J.StreamFolders(os.path.join(root, "work"))
    for upto in (3, 5):
        _land(pages, psrc, upto)
        _land(fiscal, fsrc, 5 - upto + 1 if upto < 5 else 5)
        lines = J.stream_line_items(spark, _stream_dir(psrc), _stream_dir(fsrc), folders, 1)
        metrics = J.stream_run_metrics(spark, _stream_dir(psrc), _stream_dir(fsrc), folders, 1)
    daily = J.stream_daily_receipt_counts(spark, _stream_dir(psrc),
                                          J.StreamFolders(os.path.join(root, "daily")), 2)
    pl, fl = I.page_log(spark, odd), I.fiscal_log(spark, odd)
    assert_same_rows(spark_rows(lines), spark_rows(U.scraped_line_items(pl, fl)))
    assert_same_rows(spark_rows(metrics), spark_rows(Rep.ingest_metrics(pl, fl)))
    assert_same_rows(spark_rows(daily), spark_rows(Rep.daily_receipt_counts(R.land_receipts(pl))))


def test_batch_stopped_before_its_commit_counts_once(spark, odd):
    """A job may stop after merging a batch or after replacing the buckets."""
    folders = J.StreamFolders(tempfile.mkdtemp(prefix="kassa-replay-"))
    batch = J._receipt_batch(I.page_log(spark, odd))
    J.receipts_table(folders).prepare(batch, 0)
    for _ in range(2):
        J.receipts_table(folders).upsert(batch, 0)
    got = J.read_receipts(spark, J.receipts_table(folders))
    assert_same_rows(spark_rows(got), spark_rows(R.land_receipts(I.page_log(spark, odd))))


def test_batch_rewrites_only_the_buckets_of_its_keys(spark):
    folders = J.StreamFolders(tempfile.mkdtemp(prefix="kassa-buckets-"))
    table = J.metrics_table(folders, "pages")
    row = lambda run: spark.createDataFrame([(run, 1, 0, 2, 0, 0)], ", ".join(
        f"{f.name} long" for f in J.METRICS.fields[:-1]))
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(table.path + "/rows") for f in fs if f.endswith(".parquet")}
    for run in range(20):
        table.upsert(row(run), run)
    before = files()
    table.upsert(row(3), 20)
    assert len(before - files()) == 1
    assert {r["run_id"]: r["pages"] for r in table.read(spark).collect()} == {r: 1 + (r == 3) for r in range(20)}


def test_repeated_batch_keeps_what_the_other_stream_added(spark):
    """A fiscal batch stops before its commit, pages land, and it is repeated."""
    folders = J.StreamFolders(tempfile.mkdtemp(prefix="kassa-shared-"))
    row = lambda *counts: spark.createDataFrame([(1, *counts)], ", ".join(f"{f.name} long" for f in J.METRICS.fields[:-1]))
    both = J.metrics_table(folders, "pages"), J.metrics_table(folders, "fiscal")
    both[1].upsert(row(0, 0, 0, 5, 1), 0)
    both[0].upsert(row(3, 1, 30, 0, 0), 0)
    J.metrics_table(folders, "fiscal").upsert(row(0, 0, 0, 5, 1), 0)
    assert [tuple(r) for r in J.read_metrics(spark, both).collect()] == [(1, 3, 1, 30, 5, 1)]

    vectors = lambda names: spark.createDataFrame([(n, ("encoded", [1.0])) for n in names], 
                                                  "item string, vector struct<source:string,embeddings:array<float>>")
    both = J.vectors_table(folders, "fiscal"), J.vectors_table(folders, "lines")
    both[0].upsert(vectors("ab"), 0)
    both[1].upsert(vectors("bcd"), 0)
    J.vectors_table(folders, "fiscal").upsert(vectors("ab"), 0)
    assert sorted(r["item"] for r in J.read_vectors(spark, both).collect()) == list("abcd")


def test_a_few_receipts_rewrite_only_their_buckets(spark, tmp_path):
    """Made-up receipts: records land before or after their page, and a newer
    one replaces the lines of its receipt."""
    folders = J.StreamFolders(f"{tmp_path}/work")

    def land(minute: int, pages: range, records: range, item: str) -> dict:
        at = dt.datetime(2024, 1, 1, 0, minute)
        listed = ",".join(f'{{"key":"k{i}","brandId":1,"createdDate":"2024-01-01T00:00:00"}}' for i in pages)
        spark.createDataFrame([(minute, 0, at, f'{{"receipts":[{listed}],"brands":[{{"id":1,"name":"b"}}]}}')], J.PAGE_LOG) \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        bodies = [(minute, at, f'{{"key":"k{i}","items":[{{"name":"{item} {i}"}}]}}') for i in records]
        spark.createDataFrame(bodies, J.FISCAL_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/fiscal")
        lines = J.stream_line_items(spark, f"{tmp_path}/pages", f"{tmp_path}/fiscal", folders)
        return sorted(r["item"] for r in lines.collect())

    rows = f"{tmp_path}/work/tables/purchases/rows"
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(rows) for f in fs if f.endswith(".parquet")}
    assert land(1, range(200), range(100, 300), "old") == sorted(f"old {i}" for i in range(100, 200))
    before = files()
    assert land(2, range(200, 203), range(3), "new") == sorted(
        [f"old {i}" for i in range(100, 203)] + [f"new {i}" for i in range(3)])
    assert 0 < len(files() - before) <= 6 < len(before)
    assert land(0, range(0), range(3), "late") == sorted(
        [f"old {i}" for i in range(100, 203)] + [f"new {i}" for i in range(3)])


def test_daily_counts_follow_a_receipt_to_another_day(spark, tmp_path):
    """An earlier-fetched listing arrives late and moves the only receipt of a day."""
    folders = J.StreamFolders(f"{tmp_path}/work")
    for i, day in [(2, "2024-01-05"), (1, "2024-01-04")]:
        body = f'{{"receipts":[{{"key":"k","brandId":1,"createdDate":"{day}T10:00:00","totalSum":5}}]}}'
        page = spark.createDataFrame([(i, 0, dt.datetime(2024, 2, i), body)], J.PAGE_LOG)
        page.coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        got = J.stream_daily_receipt_counts(spark, f"{tmp_path}/pages", folders)
        assert [tuple(r) for r in got.collect()] == [(dt.date.fromisoformat(day), 1, 1, 5.0)]


def test_names_are_encoded_once(spark, tmp_path):
    """Made-up names land in two runs; the encoder notes each text it sees."""
    seen = f"{tmp_path}/seen"

    def load():
        def encode(texts, prompt):
            with open(seen, "a") as f:
                f.writelines(f"{prompt}:{t}\n" for t in texts)
            return [[float(len(t)), 1.0] for t in texts]
        return encode

    stored = spark.createDataFrame([("tea", [3.0]), ("tea", [3.0]), ("oil", None)], "item string, embeddings array<float>")
    folders = J.StreamFolders(f"{tmp_path}/work")
    for i, names in enumerate([["tea", "oil", None, "oil"], ["oil", "tea", "Oil", ""]]):
        items = ",".join(f'{{"name":"{n}"}}' for n in names if n is not None)
        record = spark.createDataFrame([(i, None, f'{{"key":"k","items":[{items}]}}')], J.FISCAL_LOG)
        record.coalesce(1).write.mode("append").parquet(f"{tmp_path}/fiscal")
        lines = spark.createDataFrame([(i, n, 1.0, 1.0, None) for n in names], J.CHECK_LINES)
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        got = J.stream_item_vectors(spark, f"{tmp_path}/fiscal", f"{tmp_path}/lines", stored, load, folders)
    assert {r["item"]: (r["source"], r["embeddings"]) for r in got.collect()} == {
        "tea": ("stored", [3.0]), "oil": ("encoded", [3.0, 1.0]), "Oil": ("encoded", [3.0, 1.0]),
        "": ("encoded", [0.0, 1.0])}
    assert sorted(open(seen).read().split("\n")[:-1]) == ["clustering:", "clustering:Oil", "clustering:oil"]
