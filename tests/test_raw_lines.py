"""Line items from gzip logs whose lines hold a response and nothing else."""

import gzip
import json
import os

from kassa.plans.lines import line_items_from_raw_logs


def _write(folder, *files):
    os.makedirs(folder)
    for i, lines in enumerate(files):
        with gzip.open(f"{folder}/part-{i}.json.gz", "wt", encoding="utf-8") as f:
            f.writelines(json.dumps(x, ensure_ascii=False) + "\n" for x in lines)


def test_first_listing_and_last_record_count(spark, tmp_path):
    listing = lambda day: {"brands": [{"id": 1, "name": "Чай", "description": None}], "receipts": [
        {"key": "k", "brandId": 1, "createdDate": f"2024-01-{day:02d}T00:00:00"}]}
    record = lambda name: {"key": "k", "items": [{"name": name, "price": 2, "quantity": 1}]}
    # A later file is small, so Spark may read it before or beside the first.
    _write(f"{tmp_path}/pages", [listing(9)] + [listing(d) for d in range(1, 9)], [listing(1)])
    _write(f"{tmp_path}/fiscal", [record(f"item {i}") for i in range(50)], [record("old"), record("new")])
    rows = line_items_from_raw_logs(spark, f"{tmp_path}/pages", f"{tmp_path}/fiscal").collect()
    assert [(r["timestamp"].day, r["brand_name"], r["item"]) for r in rows] == [(9, "Чай", "new")]
