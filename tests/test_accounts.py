"""Accounts, budgets, restocking and cheaper offers, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kassa.functions.labels import UNDETERMINED
from kassa.operators import accounts as A
from kassa.operators.offers import best_offers
from kassa.operators.receipts import current_fiscal, flatten_receipts, land_receipts
from kassa.plans import accounts, lines, serving
from kassa.plans import inputs as I
from tests.conftest import assert_same_rows, canon_rows, spark_rows


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def accounts_of(listed):
    """``{key: (account, runs)}`` from ``(run, key)`` pairs."""
    keys = defaultdict(set)
    for run, key in listed:
        keys[run].add(key)
    found, left = {}, set(keys)
    while left:
        group, reached = {left.pop()}, None
        while group != reached:
            reached = set(group)
            held = set().union(*(keys[run] for run in group))
            group |= {run for run in left if keys[run] & held}
        left -= group
        found |= {key: (min(group), len(group)) for run in group for key in keys[run]}
    return found


def expected_accounts(spark, tables):
    listed = flatten_receipts(I.page_log(spark, tables)).where("key is not null")
    return accounts_of([(r["run_id"], r["key"]) for r in listed.select("run_id", "key").collect()])


def fold(name):
    return " ".join(name.lower().replace("ё", "е").split())


def product_namer(spark, tables):
    catalog = [r["item"] for r in I.name_vectors(spark, tables).collect()]
    folded = {}
    for name in sorted(catalog, reverse=True):
        folded[fold(name)] = name

    def product(name):
        text = fold(name)
        if name in catalog:
            return name
        ends = [i for i, c in enumerate(text) if c == " "] + [len(text)]
        known = [text[:end] for end in ends if text[:end] in folded]
        return folded[known[-1]] if known else name
    return product


def upper_middle(values):
    return sorted(values)[int((len(values) - 1) * 0.5 + 0.5)]


def test_accounts(spark, tables):
    expected = [(key, *known) for key, known in expected_accounts(spark, tables).items()]
    assert spark_rows(accounts.receipt_accounts(spark, tables)) == canon_rows(expected)


def test_accounts_through_a_long_chain(spark):
    # Made-up pages for the test: run n lists keys n and n + 1, run 90 stands alone.
    body = '{{"receipts": [{{"key": "{}"}}, {{"key": "{}"}}, {{"key": null}}]}}'
    rows = [(run, 0, dt.datetime(2024, 1, 1), body.format(run, run + 1)) for run in [*range(40, 0, -1), 90, 90]]
    log = spark.createDataFrame(rows, "run_id long, page_num int, fetched_at timestamp, body string")
    expected = [(str(key), 1, 40) for key in range(1, 42)] + [("90", 90, 1), ("91", 90, 1)]
    assert spark_rows(A.receipt_accounts(log)) == canon_rows(expected)
    assert A.receipt_accounts(log.where("false")).collect() == []


def test_restock_dates(spark, tables):
    account, product = expected_accounts(spark, tables), product_namer(spark, tables)
    dates = defaultdict(set)
    for r in serving.receipt_details(spark, tables).collect():
        for item in r["items"] or [] if r["created_at"] else []:
            if item["name"] is not None:
                dates[account[r["key"]][0], product(item["name"])].add(r["created_at"].date())
    expected = []
    for key, days in dates.items():
        days = sorted(days)
        if len(days) > 1:
            gap = upper_middle([(b - a).days for a, b in zip(days, days[1:])])
            expected.append((*key, len(days), gap, days[-1], days[-1] + dt.timedelta(gap)))
    assert spark_rows(accounts.restock_dates(spark, tables)) == canon_rows(expected)


def test_account_budget(spark, tables):
    account, product = expected_accounts(spark, tables), product_namer(spark, tables)
    votes = defaultdict(Counter)
    for r in lines.all_line_items(spark, tables).select("item", "item_type").collect():
        if r["item"] is not None and r["item_type"] not in (None, UNDETERMINED):
            votes[product(r["item"])][r["item_type"]] += 1
    category = {name: min(found, key=lambda kind: (-found[kind], kind)) for name, found in votes.items()}
    items = {r["key"]: r["rec"]["items"] or [] for r in current_fiscal(I.fiscal_log(spark, tables)).collect()}
    spend, receipts = Counter(), defaultdict(set)
    for r in serving.receipt_details(spark, tables).collect():
        month = r["created_at"] and r["created_at"].date().replace(day=1)
        bought = items.get(r["key"], [])
        total = sum(i["sum"] or 0 for i in bought)
        shares = [(category.get(product(i["name"])) if i["name"] is not None else None, (i["sum"] or 0) / total)
                  for i in bought] if total else [(None, 1)]
        for kind, share in shares:
            spend[account[r["key"]][0], month, kind] += (r["total_sum"] or 0) * share
            receipts[account[r["key"]][0], month, kind].add(r["key"])
    got = accounts.account_budget(spark, tables)
    assert_same_rows(spark_rows(got), canon_rows([(*k, len(receipts[k]), v) for k, v in spend.items()]))
    paid = land_receipts(I.page_log(spark, tables)).agg(F.sum("total_sum")).first()[0]
    assert got.agg(F.sum("spend")).first()[0] == pytest.approx(paid)


def test_cheaper_elsewhere(spark, tables):
    product = product_namer(spark, tables)
    offers = defaultdict(list)
    for r in lines.tabular_line_items(spark, tables).collect():
        if None not in (r["item"], r["timestamp"], r["brand_name"], r["item_price"]) and r["item_price"] > 0:
            offers[product(r["item"])].append((r["item_price"], r["brand_name"], r["timestamp"]))
    expected = []
    for r in serving.receipt_details(spark, tables).collect():
        for position, i in enumerate(r["items"] or [] if r["created_at"] else []):
            if i["name"] is None or not (i["price"] or 0) > 0:
                continue
            paid, name = i["price"] / 100, product(i["name"])
            near = [o[:2] for o in offers[name] if abs(o[2] - r["created_at"]) <= dt.timedelta(7)]
            if near and min(near)[0] < paid:
                price, shop = min(near)
                saving = None if i["quantity"] is None else (paid - price) * i["quantity"]
                expected.append((r["key"], position, name, paid, price, shop, saving))
    assert expected
    assert_same_rows(spark_rows(accounts.cheaper_elsewhere(spark, tables)), canon_rows(expected))


def test_best_offers_at_the_ends_of_the_span(spark):
    day, rng = 86_400_000_000, random.Random(3)
    times = [rng.randrange(-40, 40) * day // 2 + rng.choice([-1, 0, 0, 0, 1]) for _ in range(300)]
    offers = [("a" if i % 3 else "b", t, rng.randrange(100)) for i, t in enumerate(times)]
    moments = [(p, rng.randrange(-40, 40) * day // 2) for p in "abc" for _ in range(40)]
    expected = {(p, at, min(o for q, t, o in offers if q == p and abs(t - at) <= 2 * day)) for p, at in moments
                if any(q == p and abs(t - at) <= 2 * day for q, t, _ in offers)}
    got = best_offers(spark.createDataFrame(moments, "product string, at long"),
                      spark.createDataFrame(offers, "product string, at long, offer int"), 2)
    assert spark_rows(got) == canon_rows(expected)
