"""Price levels of shops, against a direct solution of the least squares."""

from collections import defaultdict

import numpy as np
import pytest

from kassa.operators.shops import shop_price_levels
from tests.conftest import assert_same_rows, canon_rows, spark_rows
from tests.test_accounts import accounts_of, upper_middle


def expected(rows):
    prices = defaultdict(list)
    for r in rows:
        shop = (r["brand_name"] or "").strip().lower()
        if shop and r["item"] is not None and (r["item_price"] or 0) > 0:
            prices[shop, r["item"]].append(r["item_price"])
    shops, items = (sorted({pair[i] for pair in prices}) for i in (0, 1))
    equations = np.zeros((len(prices), len(shops) + len(items)))
    for row, (shop, item) in enumerate(prices):
        equations[row, shops.index(shop)] = equations[row, len(shops) + items.index(item)] = 1
    solved = np.linalg.lstsq(equations, np.log([upper_middle(p) for p in prices.values()]), rcond=None)[0]
    level = dict(zip(shops, solved))
    sets = accounts_of(prices)
    first = {shop: sets[item][0] for shop, item in prices}
    mean = {root: np.mean([level[s] for s in shops if first[s] == root]) for root in set(first.values())}
    return [(s, first[s], sum(pair[0] == s for pair in prices), float(np.exp(level[s] - mean[first[s]]))) for s in shops]


LINES = "brand_name string, item string, item_price double"


def test_sets_chains_and_odd_rows(spark):
    # Made-up prices: a to e form a chain, x and y a set, z stands alone.
    rows = [(s, f"i{n + k}", 10.0 * (n + 1) * (k + 2) ** 0.5) for n, s in enumerate("abcde") for k in (0, 1)]
    rows += [("x", "j", 5.0), (" Y ", "j", 10.0), ("Y", "j", 20.0), ("y", "k", 1.0), ("z", "only", 3.0),
             ("z", None, 3.0), ("z", "free", 0.0), (None, "j", 4.0), ("  ", "j", 4.0), ("w", "j", None)]
    table = spark.createDataFrame(rows, LINES)
    got = shop_price_levels(table)
    assert_same_rows(spark_rows(got), canon_rows(expected(table.collect())))
    assert {r["shop"]: r["comparable"] for r in got.collect()} == {**dict.fromkeys("abcde", "a"), "x": "x", "y": "x", "z": "z"}
    assert shop_price_levels(table.where("false")).collect() == []
