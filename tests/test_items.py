"""Representatives and labels of items: which lines are chosen, and how they are aggregated."""

from __future__ import annotations

import re

import pytest

from kassa.operators import items as It
from kassa.schemas import LINE

LINES = [("b", "x", 5), ("a", None, 0), ("a", "y", 3), ("a", "x", 4), ("a", "Не определена", 1), (None, "x", 2)]


@pytest.fixture
def lines(spark):
    rows = [(n, None, None, None, item, 1.0, 1.0, label, None) for item, label, n in LINES]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINE.fields)
    return spark.createDataFrame(rows, f"basket_id bigint, {kinds}")


def test_labels_and_first_lines(lines):
    assert sorted(map(tuple, It.item_labels(lines).collect())) == [("a", 3, "y", 4), ("b", 5, "x", 1)]
    first = It.first_line_per_item(lines).select("item", "basket_id", "item_type")
    assert sorted(map(tuple, first.collect())) == [("a", 0, None), ("b", 5, "x")]


@pytest.mark.parametrize("choose", [It.item_labels, It.first_line_per_item])
def test_lines_are_aggregated_without_sorting_them(lines, choose):
    """Sorting would keep all lines of a task in its memory, or spill them."""
    plan = choose(lines)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate"
