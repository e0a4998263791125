"""Product jobs and the lookup by id, against DuckDB SQL and small hand-made rows."""

import pytest

from kassa.operators import catalog


def test_variants_by_each_rule(spark):
    lines = spark.createDataFrame([(x,) for x in [
        "Мёд", "МЕД ", "мед  липовый 1 кг акция", "медовик", None, "", "Мёд"]], "item string")
    names = spark.createDataFrame([(x,) for x in ["Мёд", "Мед липовый", "мёд липовый", None]], "item string")
    got = {r["item"]: (r["lines"], r["catalog_item"], r["match"])
           for r in catalog.match_item_variants(lines, names).collect()}
    assert got == {"Мёд": (2, "Мёд", "exact"), "МЕД ": (1, "Мёд", "folded"),
                   "мед  липовый 1 кг акция": (1, "Мед липовый", "prefix"),
                   "медовик": (1, None, "none"), "": (1, None, "none")}


def test_no_category_without_labels(spark):
    items = spark.createDataFrame([("чай", 5, "Напитки"), ("", 1, None)],
                                  "item string, basket_id long, item_type string")
    got = {r["item"]: (r["held_out"], r["predicted_type"]) for r in catalog.categorize_items(items).collect()}
    assert got == {"чай": (True, None), "": (False, None)}
