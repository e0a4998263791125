"""Plans about accounts: whose receipts these are, what they buy, and what it could have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import accounts as A
from kassa.operators import offers as O
from kassa.operators import receipts as R
from kassa.operators.catalog import match_item_variants
from kassa.operators.joins import lookup_join
from kassa.plans import inputs as I
from kassa.plans.lines import all_line_items, tabular_line_items
from kassa.plans.serving import stored_details
from kassa.sources.stages import in_small_parts, reusable_stage
from kassa.sources.tables import table_path


def receipt_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account of every listed receipt, stored for the jobs that need it."""
    return reusable_stage(spark, "receipt_accounts", [table_path(tables_dir, "page_log")],
                          lambda: A.receipt_accounts(I.page_log(spark, tables_dir)))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, product``: one product name for all spellings of an item.

    Covers every name on a receipt, also of receipts that no line table holds.
    """
    def build() -> DataFrame:
        names = (R.explode_items(I.fiscal_log(spark, tables_dir)).select(F.col("name").alias("item"))
                 .unionByName(I.check_lines(spark, tables_dir).select(F.col("name").alias("item"))))
        return match_item_variants(names, I.name_vectors(spark, tables_dir)).select(
            "item", F.coalesce("catalog_item", "item").alias("product"))
    inputs = [table_path(tables_dir, t) for t in ("fiscal_log", "check_lines", "name_vectors")]
    return reusable_stage(spark, "products", inputs, build)


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named item of a dated receipt, with its product."""
    items = (stored_details(spark, tables_dir).where("created_at is not null")
             .select("key", "created_at", F.posexplode("items").alias("position", "x"))
             .select("key", "created_at", "position", F.col("x.name").alias("item"), "x.price", "x.quantity")
             .where("item is not null"))
    return lookup_join(items, products(spark, tables_dir), "item")


def restock_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each account buys a product again, and when it is due."""
    accounts = receipt_accounts(spark, tables_dir).select("key", "account")
    return A.restock_dates(purchases(spark, tables_dir).join(accounts, "key"))


def account_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each account paid per month and product category."""
    def budget() -> DataFrame:
        categories = A.product_categories(all_line_items(spark, tables_dir), products(spark, tables_dir))
        return A.account_budget(R.land_receipts(I.page_log(spark, tables_dir)),
                                R.current_fiscal(I.fiscal_log(spark, tables_dir)),
                                receipt_accounts(spark, tables_dir), categories)
    return in_small_parts(spark, budget, "account-budget")


def cheaper_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that a shop of the export offered for less within a week."""
    def cheaper() -> DataFrame:
        offers = lookup_join(tabular_line_items(spark, tables_dir).where("item is not null"),
                             products(spark, tables_dir), "item")
        return O.cheaper_elsewhere(purchases(spark, tables_dir), offers)
    return in_small_parts(spark, cheaper, "cheaper-elsewhere")
