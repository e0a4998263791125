"""Parsing the landed API logs.

``page_log`` rows hold one listing page each, ``fiscal_log`` rows one
fiscal-record lookup each, both as raw JSON text in ``body``.  A row is
*valid* when its body parses as one JSON object; other rows are quarantined.
Parsing uses declared schemas (``kassa.schemas``), never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.json import is_json_object
from kassa.schemas import FISCAL_BODY, PAGE_BODY


def parse_pages(page_log: DataFrame) -> DataFrame:
    """Add ``valid`` and the parsed body ``page`` to every page_log row."""
    return page_log.select(
        "*",
        is_json_object(F.col("body")).alias("valid"),
        F.from_json("body", PAGE_BODY).alias("page"),
    )


def valid_pages(page_log: DataFrame) -> DataFrame:
    """Page rows whose body is one JSON object, with the parsed ``page``."""
    return (page_log.where(is_json_object(F.col("body")))
            .select("run_id", "page_num", "fetched_at",
                    F.from_json("body", PAGE_BODY).alias("page")))


def invalid_pages(page_log: DataFrame) -> DataFrame:
    """Quarantined page rows: the body is not one JSON object."""
    return page_log.where(~is_json_object(F.col("body")))


def parse_fiscal(fiscal_log: DataFrame) -> DataFrame:
    """Add ``valid`` and the parsed body ``record`` to every fiscal_log row.

    A fiscal row is valid when its body is one JSON object carrying a
    non-null ``key``.
    """
    record = F.from_json("body", FISCAL_BODY)
    return fiscal_log.select("*", record.alias("record")).withColumn(
        "valid", is_json_object(F.col("body")) & F.col("record.key").isNotNull())


def valid_fiscal(fiscal_log: DataFrame) -> DataFrame:
    """Fiscal rows that are one JSON object with a key, with ``record``."""
    return parse_fiscal(fiscal_log).where("valid").drop("valid")


def invalid_fiscal(fiscal_log: DataFrame) -> DataFrame:
    """Quarantined fiscal rows: not one JSON object, or no key."""
    return parse_fiscal(fiscal_log).where(~F.col("valid")).select(fiscal_log.columns)
