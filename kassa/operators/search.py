"""A substring index over the texts of receipts.

Names repeat from receipt to receipt, so the index has two steps.  Every place
of a distinct text starts a piece of three characters (fewer at its end), and a
table sorted by piece tells which texts hold it.  A second table tells which
receipts hold a text.  A search reads the pieces of its query, checks the texts
they have in common, and reads the receipts of those texts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.serving import only_in_buckets, page_of_newest

PIECE = 3
#: Parts of the table of receipts by text; a search reads those of its texts.
BUCKETS = 32


def text_bucket(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int")


def receipts_by_text(details: DataFrame) -> DataFrame:
    """``bucket, text, key, created_at, brand_name``: each distinct lower-cased
    brand, till owner and item name of a receipt."""
    names = F.transform(F.coalesce("items", F.array()), lambda i: i["name"])
    texts = F.array_distinct(F.transform(F.concat(F.array("brand_name", "kkt_owner"), names), F.lower))
    rows = details.select("key", "created_at", "brand_name", F.explode(texts).alias("text")).where("text is not null")
    # The key spreads the receipts of a very common text over several files.
    return rows.select(text_bucket(F.col("text")).alias("bucket"), "text", "key", "created_at", "brand_name") \
        .repartitionByRange("bucket", "text", "key").sortWithinPartitions("bucket", "text")


def texts_by_piece(by_text: DataFrame) -> DataFrame:
    """``piece, text`` for every place of each distinct text, sorted by piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring("text", i, F.lit(PIECE))))
    return (by_text.select("text").distinct().select(F.explode(pieces).alias("piece"), "text")
            .repartitionByRange("piece", "text").sortWithinPartitions("piece"))


def search_index(by_piece: DataFrame, by_text: DataFrame, query: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """What ``search_receipts`` returns for the receipts of an index."""
    asked = query.lower()
    if len(asked) >= PIECE:
        pieces = sorted({asked[i:i + PIECE] for i in range(len(asked) - PIECE + 1)})
        common = (by_piece.where(F.col("piece").isin(pieces)).groupBy("text")
                  .agg(F.count("*").alias("pieces")).where(F.col("pieces") == len(pieces)))
    else:
        common = by_piece.where(F.col("piece").startswith(asked)).select("text").distinct()
    hits = common.where(F.col("text").contains(asked)).select("text", text_bucket(F.col("text")).alias("bucket"))
    found = only_in_buckets(by_text, hits).join(hits, ["bucket", "text"], "left_semi").select("key", "created_at", "brand_name").distinct()
    return page_of_newest(found, offset, limit, 1).select("position", "key", "created_at", "brand_name")
