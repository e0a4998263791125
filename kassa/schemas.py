"""Declared schemas of the landed JSON bodies and of the unified line table.

Bodies are parsed with these schemas instead of inference, so a scan never
samples the data and every run sees the same types.
"""

from pyspark.sql import types as T

RECEIPT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("brandId", T.LongType()),
    T.StructField("createdDate", T.StringType()),
    T.StructField("inn", T.StringType()),
    T.StructField("kktOwner", T.StringType()),
    T.StructField("totalSum", T.DoubleType()),
])

BRAND = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

# One listing page of the receipt API.
PAGE_BODY = T.StructType([
    T.StructField("receipts", T.ArrayType(RECEIPT)),
    T.StructField("brands", T.ArrayType(BRAND)),
    T.StructField("hasMore", T.BooleanType()),
])

FISCAL_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("nds", T.LongType()),
])

# One fiscal-record lookup; money in minor units.
FISCAL_BODY = T.StructType([
    T.StructField("dateTime", T.StringType()),
    T.StructField("totalSum", T.DoubleType()),
    T.StructField("operationType", T.LongType()),
    T.StructField("items", T.ArrayType(FISCAL_ITEM)),
    T.StructField("key", T.StringType()),
])

# The item element kept in landed fiscal tables.
ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])

CHECK_HEADERS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("sum", T.DoubleType()),
])

CHECK_LINES = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

# The eight value columns shared by both sources, in table order.
LINE_COLUMNS = [
    "timestamp", "brand_name", "brand_type", "item", "item_price",
    "item_quantity", "item_type", "total",
]

LINE = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("brand_type", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_quantity", T.DoubleType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("total", T.DoubleType()),
])

NUMBERED_LINE_COLUMNS = ["basket_id"] + LINE_COLUMNS
EMBEDDED_LINE_COLUMNS = NUMBERED_LINE_COLUMNS + ["embeddings"]
