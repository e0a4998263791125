"""Reference SQL (DuckDB) for the line-item plans in ``kassa.plans.lines``."""

from kassa.plans.sql_common import BASE_CTES, iso_local_sql

EXPORT_DATETIME_SQL = ("CAST(replace(datetime, 'T', ' ') AS TIMESTAMP)")


def _api_lines(receipts: str, fiscal: str) -> str:
    return f"""
SELECT {iso_local_sql('created_date')} AS timestamp, b.name AS brand_name,
       b.description AS brand_type, it.name AS item, CAST(it.price AS DOUBLE) AS item_price,
       CAST(it.quantity AS DOUBLE) AS item_quantity, CAST(NULL AS VARCHAR) AS item_type,
       CAST(NULL AS DOUBLE) AS total
FROM (SELECT r.created_date, r.brand_id,
             unnest(CASE WHEN len(f.items) > 0 THEN f.items ELSE [NULL] END) AS it
      FROM {receipts} r JOIN {fiscal} f ON r.key = f.key) j
JOIN brands b ON j.brand_id = b.brand_id
"""


SCRAPED_CTE = f"scraped AS ({_api_lines('receipts', 'fiscal')})"

TABULAR_CTE = f"""tabular AS (
SELECT {EXPORT_DATETIME_SQL} AS timestamp, h.shop_name AS brand_name,
       CAST(NULL AS VARCHAR) AS brand_type, l.name AS item, CAST(l.price AS DOUBLE) AS item_price,
       CAST(l.count AS DOUBLE) AS item_quantity, l.category AS item_type,
       CAST(h.sum AS DOUBLE) AS total
FROM check_headers h LEFT JOIN check_lines l ON h.check_id = l.check_id
)"""

ALL_LINES_CTE = f"""{SCRAPED_CTE},
{TABULAR_CTE},
all_lines AS (
SELECT CAST(row_number() OVER (ORDER BY src, timestamp ASC NULLS FIRST,
         brand_name ASC NULLS FIRST, brand_type ASC NULLS FIRST, item ASC NULLS FIRST,
         item_price ASC NULLS FIRST, item_quantity ASC NULLS FIRST,
         item_type ASC NULLS FIRST, total ASC NULLS FIRST) - 1 AS BIGINT) AS basket_id,
       timestamp, brand_name, brand_type, item, item_price, item_quantity, item_type, total
FROM (SELECT 0 AS src, * FROM scraped UNION ALL SELECT 1 AS src, * FROM tabular)
)"""

SCRAPED_LINE_ITEMS_SQL = f"WITH {BASE_CTES}, {SCRAPED_CTE} SELECT * FROM scraped"

SCRAPED_LINE_ITEMS_LITERAL_SQL = f"""
WITH {BASE_CTES},
all_fiscal AS (SELECT key, rec.items AS items FROM valid_fiscal)
{_api_lines('listing', 'all_fiscal')}
"""

TABULAR_LINE_ITEMS_SQL = f"WITH {TABULAR_CTE} SELECT * FROM tabular"

ALL_LINE_ITEMS_SQL = f"WITH {BASE_CTES}, {ALL_LINES_CTE} SELECT * FROM all_lines"
