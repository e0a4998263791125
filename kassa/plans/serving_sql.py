"""Reference SQL (DuckDB) for the plans in ``kassa.plans.serving``."""

from kassa.plans.sql_common import BASE_CTES, iso_local_sql

DETAILS_CTE = f"""details AS (
SELECT r.key, {iso_local_sql('r.created_date')} AS created_at, r.brand_id,
       b.name AS brand_name, b.description AS brand_type, r.inn, r.kkt_owner, r.total_sum,
       f.items, f.key IS NOT NULL AS has_fiscal
FROM receipts r LEFT JOIN brands b ON r.brand_id = b.brand_id
LEFT JOIN fiscal f ON r.key = f.key
)"""

FILTER_RECEIPTS_SQL = f"""
WITH {BASE_CTES}
SELECT * FROM receipts
WHERE CAST({iso_local_sql('created_date')} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

RECEIPT_DETAILS_SQL = f"WITH {BASE_CTES}, {DETAILS_CTE} SELECT * FROM details"

SEARCH_RECEIPTS_SQL = f"""
WITH {BASE_CTES}, {DETAILS_CTE},
m AS (SELECT * FROM details
      WHERE contains(lower(brand_name), 'молоко') OR contains(lower(kkt_owner), 'молоко')
         OR coalesce(list_bool_or(list_transform(items, lambda x: contains(lower(x.name), 'молоко'))), false))
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, key) AS INTEGER) AS position,
       key, created_at, brand_name
FROM m ORDER BY position LIMIT 50 OFFSET 0
"""

PAGE_RECEIPTS_SQL = f"""
WITH {BASE_CTES},
o AS (SELECT key, {iso_local_sql('created_date')} AS created_at FROM receipts)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, key) - 1 AS INTEGER) AS position,
       key, created_at, (SELECT count(*) FROM receipts) > 40 AS has_more
FROM o ORDER BY position LIMIT 10 OFFSET 30
"""
