"""Reference SQL (DuckDB) for the ingest plans in ``kassa.plans.ingest``."""

from kassa.plans.sql_common import BASE_CTES

FLATTEN_RECEIPTS_SQL = f"""
WITH {BASE_CTES}
SELECT run_id, page_num, r.key AS key, r.brandId AS brand_id, r.createdDate AS created_date,
       r.inn AS inn, r.kktOwner AS kkt_owner, r.totalSum AS total_sum, p.hasMore AS has_more
FROM (SELECT run_id, page_num, p,
             unnest(CASE WHEN len(p.receipts) > 0 THEN p.receipts ELSE [NULL] END) AS r
      FROM valid_pages)
"""

FLATTEN_BRANDS_SQL = f"""
WITH {BASE_CTES}
SELECT run_id, page_num, b.id AS brand_id, b.name AS name, b.description AS description
FROM (SELECT run_id, page_num,
             unnest(CASE WHEN len(p.brands) > 0 THEN p.brands ELSE [NULL] END) AS b
      FROM valid_pages)
"""

DEDUPE_BRANDS_SQL = f"WITH {BASE_CTES} SELECT brand_id, name, description FROM brands"

LAND_RECEIPT_PAGES_SQL = f"""
WITH {BASE_CTES}
SELECT key, brand_id, created_date, inn, kkt_owner, total_sum, first_fetched_at, listings
FROM receipts
"""

LAND_FISCAL_RECORDS_SQL = f"""
WITH {BASE_CTES}
SELECT key, fetched_at, date_time, total_sum, items, records FROM fiscal
"""

EXPLODE_ITEMS_SQL = f"""
WITH {BASE_CTES}
SELECT key, CAST(pos AS INTEGER) AS position, it.name AS name, it.price AS price,
       it.quantity AS quantity, it.sum AS line_sum
FROM (SELECT key,
             unnest(CASE WHEN len(rec.items) > 0 THEN rec.items ELSE [NULL] END) AS it,
             unnest(CASE WHEN len(rec.items) > 0 THEN range(len(rec.items)) ELSE [NULL] END) AS pos
      FROM valid_fiscal)
"""

RECEIPT_KEYS_TO_FETCH_SQL = f"""
WITH {BASE_CTES}
SELECT DISTINCT key FROM listing
WHERE key NOT IN (SELECT key FROM valid_fiscal)
"""
