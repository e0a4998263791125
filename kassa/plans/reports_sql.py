"""Reference SQL (DuckDB) for the plans in ``kassa.plans.reports``."""

from kassa.plans.lines_sql import ALL_LINES_CTE, SCRAPED_CTE, TABULAR_CTE
from kassa.plans.sql_common import BASE_CTES, IS_OBJECT, iso_local_sql

SENTINEL = "'Не определена'"
SPEND = ("coalesce(sum(item_price * item_quantity) FILTER (WHERE item_price IS NOT NULL "
         "AND item_quantity IS NOT NULL), 0.0) AS spend")

CATEGORY_SPEND_SQL = f"""
WITH {TABULAR_CTE}
SELECT CASE WHEN item_type = {SENTINEL} THEN NULL ELSE item_type END AS item_type,
       count(*) AS lines, {SPEND}
FROM tabular WHERE item IS NOT NULL GROUP BY 1
"""

SHOP_SPEND_SQL = f"""
WITH {TABULAR_CTE}
SELECT brand_name, count(*) AS lines, {SPEND} FROM tabular WHERE item IS NOT NULL GROUP BY 1
"""

BRAND_MONTHLY_SPEND_SQL = f"""
WITH {BASE_CTES}, {SCRAPED_CTE}
SELECT brand_name, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS lines, {SPEND}
FROM scraped WHERE item IS NOT NULL GROUP BY 1, 2
"""

DAILY_RECEIPT_COUNTS_SQL = f"""
WITH {BASE_CTES}
SELECT CAST({iso_local_sql('created_date')} AS DATE) AS day, count(*) AS receipts,
       count(DISTINCT brand_id) AS brands, sum(total_sum) AS spend
FROM receipts GROUP BY 1
"""

DUPLICATE_FISCAL_KEYS_SQL = f"""
WITH {BASE_CTES}
SELECT key, count(*) AS records, count(DISTINCT run_id) AS runs,
       count(DISTINCT body) AS distinct_bodies
FROM valid_fiscal GROUP BY key HAVING count(*) > 1
"""

ORPHAN_CHECK_LINES_SQL = """
SELECT * FROM check_lines l
WHERE NOT EXISTS (SELECT 1 FROM check_headers h WHERE h.check_id = l.check_id)
"""

CHECKS_WITHOUT_LINES_SQL = """
SELECT check_id, count(*) AS header_rows FROM check_headers h
WHERE NOT EXISTS (SELECT 1 FROM check_lines l WHERE l.check_id = h.check_id)
GROUP BY check_id
"""

CHECK_TOTAL_MISMATCH_SQL = """
WITH t AS (SELECT check_id, sum(coalesce(price * count, 0.0)) AS lines_total
           FROM check_lines GROUP BY check_id),
s AS (SELECT DISTINCT check_id, sum AS header_sum FROM check_headers WHERE sum IS NOT NULL)
SELECT s.check_id, s.header_sum, t.lines_total, s.header_sum - t.lines_total AS diff
FROM s JOIN t ON s.check_id = t.check_id
WHERE abs(s.header_sum - t.lines_total) > 0.01
"""

FISCAL_TOTAL_MISMATCH_SQL = f"""
WITH {BASE_CTES},
c AS (SELECT key, total_sum,
             list_sum(list_transform(raw_items, lambda x: coalesce(x.sum, 0.0))) AS items_total
      FROM fiscal WHERE len(raw_items) > 0)
SELECT key, total_sum, items_total, total_sum - items_total AS diff
FROM c WHERE total_sum <> items_total
"""

BRAND_CONFLICTS_SQL = f"""
WITH {BASE_CTES}
SELECT brand_id, count(DISTINCT (name, description)) AS variants, count(*) AS mentions
FROM mention GROUP BY brand_id HAVING count(DISTINCT (name, description)) > 1
"""

PAGE_CHAIN_CHECK_SQL = f"""
WITH {BASE_CTES},
r AS (SELECT run_id, count(DISTINCT page_num) AS pages, max(page_num) AS max_page
      FROM valid_pages GROUP BY run_id),
e AS (SELECT r.run_id, bool_or(v.p.hasMore = false) AS ends_clean
      FROM r JOIN valid_pages v ON r.run_id = v.run_id AND v.page_num = r.max_page
      GROUP BY r.run_id)
SELECT r.run_id, r.pages, r.max_page, r.max_page + 1 - r.pages AS missing_pages,
       coalesce(e.ends_clean, false) AS ends_clean,
       (r.max_page + 1 - r.pages = 0 AND coalesce(e.ends_clean, false)) AS complete
FROM r LEFT JOIN e ON r.run_id = e.run_id
"""

NEW_KEYS_PER_RUN_SQL = f"""
WITH {BASE_CTES},
runs AS (SELECT run_id, min(fetched_at) AS run_start FROM valid_pages GROUP BY run_id),
k AS (SELECT DISTINCT run_id, key FROM listing),
first AS (SELECT key, arg_min(k.run_id, (runs.run_start, k.run_id)) AS run_id
          FROM k JOIN runs ON k.run_id = runs.run_id GROUP BY key)
SELECT runs.run_id,
       (SELECT count(*) FROM k WHERE k.run_id = runs.run_id) AS listed,
       (SELECT count(*) FROM first WHERE first.run_id = runs.run_id) AS new_keys,
       (SELECT count(*) FROM k WHERE k.run_id = runs.run_id)
         - (SELECT count(*) FROM first WHERE first.run_id = runs.run_id) AS seen_before
FROM runs
"""

ITEM_PRICE_STATS_SQL = """
WITH p AS (SELECT name, price, row_number() OVER (PARTITION BY name ORDER BY price) - 1 AS rn,
                  count(*) OVER (PARTITION BY name) AS n
           FROM check_lines WHERE name IS NOT NULL AND price IS NOT NULL),
m AS (SELECT name, price AS median_price FROM p WHERE rn = floor((n - 1) * 0.5 + 0.5))
SELECT s.name, s.lines, s.priced, s.min_price, s.max_price, m.median_price
FROM (SELECT name, count(*) AS lines, count(price) AS priced, min(price) AS min_price,
             max(price) AS max_price FROM check_lines WHERE name IS NOT NULL GROUP BY name) s
LEFT JOIN m ON s.name = m.name
"""

LABEL_CONFLICTS_SQL = f"""
WITH l AS (SELECT name, CASE WHEN category = {SENTINEL} THEN NULL ELSE category END AS category
           FROM check_lines WHERE name IS NOT NULL),
c AS (SELECT name, category, count(*) AS n FROM l WHERE category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT name, category AS top_label FROM
          (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC, category) rn FROM c)
        WHERE rn = 1)
SELECT s.name, s.lines, s.labelled, s.labels, top.top_label
FROM (SELECT name, count(*) AS lines, count(category) AS labelled,
             count(DISTINCT category) AS labels FROM l GROUP BY name) s
JOIN top ON s.name = top.name
WHERE s.labels >= 2
"""

RECEIPT_JOIN_LOSSES_SQL = f"""
WITH {BASE_CTES}
SELECT CASE WHEN brand_id IS NULL THEN 'null_brand'
            WHEN brand_id NOT IN (SELECT brand_id FROM mention) THEN 'unknown_brand'
            WHEN key NOT IN (SELECT key FROM valid_fiscal) THEN 'no_fiscal'
            ELSE 'kept' END AS reason,
       count(*) AS receipts
FROM receipts GROUP BY 1
"""

INGEST_METRICS_SQL = f"""
WITH p AS (
  SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE NOT ok) AS invalid_pages,
         coalesce(sum(CASE WHEN ok THEN coalesce(len(from_json(body, '{{"receipts":["JSON"]}}').receipts), 0) END), 0) AS receipts
  FROM (SELECT run_id, body, {IS_OBJECT} AS ok FROM page_log) GROUP BY run_id),
f AS (
  SELECT run_id, count(*) FILTER (WHERE ok) AS fiscal_records,
         count(*) FILTER (WHERE NOT ok) AS invalid_fiscal
  FROM (SELECT run_id, {IS_OBJECT} AS ok FROM fiscal_log) GROUP BY run_id)
SELECT coalesce(p.run_id, f.run_id) AS run_id, coalesce(pages, 0) AS pages,
       coalesce(invalid_pages, 0) AS invalid_pages, CAST(coalesce(receipts, 0) AS BIGINT) AS receipts,
       coalesce(fiscal_records, 0) AS fiscal_records, coalesce(invalid_fiscal, 0) AS invalid_fiscal
FROM p FULL OUTER JOIN f ON p.run_id = f.run_id
"""

TOP_ITEM_COUNTS_SQL = f"""
WITH {BASE_CTES}, {ALL_LINES_CTE}
SELECT item, count(*) AS lines FROM all_lines WHERE item IS NOT NULL GROUP BY item
"""
