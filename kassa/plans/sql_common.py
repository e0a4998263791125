"""Shared DuckDB SQL fragments for the reference queries.

The reference queries restate each job's result in plain SQL over the same
input tables, registered as views named ``page_log``, ``fiscal_log``,
``check_headers``, ``check_lines`` and ``name_vectors``.  Tests run them on
DuckDB and compare with the Spark jobs.  They favour clarity over speed.
"""

PAGE_JSON = ('{"receipts":[{"key":"VARCHAR","brandId":"BIGINT","createdDate":"VARCHAR",'
             '"inn":"VARCHAR","kktOwner":"VARCHAR","totalSum":"DOUBLE"}],'
             '"brands":[{"id":"BIGINT","name":"VARCHAR","description":"VARCHAR"}],'
             '"hasMore":"BOOLEAN"}')

FISCAL_JSON = ('{"dateTime":"VARCHAR","totalSum":"DOUBLE","operationType":"BIGINT",'
               '"items":[{"name":"VARCHAR","price":"DOUBLE","quantity":"DOUBLE",'
               '"sum":"DOUBLE","nds":"BIGINT"}],"key":"VARCHAR"}')

IS_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

# Valid pages and their listings, brands, receipts; valid fiscal rows and the
# current record per key.  Each query picks the CTEs it needs.
BASE_CTES = f"""
valid_pages AS (
  SELECT run_id, page_num, fetched_at, body,
         CASE WHEN {IS_OBJECT} THEN from_json(body, '{PAGE_JSON}') END AS p
  FROM page_log WHERE {IS_OBJECT}
),
listing AS (
  SELECT run_id, page_num, fetched_at, pos, r.key AS key, r.brandId AS brand_id,
         r.createdDate AS created_date, r.inn AS inn, r.kktOwner AS kkt_owner,
         r.totalSum AS total_sum
  FROM (SELECT run_id, page_num, fetched_at, unnest(p.receipts) AS r,
               unnest(range(len(p.receipts))) AS pos FROM valid_pages)
  WHERE r.key IS NOT NULL
),
receipts AS (
  SELECT key, brand_id, created_date, inn, kkt_owner, total_sum,
         fetched_at AS first_fetched_at, listings
  FROM (SELECT *, row_number() OVER (PARTITION BY key
                    ORDER BY fetched_at, run_id, page_num, pos) AS rn,
               count(*) OVER (PARTITION BY key) AS listings
        FROM listing)
  WHERE rn = 1
),
mention AS (
  SELECT run_id, page_num, b.id AS brand_id, b.name AS name, b.description AS description
  FROM (SELECT run_id, page_num, unnest(p.brands) AS b FROM valid_pages)
  WHERE b.id IS NOT NULL
),
brands AS (
  SELECT brand_id, name, description
  FROM (SELECT *, row_number() OVER (PARTITION BY brand_id
                    ORDER BY name ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
        FROM mention)
  WHERE rn = 1
),
valid_fiscal AS (
  SELECT run_id, fetched_at, body, rec.key AS key, rec
  FROM (SELECT run_id, fetched_at, body,
               CASE WHEN {IS_OBJECT} THEN from_json(body, '{FISCAL_JSON}') END AS rec
        FROM fiscal_log WHERE {IS_OBJECT})
  WHERE rec.key IS NOT NULL
),
fiscal AS (
  SELECT key, fetched_at, rec.dateTime AS date_time, rec.totalSum AS total_sum,
         CASE WHEN rec.items IS NULL THEN NULL
              ELSE list_transform(rec.items, lambda x: {{'name': x.name, 'price': x.price,
                                                    'quantity': x.quantity}}) END AS items,
         rec.items AS raw_items, records
  FROM (SELECT *, row_number() OVER (PARTITION BY key
                    ORDER BY fetched_at DESC, run_id DESC, body DESC) AS rn,
               count(*) OVER (PARTITION BY key) AS records
        FROM valid_fiscal)
  WHERE rn = 1
)"""


def iso_local_sql(expr: str) -> str:
    """DuckDB: ISO-8601 local text to TIMESTAMP, offsets converted to UTC."""
    return (f"(CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
            f"THEN timezone('UTC', CAST({expr} AS TIMESTAMPTZ)) "
            f"ELSE CAST({expr} AS TIMESTAMP) END)")
