"""Reference SQL (DuckDB) for the plans in ``kassa.plans.cleaning``."""

from kassa.plans.lines_sql import ALL_LINES_CTE
from kassa.plans.sql_common import BASE_CTES

SENTINEL = "'Не определена'"

# Embedded lines, distinct items with labels and argmax stand-in clusters.
CLEANING_CTES = f"""{BASE_CTES}, {ALL_LINES_CTE},
embedded AS (
  SELECT l.*, v.embeddings FROM all_lines l JOIN name_vectors v ON l.item = v.item
  WHERE v.embeddings IS NOT NULL
),
typed AS (
  SELECT * REPLACE (CASE WHEN item_type = {SENTINEL} THEN NULL ELSE item_type END AS item_type)
  FROM embedded
),
item_label AS (
  SELECT item, min(basket_id) FILTER (WHERE item_type IS NOT NULL) AS rep_id,
         arg_min(item_type, basket_id) FILTER (WHERE item_type IS NOT NULL) AS label,
         any_value(embeddings) AS embeddings
  FROM typed GROUP BY item
),
items AS (
  SELECT item, label AS item_type, rep_id,
         CASE WHEN CAST(list_max(embeddings) AS DOUBLE) >= 0.35
              THEN CAST(list_position(embeddings, list_max(embeddings)) - 1 AS INTEGER)
              ELSE -1 END AS cluster
  FROM item_label
),
votes AS (
  SELECT cluster, item_type, count(*) AS n FROM items
  WHERE cluster <> -1 AND item_type IS NOT NULL GROUP BY cluster, item_type
),
majority AS (
  SELECT s.cluster, s.items, s.labelled, b.item_type AS majority_type
  FROM (SELECT cluster, count(*) AS items, count(item_type) AS labelled
        FROM items WHERE cluster <> -1 GROUP BY cluster) s
  LEFT JOIN (SELECT cluster, item_type FROM
               (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, item_type) rn
                FROM votes) WHERE rn = 1) b
  ON s.cluster = b.cluster
),
imputed AS (
  SELECT e.basket_id, e.timestamp, e.brand_name, e.brand_type, e.item, e.item_price,
         e.item_quantity, coalesce(t.item_type, i.item_type, m.majority_type) AS item_type,
         e.total, e.embeddings, e.item_type AS own_item_type
  FROM embedded e JOIN typed t ON e.basket_id = t.basket_id
  JOIN items i ON e.item = i.item
  LEFT JOIN majority m ON i.cluster = m.cluster
  WHERE coalesce(t.item_type, i.item_type, m.majority_type) IS NOT NULL
)"""

EMBEDDED_LINE_ITEMS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM embedded"

EMBEDDED_LINE_ITEMS_LITERAL_SQL = f"""
WITH {CLEANING_CTES}
SELECT l.* EXCLUDE (rn), v.embeddings
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY basket_id) rn
                     FROM all_lines WHERE item IS NOT NULL) WHERE rn = 1) l
JOIN name_vectors v ON l.item = v.item
WHERE v.embeddings IS NOT NULL
"""

DISTINCT_ITEMS_SQL = f"""
WITH {BASE_CTES}, {ALL_LINES_CTE},
t AS (SELECT basket_id, item,
             CASE WHEN item_type = {SENTINEL} THEN NULL ELSE item_type END AS item_type
      FROM all_lines WHERE item IS NOT NULL)
SELECT item,
       coalesce(min(basket_id) FILTER (WHERE item_type IS NOT NULL), min(basket_id)) AS basket_id,
       arg_min(item_type, basket_id) FILTER (WHERE item_type IS NOT NULL) AS item_type,
       count(*) AS lines
FROM t GROUP BY item
"""

ENCODE_LABELS_SQL = f"""
WITH d AS ({DISTINCT_ITEMS_SQL}),
codes AS (SELECT item_type, CAST(row_number() OVER (ORDER BY item_type) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT item_type FROM d WHERE item_type IS NOT NULL))
SELECT d.item, d.item_type, coalesce(codes.code, -1) AS label_code
FROM d LEFT JOIN codes ON d.item_type = codes.item_type
"""

TOP_ITEMS_SQL = f"""
WITH {BASE_CTES}, {ALL_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY lines DESC, item) AS INTEGER) AS rank, item, lines
FROM (SELECT item, count(*) AS lines FROM all_lines WHERE item IS NOT NULL GROUP BY item)
ORDER BY lines DESC, item LIMIT 100
"""

NULL_PROFILE_SQL = f"""
WITH {CLEANING_CTES}
SELECT 'basket_id' AS "column", count(*) - count(basket_id) AS nulls FROM typed
UNION ALL SELECT 'timestamp', count(*) - count(timestamp) FROM typed
UNION ALL SELECT 'brand_name', count(*) - count(brand_name) FROM typed
UNION ALL SELECT 'brand_type', count(*) - count(brand_type) FROM typed
UNION ALL SELECT 'item', count(*) - count(item) FROM typed
UNION ALL SELECT 'item_price', count(*) - count(item_price) FROM typed
UNION ALL SELECT 'item_quantity', count(*) - count(item_quantity) FROM typed
UNION ALL SELECT 'item_type', count(*) - count(item_type) FROM typed
UNION ALL SELECT 'total', count(*) - count(total) FROM typed
UNION ALL SELECT 'embeddings', count(*) - count(embeddings) FROM typed
"""


def _fences(column: str) -> str:
    return f"""
SELECT '{column}' AS "column", p25, p75, p25 - 3 * (p75 - p25) AS lower,
       p75 + 3 * (p75 - p25) AS upper
FROM (SELECT max(v) FILTER (WHERE rn = floor((n - 1) * 0.25 + 0.5)) AS p25,
             max(v) FILTER (WHERE rn = floor((n - 1) * 0.75 + 0.5)) AS p75
      FROM (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS rn,
                   count(*) OVER () AS n
            FROM embedded WHERE {column} IS NOT NULL))
"""


FENCES_CTE = f"""fences AS ({_fences('item_quantity')} UNION ALL {_fences('item_price')})"""

IQR_OUTLIER_REPORT_SQL = f"""
WITH {CLEANING_CTES}, {FENCES_CTE}
SELECT f."column", f.p25, f.p75, f.lower, f.upper,
       (SELECT count(*) FROM embedded e
        WHERE (CASE WHEN f."column" = 'item_quantity' THEN e.item_quantity ELSE e.item_price END)
              NOT BETWEEN f.lower AND f.upper) AS outliers
FROM fences f
"""

OUTLIER_ROWS_SQL = f"""
WITH {CLEANING_CTES}, {FENCES_CTE},
q AS (SELECT * FROM fences WHERE "column" = 'item_quantity'),
p AS (SELECT * FROM fences WHERE "column" = 'item_price'),
flagged AS (
  SELECT e.basket_id, e.item, e.item_price, e.item_quantity,
         list_sort(list_filter([
           CASE WHEN e.item_price < p.lower OR e.item_price > p.upper THEN 'item_price' END,
           CASE WHEN e.item_quantity < q.lower OR e.item_quantity > q.upper THEN 'item_quantity' END
         ], lambda x: x IS NOT NULL)) AS outlier_columns
  FROM embedded e, q, p
)
SELECT * FROM flagged WHERE len(outlier_columns) > 0
"""

CLUSTER_MAJORITY_SQL = f"WITH {CLEANING_CTES} SELECT cluster, items, labelled, majority_type FROM majority"

IMPUTE_FROM_CLUSTERS_SQL = f"""
WITH {CLEANING_CTES}
SELECT basket_id, timestamp, brand_name, brand_type, item, item_price, item_quantity,
       item_type, total, embeddings
FROM imputed
"""

CLEANED_LINE_ITEMS_LITERAL_SQL = f"""
WITH lit AS ({EMBEDDED_LINE_ITEMS_LITERAL_SQL})
SELECT * FROM lit WHERE item_type IS NOT NULL AND item_type <> {SENTINEL}
"""

CLEANING_METRICS_SQL = f"""
WITH {CLEANING_CTES}
SELECT (SELECT count(*) FROM embedded) AS lines,
       (SELECT count(DISTINCT item) FROM embedded) AS distinct_items,
       (SELECT count(DISTINCT cluster) FROM items WHERE cluster <> -1) AS clusters,
       (SELECT count(*) FROM items WHERE cluster = -1) AS noise_items,
       (SELECT count(*) FROM imputed
        WHERE own_item_type IS NULL OR own_item_type = {SENTINEL}) AS filled_lines,
       (SELECT count(*) FROM imputed) AS output_lines
"""

IMPUTED_CATEGORY_COUNTS_SQL = f"""
WITH {CLEANING_CTES}
SELECT item_type, count(*) AS lines, count(DISTINCT item) AS items,
       count(*) FILTER (WHERE own_item_type IS NULL OR own_item_type = {SENTINEL}) AS filled_lines
FROM imputed GROUP BY item_type
"""

IMPUTATION_HOLDOUT_ACCURACY_SQL = f"""
WITH {CLEANING_CTES},
held AS (SELECT * FROM items WHERE item_type IS NOT NULL AND rep_id % 5 = 0),
visible AS (SELECT item, CASE WHEN item IN (SELECT item FROM held) THEN NULL ELSE item_type END
                   AS item_type, cluster FROM items),
v AS (SELECT cluster, item_type, count(*) AS n FROM visible
      WHERE cluster <> -1 AND item_type IS NOT NULL GROUP BY cluster, item_type),
m AS (SELECT cluster, item_type AS majority_type FROM
        (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, item_type) rn FROM v)
      WHERE rn = 1),
scored AS (SELECT h.item_type, m.majority_type FROM held h LEFT JOIN m ON h.cluster = m.cluster)
SELECT count(*) AS held_out, count(majority_type) AS predicted,
       count(*) FILTER (WHERE majority_type = item_type) AS correct,
       CASE WHEN count(majority_type) > 0
            THEN (count(*) FILTER (WHERE majority_type = item_type)) / count(majority_type) END
            AS accuracy
FROM scored
"""
