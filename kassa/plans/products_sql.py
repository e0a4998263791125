"""DuckDB SQL stating what the product jobs and the lookup by id return."""

from kassa.plans.cleaning_sql import DISTINCT_ITEMS_SQL
from kassa.plans.lines_sql import ALL_LINE_ITEMS_SQL, TABULAR_LINE_ITEMS_SQL
from kassa.plans.models_sql import KNN_GRAPH_SQL
from kassa.plans.serving import EXAMPLE_IDS
from kassa.plans.serving_sql import RECEIPT_DETAILS_SQL

RECEIPTS_BY_ID_SQL = f"""
WITH d AS ({RECEIPT_DETAILS_SQL})
SELECT receipt_id, d.key IS NOT NULL AS found, d.* EXCLUDE (key)
FROM (SELECT DISTINCT unnest({list(EXAMPLE_IDS)}) AS receipt_id) LEFT JOIN d ON d.key = receipt_id"""

SUSPECT_LABELS_SQL = f"""
WITH k AS ({KNN_GRAPH_SQL}), d AS ({DISTINCT_ITEMS_SQL}),
votes AS (
  SELECT k.item, o.item_type, o.lines, n.item_type AS neighbor_type, count(*) AS votes
  FROM k JOIN d o ON o.item = k.item JOIN d n ON n.item = k.neighbor
  WHERE o.item_type IS NOT NULL AND n.item_type IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY votes DESC, neighbor_type) AS place,
         coalesce(max(votes) FILTER (neighbor_type = item_type) OVER (PARTITION BY item), 0) AS own_votes
  FROM votes
)
SELECT item, item_type, neighbor_type, votes, own_votes, lines
FROM ranked WHERE place = 1 AND votes > own_votes"""

_FOLD = r"trim(regexp_replace(replace(lower({0}), 'ё', 'е'), '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g'))"

MATCH_ITEM_VARIANTS_SQL = f"""
WITH c AS (SELECT DISTINCT item, {_FOLD.format('item')} AS folded FROM name_vectors WHERE item IS NOT NULL),
i AS (SELECT item, count(*) AS lines, {_FOLD.format('item')} AS folded
      FROM ({ALL_LINE_ITEMS_SQL}) WHERE item IS NOT NULL GROUP BY item),
candidate AS (
  SELECT i.item, i.lines, c.item AS catalog_item, length(c.folded) AS size,
         CASE WHEN c.item = i.item THEN 1 WHEN c.folded = i.folded THEN 2
              WHEN c.item IS NOT NULL THEN 3 ELSE 4 END AS rule
  FROM i LEFT JOIN c ON c.item = i.item OR c.folded = i.folded
                     OR (c.folded <> '' AND starts_with(i.folded, c.folded || ' '))
)
SELECT item, lines, catalog_item, ['exact', 'folded', 'prefix', 'none'][rule] AS match
FROM candidate
QUALIFY row_number() OVER (PARTITION BY item ORDER BY rule, size DESC, catalog_item) = 1"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH r AS (
  SELECT item, CAST(date_trunc('month', timestamp) AS DATE) AS month, item_price,
         nullif(item_type, 'Не определена') AS item_type
  FROM ({TABULAR_LINE_ITEMS_SQL}) WHERE item IS NOT NULL AND timestamp IS NOT NULL AND item_price > 0
),
price AS (
  SELECT item, month, list_sort(list(item_price))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS price
  FROM r GROUP BY item, month
),
category AS (
  SELECT item, item_type FROM r WHERE item_type IS NOT NULL GROUP BY item, item_type
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, item_type) = 1
),
changes AS (
  SELECT item_type, p.month, count(*) AS items, exp(avg(ln(p.price / q.price))) AS change
  FROM price p JOIN price q ON q.item = p.item AND q.month = p.month - INTERVAL 1 MONTH
  LEFT JOIN category ON category.item = p.item GROUP BY item_type, p.month
)
SELECT *, exp(sum(ln(change)) OVER (PARTITION BY item_type ORDER BY month)) AS price_index FROM changes"""
