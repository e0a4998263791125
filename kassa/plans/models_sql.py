"""Reference SQL (DuckDB) for the neighbour plans in ``kassa.plans.models``."""

POINTS_CTE = """p AS (
  SELECT item, CAST(embeddings AS DOUBLE[]) AS v FROM name_vectors
  WHERE item IS NOT NULL AND embeddings IS NOT NULL
)"""


def _knn(k: int) -> str:
    return f"""{POINTS_CTE},
d AS (SELECT a.item, b.item AS neighbor, list_distance(a.v, b.v) AS distance
      FROM p a JOIN p b ON a.item <> b.item),
r AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY distance, neighbor) AS rank FROM d),
knn AS (SELECT item, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM r WHERE rank <= {k})"""


KNN_GRAPH_SQL = f"WITH {_knn(15)} SELECT * FROM knn"

MUTUAL_REACHABILITY_SQL = f"""
WITH {_knn(30)},
core AS (SELECT item, max(distance) AS core FROM knn GROUP BY item)
SELECT k.item, k.neighbor, k.distance, a.core AS core_item, b.core AS core_neighbor,
       greatest(a.core, b.core, k.distance) AS weight
FROM knn k JOIN core a ON k.item = a.item JOIN core b ON k.neighbor = b.item
"""
