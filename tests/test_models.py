"""Neighbour graphs, fuzzy graphs, spanning forests and density clusters.

Exact results are compared with DuckDB SQL or NumPy brute force; the
approximate and clustering jobs are checked by recall and recovery.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kassa.plans import inputs as I
from kassa.plans import models, models_sql
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (models.knn_graph, models_sql.KNN_GRAPH_SQL),
    (models.mutual_reachability, models_sql.MUTUAL_REACHABILITY_SQL),
], ids=["knn_graph", "mutual_reachability"])
def test_matches_reference_sql(spark, sf0001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf0001)), duck_rows(sf0001, sql), rel=1e-6)


def test_supervised_graph_strongest_edge_is_one(spark, sf0001):
    g = models.supervise_graph(spark, sf0001)
    ends = g.select(F.col("src").alias("p"), "weight").unionByName(
        g.select(F.col("dst").alias("p"), "weight"))
    peaks = [r["m"] for r in ends.groupBy("p").agg(F.max("weight").alias("m")).collect()]
    assert peaks and all(m == pytest.approx(1.0) for m in peaks)
    assert g.where((F.col("weight") <= 0) | (F.col("weight") > 1 + 1e-12)).count() == 0


def _kruskal(n_items, edges):
    parent = list(range(n_items))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    total, count = 0.0, 0
    for w, a, b in sorted(edges):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            total += w
            count += 1
    return total, count


def test_spanning_forest_matches_kruskal(spark, sf0001):
    mr = models.mutual_reachability(spark, sf0001).collect()
    items = sorted({r["item"] for r in mr} | {r["neighbor"] for r in mr})
    pos = {x: i for i, x in enumerate(items)}
    edges = {}
    for r in mr:
        a, b = sorted((r["item"], r["neighbor"]))
        edges[(a, b)] = min(edges.get((a, b), math.inf), r["weight"])
    total, count = _kruskal(len(items), [(w, pos[a], pos[b]) for (a, b), w in edges.items()])
    forest = models.spanning_forest(spark, sf0001).collect()
    assert len(forest) == count
    assert sum(r["weight"] for r in forest) == pytest.approx(total, rel=1e-9)
    assert all(r["src"] < r["dst"] for r in forest)


def test_density_clusters_recover_planted_blobs(spark):
    # Made-up points for the test: four tight blobs far apart in 8-d.
    rng = np.random.default_rng(3)
    rows = []
    for blob in range(4):
        center = np.zeros(8)
        center[blob] = 10.0
        for i in range(70):
            rows.append((f"b{blob}-{i:03d}", (center + rng.normal(0, 0.3, 8)).tolist()))
    pts = spark.createDataFrame(rows, "item string, vec array<double>")
    labels = {r["item"]: r["cluster"] for r in models.cluster_points(pts).collect()}
    by_blob = {}
    for item, c in labels.items():
        by_blob.setdefault(item[:2], []).append(c)
    clusters = set()
    for blob, cs in by_blob.items():
        top = max(set(cs), key=cs.count)
        assert top != -1 and cs.count(top) >= 0.9 * len(cs)
        clusters.add(top)
    assert len(clusters) == 4


def _best_clusters(nodes: set, edges: list, least: int, birth: float | None = None) -> tuple[float, list]:
    """The published method from the top down: the longest edge is cut again and
    again.  Returns the greatest stability and the clusters that have it; all
    points together, without a ``birth``, are no cluster."""
    members, stability, inner = nodes, 0.0, (0.0, [])
    since = lambda weight: 1 / weight - (birth or 0.0)
    while edges:
        *edges, (weight, u, v) = edges
        side = {u}
        while grown := {n for _, *ends in edges if (ends[0] in side) != (ends[1] in side) for n in ends} - side:
            side |= grown
        large, small = sorted((side, nodes - side), key=len, reverse=True)
        within = lambda part: [e for e in edges if e[1] in part]
        if len(small) >= least:
            stability += len(nodes) * since(weight)
            found = [_best_clusters(part, within(part), least, 1 / weight) for part in (large, small)]
            inner = sum(f[0] for f in found), [c for f in found for c in f[1]]
            break
        if len(large) < least:
            stability += len(nodes) * since(weight)
            break
        stability += len(small) * since(weight)
        nodes, edges = large, within(large)
    return (stability, [members]) if birth is not None and stability >= inner[0] else inner


def test_too_few_points_are_all_noise(spark):
    rows = [(f"p{i}", [float(i), 0.0]) for i in range(10)]  # made-up points
    pts = spark.createDataFrame(rows, "item string, vec array<double>")
    assert {r["cluster"] for r in models.cluster_points(pts).collect()} == {-1}
