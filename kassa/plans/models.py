"""Model plans over product-name vectors: neighbours, graphs, layout, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.labels import sentinel_to_null
from kassa.operators import density as D
from kassa.operators.embed import extend_vectors
from kassa.operators import items as It
from kassa.operators import manifold as Mf
from kassa.operators import neighbors as N
from kassa.plans import inputs as I
from kassa.plans.lines import all_line_items
from kassa.sources.stages import materialize, tidied

LAYOUT_NEIGHBORS = 15
DENSITY_SAMPLES = 30
MIN_CLUSTER_SIZE = 50
LAYOUT_DIMS = 8


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.points(I.name_vectors(spark, tables_dir)).checkpoint(eager=True)


def knn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 15 nearest neighbours of every product-name vector."""
    return N.exact_knn(_points(spark, tables_dir), 15)


def approx_knn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 15 nearest neighbours through k-means cells."""
    return N.approx_knn(_points(spark, tables_dir), 15)


def _fuzzy(pts: DataFrame) -> DataFrame:
    return Mf.fuzzy_graph(N.exact_knn(pts, LAYOUT_NEIGHBORS - 1), LAYOUT_NEIGHBORS)


def fuzzy_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy 15-neighbourhood graph of the product-name vectors."""
    return _fuzzy(_points(spark, tables_dir))


def _label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return It.encode_labels(It.distinct_items(all_line_items(spark, tables_dir)))


def supervise_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuzzy graph biased by the items' category labels."""
    graph = _fuzzy(_points(spark, tables_dir)).checkpoint(eager=True)
    return Mf.supervise(graph, _label_codes(spark, tables_dir))


def _export_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label codes from the export lines alone: each name's alphabetically first label."""
    lines = I.check_lines(spark, tables_dir).where(F.col("name").isNotNull())
    labelled = lines.select(F.col("name").alias("item"),
                            sentinel_to_null(F.col("category")).alias("item_type"))
    items = labelled.groupBy("item").agg(F.min("item_type").alias("item_type"))
    return It.encode_labels(items)


def reduce_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, label-guided 8-d layout of the product-name vectors: ``item, y``."""
    pts = _points(spark, tables_dir)
    graph = Mf.supervise(_fuzzy(pts).checkpoint(eager=True), _export_label_codes(spark, tables_dir))
    return Mf.layout(pts, graph.checkpoint(eager=True), dims=LAYOUT_DIMS)


def layout_trustworthiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product name, the share of its layout neighbours that are true ones."""
    reduced = reduce_embeddings(spark, tables_dir)
    return Mf.trustworthiness(_points(spark, tables_dir), reduced)


def mutual_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual-reachability weights on the 30-neighbour graph."""
    return D.mutual_reachability(N.exact_knn(_points(spark, tables_dir), DENSITY_SAMPLES))


def spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum spanning forest of the mutual-reachability graph."""
    pts = _points(spark, tables_dir)
    mr = D.mutual_reachability(N.exact_knn(pts, DENSITY_SAMPLES)).checkpoint(eager=True)
    return D.spanning_forest(mr, pts.select("item"))


def cluster_points(pts: DataFrame, min_cluster_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
    """``item, cluster`` density clusters of ``item, vec`` points."""
    near = tidied(lambda: N.exact_knn(pts, DENSITY_SAMPLES), "neighbors")
    forest = tidied(lambda: D.spanning_forest(materialize(D.mutual_reachability(near), "reachability"),
                                              pts.select("item")), "forest")
    return tidied(lambda: D.density_clusters(forest, pts.select("item"), min_cluster_size), "clusters")


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of the reduced product-name vectors; -1 is noise."""
    pts = _points(spark, tables_dir)
    graph = _fuzzy(pts).checkpoint(eager=True)
    reduced = Mf.layout(pts, graph, dims=LAYOUT_DIMS).select("item", F.col("y").alias("vec"))
    return cluster_points(reduced.checkpoint(eager=True))


def cluster_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, labelled share and majority share of each density cluster."""
    return D.cluster_purity(density_clusters(spark, tables_dir), I.check_lines(spark, tables_dir))


def embed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector table extended with vectors like its own for every distinct
    line item it lacks."""
    return extend_vectors(I.name_vectors(spark, tables_dir), all_line_items(spark, tables_dir).select("item"))
