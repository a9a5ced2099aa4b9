"""Connected components for heavily skewed graphs, where a single node may have a third of all edges.

Uses the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Each node's minimum neighbour is aggregated, materialized and joined back, so a high-degree node is split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.llm.tables import Materializer, StoredRows, scratch_tables


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = materialize(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(child.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("hangs") * F.count("*")).alias("links"))
        .filter("links > 1")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node. Roots get no row."""
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    stars = StoredRows(oriented_edges.filter("node <> root").distinct())
    while not _is_star_forest(stars.rows):
        with scratch_tables() as materialize:
            stars = stars.replaced_by(
                _small_star(_large_star(stars.rows, materialize), materialize)
            )
    return stars.rows
