"""Connected components of each run's class graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each iteration shortens paths by a constant factor and never increases the edge count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.runtime import checkpoint


def _min_neighbour() -> Column:
    return F.least("label", F.min("other").over(Window.partitionBy("run", "label")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("run", "other", "label"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _symmetrize_edges(edges).withColumn("lowest", _min_neighbour())
    return (
        neighbours.filter(F.col("other") > F.col("label"))
        .select("run", "other", "lowest")
        .toDF("run", "label", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbours = edges.withColumn("lowest", _min_neighbour())
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("label")).otherwise(
        F.col("other")
    )
    return (
        neighbours.select("run", source_node, "lowest")
        .toDF("run", "label", "other")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("run", "label")
        .agg(F.count("*").alias("links"), F.min("other").alias("lowest"))
    )
    return node_stats.filter(
        (F.col("lowest") < F.col("label")) & (F.col("links") > 1)
    ).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges (``run``, ``label``, ``other``), map each label to its component's minimum label as ``root``.

    The roots themselves are omitted from the result.
    """
    edges = checkpoint(edges.select("run", "label", "other"))
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges.withColumnRenamed("other", "root")
