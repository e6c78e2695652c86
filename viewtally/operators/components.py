"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the length of the longest path, and the number of edges never grows. Each step is a
min aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import Scratch, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the smallest node of its `component`; that root has no row."""
    src, dst = map(F.col, edges.columns)
    with Scratch(edges.sparkSession, "components") as scratch:
        oriented = edges.filter(src != dst).select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        parent_edges = scratch.store(oriented.distinct())
        while not _is_star_forest(parent_edges):
            parent_edges = scratch.store(_small_star(_large_star(parent_edges)))
        return checkpoint(parent_edges.withColumnRenamed("parent", "component"))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], smallest=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    node = F.col("node")
    parent = F.col("parent")
    smallest = F.col("smallest")
    child = F.when(parent == smallest, node).otherwise(parent)
    return (
        edges.join(_smallest_parents(edges), "node")
        .select(child.alias("node"), smallest.alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "id", "is_child"
        )
    )
    degrees = endpoints.groupBy("id").agg(
        F.count_if("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()
