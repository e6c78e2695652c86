"""Modularity-based community detection on a weighted graph.

Implements the Louvain method (Blondel et al., 2008) with synchronous updates. Nodes move to the
neighbouring community with the highest modularity gain until convergence. Whole communities then do the
same in the contracted graph, and the two phases alternate until no move or merge improves modularity.

Simultaneous moves can cancel each other out. A step that fails to increase modularity is rolled
back and retried with half as many nodes, down to the single best move, which always succeeds.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import Scratch, checkpoint, get_parallelism, unless_set

_MIN_GAIN = 1e-12


class _CommunityAssignment(NamedTuple):
    """Each node's `community`, its best `target` and that move's `gain`; `quality` is modularity plus a constant."""

    nodes: DataFrame
    quality: float
    best_gain: float
    best_node: int


def communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `weight` and `community`, labelled by the community's smallest node.

    `edges` has the columns `source`, `target` and `weight`. It is treated as undirected and must have no self-loops.
    """
    spark = edges.sparkSession
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "name", "other"
    )
    with Scratch(spark, "communities") as scratch:
        symmetric_edges = scratch.store(edges.select(endpoints, "weight"))
        nodes = symmetric_edges.groupBy("name").agg(F.sum("weight").alias("weight"))
        nodes = scratch.store(nodes.withColumn("node", F.xxhash64("name")))
        total_weight = nodes.select(F.sum("weight")).first()[0]
        assignments = nodes.select("node", "weight", F.col("node").alias("community"))
        if total_weight:
            hashed_edges = symmetric_edges.select(
                F.xxhash64("name").alias("node"),
                F.xxhash64("other").alias("neighbour"),
                "weight",
            )
            # Use few shuffle partitions only for the many small iterations; computing the input edges needs more.
            with unless_set(
                spark, {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
            ):
                assignments = _maximise_modularity(
                    scratch.store(_sum_edge_weights(hashed_edges)),
                    assignments,
                    total_weight,
                    scratch,
                )
        members = assignments.select("node", "community").join(nodes, "node")
        labelled = members.join(
            aggregate_for_skew_join(members, ["community"], first=F.min("name")),
            "community",
        )
        return checkpoint(
            labelled.select("name", "weight", "first").toDF(
                "node", "weight", "community"
            )
        )


def _maximise_modularity(
    edges: DataFrame, assignments: DataFrame, total_weight: int, scratch: Scratch
) -> DataFrame:
    for phase in count():
        assignments, _ = _move_nodes(edges, assignments, total_weight, scratch, phase)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "node", assignments), "neighbour", assignments
        ).filter("node != neighbour")
        supernodes = (
            assignments.groupBy("community")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("node", F.col("community"))
        )
        merged, any_merge = _move_nodes(
            scratch.store(_sum_edge_weights(contracted_edges)),
            supernodes,
            total_weight,
            scratch,
            phase,
        )
        if not any_merge:
            return assignments
        assignments = scratch.store(_relabel_nodes(assignments, "community", merged))


def _move_nodes(
    edges: DataFrame,
    assignments: DataFrame,
    total_weight: int,
    scratch: Scratch,
    phase: int,
) -> tuple[DataFrame, bool]:
    """Move nodes until no single move improves modularity; return the assignments and whether any node moved."""
    initial = current = _evaluate_moves(edges, assignments, total_weight, scratch)
    sample_fraction = 1.0
    for step in count():
        if current.best_gain <= _MIN_GAIN:
            return (
                current.nodes.select("node", "weight", "community"),
                current is not initial,
            )
        node_hash = F.xxhash64("node", F.lit(phase), F.lit(step))
        is_sampled = (
            F.shiftrightunsigned(node_hash, 11) < sample_fraction * 2**53
        ) | (F.col("node") == current.best_node)
        # A node without a target starts a new community, labelled by its hash.
        community = F.when(
            is_sampled & (F.col("gain") > _MIN_GAIN), F.coalesce("target", node_hash)
        ).otherwise(F.col("community"))
        proposed = _evaluate_moves(
            edges,
            current.nodes.select("node", "weight", community.alias("community")),
            total_weight,
            scratch,
        )
        if proposed.quality > current.quality + _MIN_GAIN / 2:
            current = proposed
            sample_fraction = min(1.0, 1.5 * sample_fraction)
        else:
            sample_fraction /= 2


def _evaluate_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int, scratch: Scratch
) -> _CommunityAssignment:
    """Find each node's best move, scoring communities by edge weight minus its expected value under the null model."""
    community_edges = _relabel_nodes(edges, "neighbour", assignments).union(
        assignments.select("node", "community", F.lit(0))
    )
    candidates = _sum_edge_weights(community_edges).toDF("node", "target", "tie")
    sizes = aggregate_for_skew_join(
        assignments, ["community"], size=F.sum("weight")
    ).withColumnRenamed("community", "target")
    is_current = F.col("target") == F.col("community")
    weight = F.col("weight")
    score = (
        F.col("tie")
        - weight
        / total_weight
        * (F.col("size") - F.when(is_current, weight).otherwise(0))
    ) / total_weight
    best_moves = (
        candidates.join(sizes, "target")
        .join(assignments, "node")
        .groupBy("node", "weight", "community")
        .agg(
            F.max(F.when(is_current, score)).alias("stay"),
            F.max(
                F.when(
                    ~is_current & (score > 0), F.struct(score.alias("pull"), "target")
                )
            ).alias("best"),
        )
        .withColumn("gain", 2 * (F.zeroifnull("best.pull") - F.col("stay")))
    )
    metrics = Observation()
    observed = best_moves.observe(
        metrics,
        F.sum("stay").alias("quality"),
        F.max(F.struct("gain", "node")).alias("best"),
    )
    stored = scratch.store(
        observed.select("node", "weight", "community", "best.target", "gain")
    )
    return _CommunityAssignment(stored, metrics.get["quality"], *metrics.get["best"])


def _relabel_nodes(df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their community labels."""
    labels = assignments.select(
        F.col("node").alias(column), F.col("community").alias("_label")
    )
    return (
        df.join(labels, column).withColumn(column, F.col("_label")).select(df.columns)
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
