"""PageRank on a weighted, directed graph.

The random walk follows an edge with probability `damping` and otherwise teleports to a random node;
from a dangling node it always teleports. Since teleportation is uniform, the stationary distribution is
proportional to the solution of visits = 1 + (contributions from incoming edges), in which dangling
nodes simply lose their mass, so no iteration needs a global sum.

The edges stay cached, partitioned and sorted by source. Each iteration then shuffles only one partial
sum per node and task, and several iterations run in one Spark job. Between jobs, reduced rank
extrapolation accelerates convergence.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.session import Scratch, checkpoint, get_parallelism, unless_set

STEPS_PER_TABLE = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each `node`'s `score` from (`source`, `target`, `weight`) edges, with L1 error below `tolerance`."""
    spark = edges.sparkSession
    num_partitions = get_parallelism(edges.sparkSession)
    # Disable AQE: every iteration has the same plan shape, so re-planning only adds overhead.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with Scratch(spark, "pagerank") as scratch:
        stored_transitions = scratch.store(
            _build_transitions(scratch.store(edges), damping)
        )
        with unless_set(spark, static_plan_conf):
            transitions = (
                stored_transitions.repartition(num_partitions, "node")
                .sortWithinPartitions("node")
                .persist()
            )
            try:
                visits = _iterate_to_convergence(
                    transitions, damping, tolerance, scratch
                )
            finally:
                transitions.unpersist()
        score = F.col("visits") / visits.select(F.sum("visits")).scalar()
        return checkpoint(visits.select("node", score.alias("score")))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as `chance`.

    Every node also gets a zero-probability self-loop, flagged `stays`, so that no iteration drops it.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = damping * F.col("weight") / F.col("leaving")
    links = edges.join(out_weights, "source").select(
        "source", "target", probability, F.lit(False)
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return links.union(nodes.select("node", "node", F.lit(0.0), F.lit(True))).toDF(
        "node", "target", "chance", "stays"
    )


def _iterate_to_convergence(
    transitions: DataFrame, damping: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Iterate until the latest residual bounds the error below `tolerance`.

    Fall back to plain power iteration if extrapolation misses that method's guaranteed convergence rate.
    """
    steps_left = math.ceil(math.log(tolerance * (1 - damping) / 2, damping))
    # Without dangling nodes the initial total is already correct, and only its distribution has to converge.
    visits = transitions.filter("stays")
    estimate = F.lit(1 / (1 - damping))
    residual_bound = math.inf
    while steps_left > 0:
        visits = visits.select("node", estimate.alias("visits"))
        for _ in range(STEPS_PER_TABLE):
            visits = _power_iteration_step(transitions, visits)
        visits = scratch.store(visits)
        delta_cols = visits.columns[2:]
        products = ", ".join(
            f"sum({left} * {right})" for left in delta_cols for right in delta_cols
        )
        residual, total, gram = visits.selectExpr(
            f"sum(abs({delta_cols[-1]}))", "sum(visits)", f"array({products})"
        ).first()
        if not residual or 2 * residual * damping / (1 - damping) < tolerance * total:
            break
        if residual <= residual_bound:
            estimate = _extrapolate(delta_cols, np.array(gram))
            residual_bound = residual * damping**STEPS_PER_TABLE
        else:
            estimate = F.col("visits")
            residual_bound = 0
            steps_left = steps_left - STEPS_PER_TABLE
    return visits


def _power_iteration_step(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    """Run one iteration, updating `visits` and appending a column with its delta."""
    previous, *deltas = (f"max(if(stays, {name}, NULL))" for name in visits.columns[1:])
    current = "1 + sum(chance * visits)"
    columns = [
        F.expr(delta).alias(f"change_{i}")
        for i, delta in enumerate([*deltas, f"{current} - {previous}"])
    ]
    contributions = (
        transitions.hint("merge")
        .join(visits, "node")
        .groupBy(F.col("target").alias("node"))
    )
    return contributions.agg(F.expr(current).alias("visits"), *columns)


def _extrapolate(delta_cols: list[str], gram: np.ndarray) -> Column:
    """Return the weighted mean of recent iterates that minimises the norm of their combined deltas."""
    gram = gram.reshape(len(delta_cols), -1)
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-13 * np.eye(len(delta_cols)), 1 / norms
        )
        / norms
    )
    corrections = zip(
        (np.cumsum(weights) / weights.sum())[:-1].tolist(), delta_cols[1:], strict=True
    )
    return F.col("visits") - sum(
        coefficient * F.col(delta_col) for coefficient, delta_col in corrections
    )
