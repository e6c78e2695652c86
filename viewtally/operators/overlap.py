"""Exact pairwise intersections of a few very large sets, such as channel audiences.

A self-join would emit every pair of sets once per member. Instead, members are hashed into blocks,
and each block's intersections are computed as one matrix product. Pairs are only shuffled as partial sums.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range

# Together these keep a task's matrices within a few hundred megabytes.
MEMBERS_PER_BLOCK = 4_096
SETS_PER_TILE = 2_048


def intersections(
    memberships: DataFrame, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return each intersecting pair `set_a` < `set_b`, with the total weight of its common members as `shared`.

    `memberships` has one row per `set` and `member`, both non-null strings, with the member's
    positive `weight`. It is read twice, so checkpoint it if it is expensive to compute.
    """
    n_sets, n_members = memberships.select(
        F.approx_count_distinct("set"), F.approx_count_distinct("member")
    ).first()
    n_tiles = max(1, math.ceil(n_sets / sets_per_tile))
    n_blocks = max(1, math.ceil(n_members / MEMBERS_PER_BLOCK))

    # If the sets do not fit in one matrix, replicate each row so that its tile is multiplied with every tile.
    tile, other_tile = F.col("tile"), F.col("other")
    partial_sums = (
        memberships.withColumn("tile", F.pmod(F.xxhash64("set"), F.lit(n_tiles)))
        .withColumn("other", explode_range(n_tiles))
        .select(
            F.pmod(F.xxhash64("member"), F.lit(n_blocks)).alias("block"),
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
            "set",
            "member",
            F.col("weight").cast("double"),
            (tile <= other_tile).alias("on_left"),
            (tile >= other_tile).alias("on_right"),
        )
        .groupBy("block", "low", "high")
        .applyInArrow(
            _make_block_multiplier(), "left string, right string, shared double"
        )
    )
    pair_keys = [
        F.least("left", "right").alias("set_a"),
        F.greatest("left", "right").alias("set_b"),
    ]
    return partial_sums.groupBy(*pair_keys).agg(F.sum("shared").alias("shared"))


def _make_block_multiplier() -> Callable[[pa.Table], pa.Table]:
    # A nested function is pickled by value, so executors do not need this package installed.
    def multiply(block: pa.Table) -> pa.Table:
        members = block["member"].combine_chunks().dictionary_encode()

        def build_incidence_matrix(
            side_col: str, values: np.ndarray
        ) -> tuple[pa.Array, np.ndarray]:
            mask = block[side_col].to_numpy()
            set_names = block["set"].combine_chunks().filter(mask).dictionary_encode()
            matrix = np.zeros((len(set_names.dictionary), len(members.dictionary)))
            matrix[set_names.indices.to_numpy(), members.indices.to_numpy()[mask]] = (
                values[mask]
            )
            return set_names.dictionary, matrix

        left_names, left = build_incidence_matrix("on_left", block["weight"].to_numpy())
        right_names, right = build_incidence_matrix("on_right", np.ones(len(block)))
        overlap = left @ right.T
        if block["low"][0] == block["high"][0]:
            overlap = np.triu(overlap, 1)
        i, j = np.nonzero(overlap)
        return pa.table(
            {
                "left": left_names.take(i),
                "right": right_names.take(j),
                "shared": overlap[i, j],
            }
        )

    return multiply
