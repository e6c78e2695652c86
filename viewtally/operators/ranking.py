"""Score every item for every user and keep the top K per user.

A join would emit one row per user, item and related item. Instead, users are hashed into blocks and
candidates into tiles, and each (block, tile) pair is scored in one task that keeps only the top K. Blocks
and tiles have the same target row count, so the replicated affinities never outweigh the user rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range

ROWS_PER_BLOCK = 1_000_000
SCORES_AT_ONCE = 2_000_000


def recommend_new_items(
    interests: DataFrame,
    affinities: DataFrame,
    places: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each `user`'s top `places` items, excluding existing interests, with the rank in `place`.

    `interests` has one row per `user` and `item`, with a `weight`. `affinities` has one per `item` and
    `candidate`, with the `score` added to the candidate per unit of weight. Its rows with a null item
    give the baseline scores for all users and must cover every item. Ties are broken by item name.
    Both inputs are read twice, so checkpoint them if they are expensive to compute.
    """
    num_blocks, num_tiles = (
        max(1, math.ceil(df.count() / rows_per_block)) for df in (interests, affinities)
    )
    block = F.pmod(F.hash("user"), F.lit(num_blocks))
    tile = F.pmod(F.hash("candidate"), F.lit(num_tiles))
    users = interests.select(
        block.alias("block"),
        explode_range(num_tiles).alias("tile"),
        "user",
        "item",
        "weight",
    )
    related = affinities.select(
        explode_range(num_blocks).alias("block"),
        tile.alias("tile"),
        "item",
        "candidate",
        "score",
    )
    cogrouped = users.groupBy("block", "tile").cogroup(related.groupBy("block", "tile"))
    top_k = cogrouped.applyInArrow(
        _make_block_ranker(places, SCORES_AT_ONCE),
        "user string, item string, score float",
    )
    rank = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    return top_k.select("user", rank.alias("place"), "item").where(
        F.col("place") <= places
    )


def _make_block_ranker(
    places: int, scores_per_batch: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    # A nested function is pickled by value, so the executors do not need this package installed.
    def rank_block(interests: pa.Table, affinities: pa.Table) -> pa.Table:
        users = pc.unique(interests["user"])
        sources = pc.unique(interests["item"])
        items = pc.unique(affinities["candidate"]).sort()
        results = [
            pa.table(
                {"user": users[:0], "item": items[:0], "score": np.zeros(0, np.float32)}
            )
        ]
        if not len(items):
            return results[0]

        def encode_labels(labels: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
            return pc.index_in(labels, vocabulary).fill_null(-1).to_numpy()

        def group_indices(values: np.ndarray) -> dict[int, np.ndarray]:
            return pd.Series(values).groupby(values).indices

        user_idx = encode_labels(interests["user"], users)
        weight = interests["weight"].to_numpy()
        source_idx = encode_labels(interests["item"], sources)
        seen_idx = encode_labels(interests["item"], items)
        candidate_idx = encode_labels(affinities["candidate"], items)
        score = affinities["score"].to_numpy()
        related_by_source = group_indices(encode_labels(affinities["item"], sources))
        is_baseline = affinities["item"].is_null().to_numpy()

        batch_size = max(1, scores_per_batch // len(items))
        for batch_idx, batch_rows in group_indices(user_idx // batch_size).items():
            scores = np.zeros(
                (min(batch_size, len(users) - batch_idx * batch_size), len(items))
            )
            scores[:, candidate_idx[is_baseline]] = score[is_baseline]
            for item, positions in group_indices(source_idx[batch_rows]).items():
                rows = batch_rows[positions]
                related = related_by_source.get(item, batch_rows[:0])
                scores[
                    np.ix_(user_idx[rows] % batch_size, candidate_idx[related])
                ] += np.outer(weight[rows], score[related])
            seen_rows = batch_rows[seen_idx[batch_rows] >= 0]
            scores[user_idx[seen_rows] % batch_size, seen_idx[seen_rows]] = -np.inf

            # Round to single precision so that summation order cannot break a tie.
            scores = scores.astype(np.float32)
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :places]
            row, rank = np.nonzero(np.take_along_axis(scores, top_k, axis=1) > -np.inf)
            recommendations = {
                "user": users.take(batch_idx * batch_size + row),
                "item": items.take(top_k[row, rank]),
            }
            results.append(
                pa.table({**recommendations, "score": scores[row, top_k[row, rank]]})
            )
        return pa.concat_tables(results)

    return rank_block
