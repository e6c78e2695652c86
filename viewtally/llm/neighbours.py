"""Find exact nearest neighbours by cosine similarity using a block matrix join.

Each pair of query and candidate blocks is processed in one task, where int8-quantised vectors estimate
each similarity with a known error bound. Only pairs whose upper bound reaches the top-k lower
bounds are rescored in double precision, so quantisation does not reduce recall.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range
from viewtally.llm.tasks import prepare_session
from viewtally.session import checkpoint

BLOCK_COMPONENTS = 1 << 21

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_QUANTISATION_LEVELS = 127
# Dot products of int8 vectors are exact in single precision up to this many components.
_EXACT_COMPONENTS = (1 << 24) // _QUANTISATION_LEVELS**2
# Allows for rounding error in the bounds themselves, which are computed in single precision.
_SCORE_TOLERANCE = 1e-5


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `count` candidates by cosine similarity: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query only matches vectors of
    the same dimension, and never its own id. Ties go to the smaller id. Rows with a null id are dropped, as
    are vectors that are null, empty, all zero or contain a null or non-finite component. Rows are deduplicated
    by id, keeping the first vector in array sort order. A query with fewer than `count` candidates returns
    all of them. Each task holds about `block_components` vector components from each input.
    """
    if count < 1:
        raise ValueError("count must be positive")
    prepare_session(queries.sparkSession)
    queries, query_blocks = _assign_blocks(queries, block_components)
    candidates, candidate_blocks = _assign_blocks(candidates, block_components)
    left = queries.withColumn("partner", explode_range(candidate_blocks)).groupBy(
        "dimension", "block", "partner"
    )
    right = candidates.withColumn("partner", explode_range(query_blocks)).groupBy(
        "dimension", "partner", "block"
    )

    def search_cogroup(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, count)

    neighbours = left.cogroup(right).applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _assign_blocks(vectors: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    vector = F.col("embedding")
    low = F.array_min(vector)
    high = F.array_max(vector)
    is_valid = (
        (low > -math.inf)
        & (high < math.inf)
        & ((low < 0) | (high > 0))
        & ~F.exists(vector, F.isnull)
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), vector).filter(
        is_valid & F.col("vec_id").isNotNull()
    )
    df = (
        df.groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimension", F.array_size(vector))
    )
    df = checkpoint(df)
    num_blocks = max(
        1, math.ceil((df.select(F.sum("dimension")).first()[0] or 0) / block_components)
    )
    return (
        df.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


class Tile(NamedTuple):
    """A batch of vectors whose unit vectors are quantised as `codes * scales`, with L2 error bounded by `errors`."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        vectors = vectors.astype(np.float64)
        # Scale by a power of two to prevent overflow when squaring; this preserves cosine similarity exactly.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None])
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _SCORE_TOLERANCE
        )
        return cls(
            ids,
            vectors,
            norms,
            codes.astype(np.int8),
            scales,
            errors.astype(np.float32),
        )

    def cosine_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise cosine similarity, using the Cauchy-Schwarz inequality."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= _EXACT_COMPONENTS else np.float64
        )
        estimate = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        estimate *= self.scales[:, None]
        estimate *= other.scales
        error = np.outer(1 + self.errors, 1 + other.errors) - 1
        return estimate - error, estimate + error


def _split_into_tiles(block: pa.Table, tile_size: int) -> list[Tile]:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = (
        block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    return [
        Tile.of(ids[i : i + tile_size], vectors[i : i + tile_size])
        for i in range(0, len(ids), tile_size)
    ]


def _search_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    neighbours = []
    if len(queries) and len(candidates):
        candidate_tiles = _split_into_tiles(candidates, _TILE_CANDIDATES)
        for query_tile in _split_into_tiles(queries, _TILE_QUERIES):
            heaps = [[] for _ in query_tile.ids]
            for candidate_tile in candidate_tiles:
                _search_tile(query_tile, candidate_tile, heaps, count)
            for query_id, heap in zip(query_tile.ids.tolist(), heaps, strict=True):
                neighbours += [
                    (query_id, -negated_id, score) for score, negated_id in heap
                ]
    columns = np.array(
        neighbours,
        [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)],
    )
    return pa.table({name: columns[name] for name in columns.dtype.names})


def _search_tile(
    queries: Tile, candidates: Tile, heaps: list[list[tuple[float, int]]], count: int
) -> None:
    """Update each query's min-heap of (score, negated id) with one candidate tile. The root is the worst neighbour."""
    lower, upper = queries.cosine_bounds(candidates)
    _, *self_matches = np.intersect1d(
        queries.ids, candidates.ids, assume_unique=True, return_indices=True
    )
    lower[*self_matches], upper[*self_matches] = -np.inf, np.nan
    thresholds = np.array(
        [heap[0][0] if len(heap) == count else -np.inf for heap in heaps]
    )
    if len(candidates.ids) >= count:
        thresholds = np.maximum(
            thresholds, np.partition(lower, -count, axis=1)[:, -count]
        )
    rescore_mask = upper >= thresholds[:, None]
    for query_idx in np.flatnonzero(rescore_mask.any(axis=1)):
        shortlist, heap = np.flatnonzero(rescore_mask[query_idx]), heaps[query_idx]
        # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
        dot_products = (candidates.vectors[shortlist] * queries.vectors[query_idx]).sum(
            axis=1
        )
        scores = dot_products / (candidates.norms[shortlist] * queries.norms[query_idx])
        top_k = np.argsort(-scores, kind="stable")[:count]
        for score, vec_id in zip(
            scores[top_k].tolist(),
            candidates.ids[shortlist[top_k]].tolist(),
            strict=True,
        ):
            (heapq.heappush if len(heap) < count else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
