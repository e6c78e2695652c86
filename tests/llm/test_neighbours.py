import math

import numpy as np
import pytest

from tests.llm.corpus import fetch_sql_rows, table, with_conflicting_columns
from tests.support import rows
from viewtally.catalogue import load_sql_spec
from viewtally.llm import queries
from viewtally.llm.neighbours import Tile, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        )


def assert_same_neighbours(result, expected):
    actual, expected = sorted(rows(result)), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("dimension", [1, 3, 64, 1_500])
def test_int8_quantization_bounds_contain_exact_cosine(dimension):
    vectors = np.random.default_rng(dimension).standard_t(3, (200, dimension))
    tile = Tile.of(np.arange(200), vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = tile.cosine_bounds(tile)
    assert tile.codes.dtype == np.int8 and np.median(upper - lower) < 0.2
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


@pytest.mark.parametrize("block_components", [1 << 21, 2_000])
def test_full_recall_with_duplicate_vectors_and_differences_below_quantization_error(
    spark, block_components
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9_000, 8))
    vectors[::3] = vectors[0]
    vectors[1::30] = vectors[1] + rng.normal(scale=1e-4, size=(300, 8))
    embeddings = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = nearest_neighbours(
        embeddings.filter("vec_id % 31 = 0"), embeddings, 5, block_components
    )
    assert_same_neighbours(
        result, brute_force_neighbours(vectors, range(0, 9_000, 31), 5)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [0.0, -1e-200]),
        (3, [5.0, 5.0]),
    ]
    valid.append((4, [1.0, 1.0, 1.0]))
    embeddings = table(
        spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])], VECTORS_SCHEMA
    )
    embeddings = with_conflicting_columns(embeddings, "score", "block", "query_id")
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, 0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.8),
        (3, 1, 1, 0),
        (3, 2, 2, -0.8),
    ]
    assert_same_neighbours(nearest_neighbours(embeddings, embeddings, 5), expected)


def test_empty_tables(spark):
    df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(df, empty_df, 5).count()
        == nearest_neighbours(empty_df, df, 5).count()
        == 0
    )


def test_report_matches_sql_spec(spark, sample_dir):
    expected = fetch_sql_rows(
        sample_dir, "embeddings", load_sql_spec(queries.closest_embeddings)
    )
    assert_same_neighbours(queries.closest_embeddings(spark, sample_dir), expected)
