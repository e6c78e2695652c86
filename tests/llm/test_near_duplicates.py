import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    random_text,
    read_table_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import rows, same
from viewtally.llm import near_duplicates, queries
from viewtally.llm.near_duplicates import (
    SearchConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from viewtally.llm.shingles import SKETCH_TOKENS, summaries


def make_threshold_pair(rng, extra_words=0):
    """Return two texts whose five-word shingle sets have Jaccard similarity 80 / (100 + `extra_words`)."""
    text = words(rng, 104 + extra_words)
    return " ".join(text[:94]), " ".join(text[10:])


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(10 * len(texts)), len(texts)), texts, strict=True))


def test_minhash_collision_rate_and_independence_match_recall_assumptions():
    rng, config = random.Random(1), SearchConfig()
    results = summaries(
        pa.array([text for _ in range(2_000) for text in make_threshold_pair(rng)]),
        5,
        config.trees,
    )
    sketches = np.array([list(row[2]) for row in results])
    roots = np.array([row[3] for row in results])
    for tokens, count in ((sketches, SKETCH_TOKENS), (roots, config.trees)):
        match_counts = (tokens[::2] == tokens[1::2]).sum(axis=1)
        assert match_counts.mean() == pytest.approx(0.8 * count, rel=0.015)
        assert match_counts.var() == pytest.approx(0.16 * count, rel=0.15)
    assert (sketches[::2] == sketches[1::2]).sum(axis=1).min() >= config.least_agreement


def test_tree_count_grows_with_recall_and_unreachable_recall_raises():
    assert (
        SearchConfig(percent=100).trees
        == 1
        < SearchConfig(recall=0.9).trees
        < SearchConfig().trees
        < 16
    )
    with pytest.raises(ValueError, match="no number of trees"):
        SearchConfig(percent=5)


def test_clusters_pairs_at_threshold_but_not_below(spark):
    rng = random.Random(2)
    docs = list(
        enumerate(text for i in range(600) for text in make_threshold_pair(rng, i % 2))
    )
    actual = rows(
        find_near_duplicate_clusters(table(spark, docs)), "doc_id", "component_id"
    )
    assert same(
        actual,
        [(doc_id, doc_id - 1 if doc_id % 4 == 1 else doc_id) for doc_id, _ in docs],
    )


@pytest.mark.parametrize("leaf_size", [256, 8])
def test_chains_templates_and_large_clusters_match_brute_force(spark, leaf_size):
    rng = random.Random(3)
    original = random_text(rng, 150)
    template = random_text(rng, 80)
    header = random_text(rng, 25)
    chain = words(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(120)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    for prefix, size in ((template, 20), (header, 40)):
        pages = [f"{prefix} {random_text(rng, size)}" for _ in range(100)]
        texts += pages + [page.rpartition(" ")[0] for page in pages[:25]]
    docs = assign_random_ids(rng, texts)
    result = find_near_duplicate_clusters(
        table(spark, docs), SearchConfig(leaf_size=leaf_size)
    )
    assert same(rows(result), brute_force.expected_duplicate_clusters(docs, 5))


def test_lower_threshold_increases_branching_and_preserves_recall(spark):
    rng = random.Random(6)
    config = SearchConfig(shingle_words=2, percent=50, recall=0.9999, leaf_size=4)
    header = random_text(rng, 15)
    originals = [f"{header} {random_text(rng, 60)}" for _ in range(100)]
    docs = assign_random_ids(
        rng,
        originals
        + [apply_random_edits(rng, text, rng.randrange(10, 25)) for text in originals],
    )
    assert (SearchConfig().branches, config.branches) == (2, 4)
    assert same(
        rows(find_near_duplicate_clusters(table(spark, docs), config)),
        brute_force.expected_duplicate_clusters(docs, 2, 50),
    )


def test_comparison_cost_is_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(4)
    leaf_row_counts = []
    original_links = near_duplicates._links

    def links_spy(leaves, *args):
        leaf_row_counts.append(leaves.count())
        return original_links(leaves, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    original = random_text(rng, 200)
    config = SearchConfig(leaf_size=32)
    docs = list(
        enumerate(
            [
                *(apply_random_edits(rng, original, 1) for _ in range(2_000)),
                apply_random_edits(rng, original, 12),
            ]
        )
    )
    assert rows(
        find_near_duplicate_clusters(table(spark, docs), config).filter("kept"),
        "doc_id",
    ) == [(0,), (2_000,)]
    assert sum(leaf_row_counts) <= 2.2 * config.trees * len(docs)


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcasts):
    rng = random.Random(5)
    text_a = random_text(rng, 30)
    text_b = random_text(rng, 30)
    long_text = random_text(rng, 100_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "TWO\x0bWORDS"),
        (21, "É"),
        (22, "é"),
        (23, "solo"),
        (23, "solo"),
    ]
    docs += [
        (None, text_a),
        (None, text_a),
        (30, text_a),
        (31, text_b),
        (32, text_a),
        (32, text_b),
        (40, long_text),
        (41, long_text[5_000:]),
    ]
    source_df = with_conflicting_columns(table(spark, docs), "kept", "component_id")
    expected = brute_force.expected_duplicate_clusters(docs, 5)
    assert same(rows(find_near_duplicate_clusters(source_df)), expected)

    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert same(
        rows(deduplicated_df, "doc_id"),
        [(None,), *{(doc_id,) for doc_id, _, _, is_kept in expected if is_kept}],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force.expected_duplicate_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert same(rows(queries.duplicate_clusters(spark, sample_dir)), expected)
