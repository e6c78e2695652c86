import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    random_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows, same
from viewtally.llm import queries
from viewtally.llm.anchors import HOT_ANCHOR, AnchorConfig, find_shared_spans
from viewtally.llm.bwt import lcp_array, suffix_array
from viewtally.llm.repeats import find_repeats, remove_repeats
from viewtally.session import Scratch


def assert_matches_brute_force(result, docs, window=50):
    actual = [
        (doc_id, [(span["start"], span["end"]) for span in spans], kept)
        for doc_id, spans, kept in rows(result, "doc_id", "spans", "kept")
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.repeats(docs, window), key=repr
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=60
    ),
    st.integers(1, 40),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_threshold(parts, threshold):
    content = b"".join(parts)
    data = np.frombuffer(content, np.uint8)
    suffix_order = suffix_array(data, threshold)
    prefixes = [
        (content * (threshold + 1))[start : start + threshold] for start in suffix_order
    ]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert lcp_array(data, suffix_order, threshold).tolist() == expected


@pytest.mark.parametrize(
    ("window", "block_anchors", "crowd"),
    [(50, 400_000, 64), (50, 128, 3), (8, 512, 5), (21, 256, 64)],
)
def test_find_repeats_matches_brute_force(spark, window, block_anchors, crowd):
    rng = random.Random(window)
    passage = random_text(rng, 60)
    original = random_text(rng, 400)
    exact_window = "".join(rng.choices("ABCDEFGH", k=window))
    texts = [
        f"{random_text(rng, 10)} {passage} {random_text(rng, 10)}" for _ in range(80)
    ]
    texts += [passage[rng.randrange(200) :][: rng.randrange(200)] for _ in range(30)]
    texts += [
        apply_random_edits(rng, original, num_edits) for num_edits in (0, 0, 1, 5, 40)
    ]
    texts += [
        exact_window,
        f"<{exact_window}>",
        f"[{exact_window[1:]}]",
        exact_window[:-1],
        exact_window[: window // 2],
        exact_window[window // 2 :],
    ]
    texts += ["ab" * count for count in (10, 30, 31, 900)] + [
        "".join(rng.choices("01", k=300)) for _ in range(5)
    ]
    texts += [random_text(rng, 30) * 3]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_matches_brute_force(
        find_repeats(table(spark, docs), window, block_anchors, crowd), docs, window
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcasts):
    rng = random.Random(1)
    first = random_text(rng, 20)
    second = random_text(rng, 20)
    third = random_text(rng, 20)
    long_text = random_text(rng, 40_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, first),
        (30, first),
        (30, first),
        (30, second),
        (31, second),
        (31, third),
    ]
    docs += [
        (None, second),
        (40, long_text),
        (2**63 - 1, f"{third} {long_text[1_000:]}"),
    ]
    result = find_repeats(
        with_conflicting_columns(table(spark, docs), "spans", "kept"),
        block_anchors=10_000,
    )
    assert_conflicting_columns_preserved(result)
    assert_matches_brute_force(result, docs)


def test_remove_repeats_respects_character_boundaries_and_drops_fully_duplicated_docs(
    spark,
):
    shared_passage = "a passage of more than fifty bytes, made up for this test"
    docs = [
        (1, f"é{shared_passage}é"),
        (2, f"before ũ{shared_passage}è after"),
        (3, shared_passage),
        (4, None),
        (5, ""),
    ]
    source_df = with_conflicting_columns(table(spark, docs), "spans", "kept")
    result = remove_repeats(source_df)
    assert result.columns == source_df.columns
    assert same(
        rows(result, "doc_id", "text"),
        [docs[0], (2, "before  after"), docs[3], docs[4]],
    )


def test_empty_input(spark):
    assert find_repeats(table(spark, [])).count() == 0


def test_shared_spans_exclude_unique_text_and_avoid_skew_from_common_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 15)
    docs_df = table(
        spark,
        [
            (n, f"{random_text(rng, 100)} {passage} {random_text(rng, 100)}")
            for n in range(1_000)
        ],
    )
    texts_df = docs_df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("content"),
    )
    with Scratch(spark, "test") as scratch:
        spans_df = find_shared_spans(
            texts_df, AnchorConfig(50, 24, 10_000, 64), scratch
        )
        bytes_per_group = dict(
            rows(spans_df.groupBy("home").agg(F.sum(F.octet_length("content"))))
        )
    assert bytes_per_group.pop(HOT_ANCHOR) < 1_000 * (len(passage) + 60)
    assert (
        sum(bytes_per_group.values()) < 1_000 * 100
        and max(bytes_per_group.values()) < 64 * 200
    )


def test_repeated_passages_report_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept in brute_force.repeats(docs, 50):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept) + removed_bytes,
                removed_bytes,
                len(spans),
                hashlib.sha256(kept).hexdigest(),
            )
        )
    assert same(rows(queries.repeated_passages(spark, sample_dir)), expected)
