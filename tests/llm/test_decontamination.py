import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from viewtally.llm import decontamination, queries
from viewtally.llm.decontamination import (
    PieceIndex,
    closest_passage,
    drop_contaminated,
    match_benchmark,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_matches(text, items, percent=20):
    matches = set()
    for item_id, item in items:
        pattern = brute_force.tokenize_words(item)
        edits, end = brute_force.closest_passage(
            pattern, brute_force.tokenize_words(text)
        )
        if len(pattern) >= 8 and edits <= len(pattern) * percent // 100:
            matches.add((item_id, edits, len(pattern), end))
    return tuple(sorted(matches))


def collect_matches(result):
    result_rows = rows(result, "doc_id", "matches")
    return [
        (doc_id, tuple(tuple(match.values()) for match in matches))
        for doc_id, matches in result_rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert closest_passage(pattern, text) == brute_force.closest_passage(pattern, text)


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(20, 1 << 20), (20, 500), (0, 1 << 20), (45, 1 << 20)]
)
def test_matches_exactly_the_items_within_edit_threshold(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = [
        (item_id, random_text(rng, size))
        for item_id, size in enumerate([8, 9, 15, 30, 70])
    ]
    items += [
        (5, "ha ho " * 8),
        (6, "too short to show a leak"),
        (7, ""),
        (8, None),
        items[2],
    ]
    texts = [
        f"{random_text(rng, rng.choice([0, 20]))} {apply_random_edits(rng, item, edits)} {random_text(rng, rng.choice([0, 20]))}"
        for _, item in items[:7]
        for edits in [0, 1, 2, 3, 4, *range(5, len(item.split()) // 2, 3)]
    ]
    docs = list(
        enumerate(
            [
                *texts,
                "ha ho " * 200,
                items[3][1].upper().replace(" ", ",\n"),
                f"{texts[0]} {texts[20]}",
            ]
        )
    )
    result = match_benchmark(
        table(spark, docs),
        table(spark, items, BENCHMARK_SCHEMA),
        percent,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, expected_matches(text, items, percent)) for doc_id, text in docs
    ]
    assert same(collect_matches(result), expected)
    assert {bool(matches) for _, matches in expected} == {True, False}


def test_skips_verification_for_items_sharing_only_a_common_phrase(monkeypatch):
    phrase = "which of the following statements is true"
    items = [
        " ".join([phrase, *(f"w{item}x{word}" for word in range(23))])
        for item in range(200)
    ]
    index = PieceIndex(pa.table({"item_id": range(200), "text": items}), 20, 8)
    monkeypatch.setattr(
        decontamination, "closest_passage", verify_spy := Mock(wraps=closest_passage)
    )
    texts = [
        f"{phrase} of cats",
        *(" ".join(items[7].split()[:num_words]) for num_words in (23, 24)),
    ]
    assert index.search(pa.array(texts)) == [[], [], [(7, 6, 30, 24)]]
    assert verify_spy.call_count == 1


def test_matches_do_not_cross_document_boundaries(spark):
    item = random_text(random.Random(1), 20).split()
    docs = table(spark, [(1, " ".join(item[:10])), (2, " ".join(item[10:]))]).coalesce(
        1
    )
    assert (
        drop_contaminated(
            docs, table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
        ).count()
        == 2
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcasts):
    rng = random.Random(2)
    item = random_text(rng, 20)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "same"),
        (20, "same"),
        (21, "another text under this id"),
    ]
    contaminated = [
        (None, item),
        (21, item),
        (22, item),
        (22, item),
        (23, f"{random_text(rng, 150_000)} {item}"),
    ]
    docs = with_conflicting_columns(table(spark, clean + contaminated), "Matches")
    benchmark = with_conflicting_columns(
        table(spark, [(None, item)], BENCHMARK_SCHEMA), "doc_id"
    )

    matched_df = match_benchmark(docs, benchmark)
    assert_conflicting_columns_preserved(matched_df)
    expected_leaks = [
        (doc_id, ((None, 0, 20, len(text.split())),)) for doc_id, text in contaminated
    ]
    assert same(
        collect_matches(matched_df),
        [(doc_id, ()) for doc_id, _ in clean] + expected_leaks,
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and same(
        rows(clean_df, "doc_id", "text"), clean
    )


def test_empty_tables(spark):
    docs = [(1, "a b c d e f g h")]
    items = [(1, "a b c d e f g h")]
    assert collect_matches(
        match_benchmark(table(spark, docs), table(spark, [], BENCHMARK_SCHEMA))
    ) == [(1, ())]
    assert (
        match_benchmark(table(spark, []), table(spark, items, BENCHMARK_SCHEMA)).count()
        == 0
    )


def test_report_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(brute_force.tokenize_words(text))
        for [text] in read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    docs = {
        doc_id: " ".join(brute_force.tokenize_words(text)) for doc_id, text in texts
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in docs.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert same(
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"),
        expected,
    )
