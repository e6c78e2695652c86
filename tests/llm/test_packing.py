import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    reference_token_ids,
    random_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows, same
from viewtally.llm import queries
from viewtally.llm.packing import assemble_sequences, chunk_documents, pack
from viewtally.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_sequences,
)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequence IDs and offsets have no gaps and no sequence overflows, then return the sequence count."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return len(seq_lengths)


def expected_pieces(docs, path, capacity):
    encoded = reference_token_ids(path, [text for _, text in docs], 0)
    for (doc_id, _), ids in zip(docs, encoded, strict=True):
        for chunk_index, start in enumerate(range(0, len(ids) // 4, capacity)):
            chunk_bytes = ids[4 * start : 4 * (start + capacity)]
            yield doc_id, chunk_index, start, len(chunk_bytes) // 4, chunk_bytes


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(size=12) + 1
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient[solution > 0]).max() < 1e-7
    )


def test_patterns_find_packing_missed_by_first_fit_decreasing():
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert sorted(fit_patterns(histogram, 4)) == [
        ((27, 27, 23, 23), 300),
        ((51, 26, 23), 600),
    ]
    assert sum(layout.repeats for layout in plan_sequences(histogram)) == 900


@pytest.mark.parametrize(
    ("median", "pieces", "scale"),
    [(700, 500, 1), (700, 100_000, 10**6), (60, 20_000, 1)],
)
def test_plan_assigns_every_chunk_with_low_padding(median, pieces, scale):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 1, pieces).astype(int)
        % 2048
        + 1
    )
    histogram = np.bincount(lengths, minlength=2049) * scale
    layouts = plan_sequences(histogram)
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in layouts:
        assert sum(length * count for length, count in runs) <= 2048
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts.tolist() == histogram.tolist()
    assert len(layouts) < 4 * 2048
    assert (
        sum(layout.repeats for layout in layouts)
        <= 1.002 * scale * lengths.sum() / 2048 + 2
    )


@pytest.mark.parametrize(("shortest", "longest"), [(150, 250), (200, 400)])
def test_chunks_too_short_for_patterns_are_packed_efficiently(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest, 20_000)
    layouts = plan_sequences(np.bincount(lengths, minlength=2049))
    assert sum(layout.repeats for layout in layouts) <= lengths.sum() / 2048 + 2


@pytest.mark.parametrize("seed", range(20))
def test_plan_covers_small_skewed_histograms_exactly(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    histogram = np.append(0, rng.choice([0, 0, 0, 1, 2, 7, 10**9], capacity))
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in plan_sequences(histogram):
        assert (
            repeats > 0
            and 0 < sum(length * count for length, count in runs) <= capacity
        )
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts.tolist() == histogram.tolist()


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, tokenizer_dir, no_broadcasts
):
    rng = random.Random(1)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 30_000),
                *(random_text(rng, size) for size in range(60)),
            ]
        )
    ]
    docs += [
        (None, "no id"),
        (0, "another text under this id"),
        *[(100, "a hot length")] * 100,
    ]
    packed_df = pack(
        chunk_documents(
            with_conflicting_columns(table(spark, docs), "ids"), path, 0, 64
        ),
        64,
    )
    assert same(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids"),
        expected_pieces(docs, path, 64),
    )

    sequences = {
        sequence_id: fields
        for sequence_id, *fields in rows(assemble_sequences(packed_df))
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for doc_id, ids, sequence_id, offset in rows(
        packed_df, "doc_id", "ids", "sequence_id", "offset"
    ):
        token_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            token_bytes[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )


def test_handles_invalid_lengths_and_conflicting_columns(spark):
    lengths = [None, -1, 0, 11, 10, 5, 5]
    packed_df = pack(
        with_conflicting_columns(
            table(spark, [(n,) for n in lengths], "length int"), "offset"
        ),
        10,
    )
    assert_conflicting_columns_preserved(packed_df)
    assert Counter(
        length for [length] in rows(packed_df.filter("sequence_id IS NULL"), "length")
    ) == Counter(lengths[:4])
    assert (
        validate_and_count_sequences(packed_df.filter("sequence_id IS NOT NULL"), 10)
        == 2
    )


def test_empty_input(spark, tokenizer_dir):
    assert (
        assemble_sequences(
            pack(
                chunk_documents(
                    table(spark, []), f"{tokenizer_dir}/word_bpe_49k.json", 0
                )
            )
        ).count()
        == 0
    )


def test_report_is_complete_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer_dir
):
    result = queries.packed_pieces(spark, sample_dir, tokenizer_dir)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    chunks = [
        (*fields, zlib.crc32(ids)) for *fields, ids in expected_pieces(docs, path, 2048)
    ]
    assert same(rows(result, "doc_id", "piece", "start", "length", "ids_crc32"), chunks)
    assert (
        validate_and_count_sequences(result, 2048)
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )
