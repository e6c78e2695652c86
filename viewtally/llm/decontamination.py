"""Detect benchmark contamination in documents using approximate string matching.

An item allowed k word edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment exactly. Only the windows around these exact hits are verified, using
the bit-parallel edit distance of Myers (1999). No match within the edit threshold is missed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.frames import (
    document_key,
    unwrap_rows,
    valid_text,
    with_working_columns,
)
from viewtally.llm.tasks import map_texts
from viewtally.llm.words import (
    HashFilter,
    Words,
    ngrams_up_to,
    ngrams,
    split_alphanumeric,
)
from viewtally.operators.lookup import Lookup
from viewtally.session import Scratch

ERROR_PERCENT = 20
MIN_WORDS = 8
BLOCK_BYTES = 4 * 1024 * 1024

MATCHES_TYPE = (
    "array<struct<item_id: bigint, edits: int, item_words: int, end_word: bigint>>"
)

# Segments are indexed by a prefix of at most this many words.
_KEY_WORDS = 8


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    fewest_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a `matches` column to `docs` listing the `benchmark` items (`item_id`, `text`) found in each `text`.

    Texts are compared word by word, ignoring case and punctuation. An item matches if its word-level
    edit distance to a passage of the document is at most `error_percent` of its word count (rounded
    down). Each match reports the minimum number of `edits` and the `end_word` of the first passage
    at that distance. Matches are sorted by `item_id`.

    Items with fewer than `fewest_words` words, including null and empty items, are too common to
    indicate leakage and are skipped. Items are deduplicated, and a null `item_id` is reported as
    null. Every row of `docs` is returned, including duplicates and rows with a null `doc_id`.
    `matches` is empty if the text is null or empty, or if the benchmark is empty. An existing
    `matches` column is replaced.

    The benchmark is broadcast in blocks of about `block_bytes`, and `docs` is scanned once per block.
    """
    match_lookup = _build_match_lookup(
        docs, benchmark, error_percent, fewest_words, block_bytes
    )
    joined = match_lookup.join(with_working_columns(docs, key=document_key()), "left")
    return unwrap_rows(
        joined, matches=F.coalesce("matches", F.array().cast(MATCHES_TYPE))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    fewest_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `match_benchmark` finds no match."""
    match_lookup = _build_match_lookup(
        docs, benchmark, error_percent, fewest_words, block_bytes
    )
    return unwrap_rows(
        match_lookup.join(with_working_columns(docs, key=document_key()), "left_anti")
    )


def _build_match_lookup(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    fewest_words: int,
    block_bytes: int,
) -> Lookup:
    if not 0 <= error_percent < 100 or fewest_words < 1:
        raise ValueError(
            "error_percent must be from 0 to 99, and fewest_words positive"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_text().alias("text")
    ).distinct()
    num_blocks = max(
        1,
        math.ceil(
            (items.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
            / block_bytes
        ),
    )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        match_dfs = []
        for block in range(num_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            ).toArrow()
            match_dfs.append(
                _scan(
                    docs, PieceIndex(block_items, error_percent, fewest_words), scratch
                )
            )
        matches = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("key")
            .agg(F.collect_set("match").alias("matches"))
        )
        return Lookup(matches.withColumn("matches", F.sort_array("matches")), ["key"])


def _scan(docs: DataFrame, index: "PieceIndex", scratch: Scratch) -> DataFrame:
    spark = docs.sparkSession
    broadcast_index = spark.sparkContext.broadcast(index)
    matches = map_texts(
        spark,
        valid_text(),
        lambda texts: broadcast_index.value.search(texts),
        MATCHES_TYPE,
    )
    # Matches are rare, so shuffle to avoid writing one small file per scan task.
    match_df = scratch.store(
        docs.select(
            document_key().alias("key"), F.explode(matches).alias("match")
        ).distinct()
    )
    broadcast_index.destroy()
    return match_df


class PieceIndex:
    """Inverted index over the segments of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_percent: int, fewest_words: int):
        self._ids = items["item_id"].to_pylist()
        self._items = split_alphanumeric(items["text"].combine_chunks()).by_text()
        self._budgets = [len(words) * error_percent // 100 for words in self._items]
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._key_sizes: set[int] = set()
        for item_idx, (words, max_edits) in enumerate(
            zip(self._items, self._budgets, strict=True)
        ):
            if len(words) < fewest_words:
                continue
            offset = 0
            for segment in np.array_split(words, max_edits + 1):
                key_size = min(len(segment), _KEY_WORDS)
                self._places[int(ngrams(segment, key_size)[0])].append(
                    (item_idx, offset)
                )
                self._key_sizes.add(key_size)
                offset += len(segment)
        self._keys = HashFilter(np.fromiter(self._places, np.uint64))

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_alphanumeric(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._hits(words).items():
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            pattern = self._items[item_idx].tolist()
            max_edits = self._budgets[item_idx]
            best_edits, best_end = max_edits + 1, 0
            for start, stop in _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                window = word_hashes[start:stop].tolist()
                if _count_missing_words(pattern, window) <= max_edits:
                    distance, end_offset = closest_passage(pattern, window)
                    best_edits, best_end = min(
                        (best_edits, best_end), (distance, start + end_offset)
                    )
            if best_edits <= max_edits:
                matches[text_idx].append(
                    (self._ids[item_idx], best_edits, len(pattern), best_end)
                )
        return matches

    def _hits(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) to the candidate start positions implied by exact segment hits."""
        hits = defaultdict(set)
        for key_size, hashes in enumerate(
            ngrams_up_to(words.hashes, max(self._key_sizes, default=1)), 1
        ):
            if key_size not in self._key_sizes:
                continue
            positions = self._keys.positions_in(hashes)
            text_ids = words.texts_of(positions)
            starts = positions - words.bounds[text_ids]
            for key, text_idx, pos in zip(
                hashes[positions].tolist(),
                text_ids.tolist(),
                starts.tolist(),
                strict=True,
            ):
                for item_idx, offset in self._places[key]:
                    hits[text_idx, item_idx].add(pos - offset)
        return hits


def _merge_windows(
    starts: Sequence[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around sorted positions, merging overlaps so that no word is verified twice."""
    first = last = starts[0]
    for start in starts:
        if start - before > last + after:
            yield max(0, first - before), last + after
            first = start
        last = start
    yield max(0, first - before), last + after


def _count_missing_words(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return a cheap lower bound on the edit distance, used to skip items that only share a common phrase."""
    return len(pattern) - sum(map(set(text).__contains__, pattern))


def closest_passage(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a passage of `text`, and the end of the first such passage.

    Each column of the distance matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos, vertical_neg = full_mask, 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) & full_mask
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row) - (horizontal_neg >> last_row)
        if distance < best[0]:
            best = distance, end
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return best
