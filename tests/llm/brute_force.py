"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - size + 1)) if words else []
    return frozenset(tuple(words[start : start + size]) for start in starts)


def expected_duplicate_clusters(
    docs: Sequence[tuple], size: int, percent: int = 80
) -> list[tuple]:
    sets = [shingle_set(text, size) for _, text in docs]
    rows_by_shingle, parent = defaultdict(list), {}
    for row, ((doc_id, _), shingles) in enumerate(zip(docs, sets, strict=True)):
        for shingle in shingles if doc_id is not None else []:
            rows_by_shingle[shingle].append(row)

    def find_root(doc_id):
        return find_root(parent[doc_id]) if doc_id in parent else doc_id

    for left, right in {
        pair
        for rows in set(map(tuple, rows_by_shingle.values()))
        for pair in combinations(rows, 2)
    }:
        low, high = sorted([find_root(docs[left][0]), find_root(docs[right][0])])
        if low != high and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            parent[high] = low
    sizes = [
        (doc_id, len(doc_shingles))
        for (doc_id, _), doc_shingles in zip(docs, sets, strict=True)
    ]
    return [
        (doc_id, size, find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, size in sizes
    ]


def repeats(docs: Sequence[tuple], window: int) -> list[tuple]:
    """Return each row's ID, the byte spans that occur in an earlier document, and the remaining bytes."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - window + 1):
            first_doc_by_window.setdefault(content[start : start + window], doc_id)
    results = []
    for doc_id, content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[content[start : start + window]] < doc_id:
                mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                spans,
                b"".join(
                    content[slice(*run.span())] for run in re.finditer(b"\0+", mask)
                ),
            )
        )
    return results
