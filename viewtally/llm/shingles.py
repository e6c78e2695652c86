"""Word shingle sets, their MinHash sketches, and all-pairs comparisons within small groups.

A shingle is represented by a 64-bit hash of its words.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from viewtally.llm.arrays import GOLDEN_RATIO_64, distinct, mix64, run_start_mask
from viewtally.llm.tasks import slices_by_bytes, rebatch_by_key
from viewtally.llm.words import ngrams, split_on_whitespace

# Number of MinHash values per sketch. Each is stored as one byte.
SKETCH_TOKENS = 128

SUMMARY = (
    "struct<n_shingles: bigint, digest: binary, sketch: binary, roots: array<bigint>>"
)

_SHINGLE_BATCH_SIZE = 2048
_SKETCH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct `size`-word shingles. A shorter text has one shingle, or none if it has no words."""
    for chunk in slices_by_bytes(texts):
        words = split_on_whitespace(texts[chunk])
        shingles = mix64(ngrams(words.hashes, size))
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= size:
                yield distinct(shingles[start : end - size + 1])
            else:
                yield mix64(ngrams(words.hashes[start:end], end - start))


def summaries(texts: pa.Array, size: int, trees: int) -> list[tuple]:
    """Return each text's shingle count, 128-bit set digest, sketch, and one extra full-width MinHash value per tree."""
    root_multipliers = (
        mix64(np.arange(1, trees + 1, dtype=np.uint64) * GOLDEN_RATIO_64)[:, None] | 1
    )
    results = []
    for shingles in shingle_sets(texts, size):
        if not len(shingles):
            results.append((0, None, None, None))
            continue
        signature = _minhash(
            (shingles >> 32).astype(np.uint32) | 1, _SKETCH_MULTIPLIERS
        )
        sketch = (signature * GOLDEN_RATIO_64 >> 56).astype(np.uint8)
        roots = _minhash(shingles | 1, root_multipliers).view(np.int64)
        results.append(
            (len(shingles), xxhash.xxh3_128_digest(shingles), sketch.tobytes(), roots)
        )
    return results


def _minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation; an odd multiplier permutes the odd numbers."""
    signature = (multipliers * shingles[:_SHINGLE_BATCH_SIZE]).min(axis=1)
    for start in range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=signature,
        )
    return signature


def agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the probabilities that sketches of two sets with this Jaccard similarity agree in 0, 1, 2 ... positions."""
    counts = np.arange(SKETCH_TOKENS + 1)
    coefficients = np.array(
        [float(math.comb(SKETCH_TOKENS, count)) for count in counts]
    )
    return (
        coefficients * similarity**counts * (1 - similarity) ** (SKETCH_TOKENS - counts)
    )


def plausible_groups(
    batches: Iterator[pa.RecordBatch], percent: int, least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Group candidate near-duplicates by comparing set sizes and sketches within each `leaf`.

    Documents with the same `label` are already connected and are not compared. The `group` id is a hash
    of its members, so the same group found in another tree gets the same id.
    """
    for batch in rebatch_by_key(batches, "leaf"):
        leaves, ids, labels, sizes = (
            batch[name].to_numpy() for name in ("leaf", "doc_id", "label", "n_shingles")
        )
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(-1, SKETCH_TOKENS)
        roots = np.arange(len(ids))
        rows_after = (
            np.searchsorted(leaves, leaves, side="right") - np.arange(len(ids)) - 1
        )
        for offset in range(1, rows_after.max() + 1):
            left = np.flatnonzero(rows_after >= offset)
            right = left + offset
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            unconnected = (labels[left] != labels[right]) & (
                roots[left] != roots[right]
            )
            left = left[unconnected & (100 * smaller >= percent * larger)]
            agreement = np.bitwise_count(
                (sketches[left] == sketches[left + offset]).view(np.uint64)
            ).sum(axis=1)
            left = left[agreement >= least_agreement]
            roots = _united(roots, left, left + offset)
        group_ids = np.zeros(len(ids), np.uint64)
        np.add.at(group_ids, roots, mix64(ids.view(np.uint64) + GOLDEN_RATIO_64))
        is_grouped = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"doc_id": ids, "label": labels, "group": group_ids[roots].view(np.int64)}
        ).filter(is_grouped)


def confirmed_links(
    batches: Iterator[pa.RecordBatch], size: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity within each `group`, and link each `label` to the first in its connected component."""
    for batch in rebatch_by_key(batches, "group"):
        ids, sets = batch["label"].to_numpy(), shingle_sets(batch["text"], size)
        root_ids = np.empty_like(ids)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["group"].to_numpy())), len(ids)]
        ):
            members = [next(sets) for _ in range(start, end)]
            sizes = np.array([len(member) for member in members])
            overlap = _intersection_sizes(members)
            edges = np.nonzero(
                np.triu(
                    100 * overlap >= percent * (sizes[:, None] + sizes - overlap), 1
                )
                & (overlap > 0)
            )
            root_ids[start:end] = ids[start + _united(np.arange(end - start), *edges)]
        yield pa.record_batch(
            {"doc_id": ids[root_ids != ids], "other_id": root_ids[root_ids != ids]}
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _SHINGLE_BATCH_SIZE)), len(columns)]
    ):
        batch_columns = columns[start:end] % _SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:end], batch_columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _united(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the (`left`, `right`) edges into the union-find `roots`, and return each row's lowest connected row index."""
    while (unconnected := roots[left] != roots[right]).any():
        left = roots[left[unconnected]]
        right = roots[right[unconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
