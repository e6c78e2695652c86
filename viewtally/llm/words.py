"""Split a batch of texts into words and hash them without allocating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_strings,
    mix64,
    ragged_indices,
)

SPACE, NEWLINE = ord(" "), ord("\n")

# Latin-1 symbols and spaces, general and CJK punctuation, and the byte order mark.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{D7}\x{F7}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FEFF}]"
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """Ordered 64-bit word `hashes` for a batch of texts; text i spans `bounds[i]:bounds[i + 1]`.

    `data` holds the bytes of each text followed by a newline, with text offsets in `byte_bounds`.
    `starts` and `lengths` locate each word in `data`.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:])[:-1]

    def line_bounds(self) -> np.ndarray:
        """Return word offsets for every line of every text, in the same format as `bounds`."""
        return np.concatenate(
            [[0], np.searchsorted(self.starts, np.flatnonzero(self.data == NEWLINE))]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return _split_words(texts, _WHITESPACE_TABLE)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    return _split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _PUNCTUATION_TABLE,
    )


def ngrams_up_to(hashes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all complete word n-grams for each n from 1 to `max_size`."""
    ngram_hashes = hashes
    yield ngram_hashes
    for offset in range(1, max_size):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[offset:]
        yield ngram_hashes


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    *_, ngram_hashes = ngrams_up_to(hashes, size)
    return ngram_hashes


class HashFilter:
    """A set of hashes optimised for bulk membership tests where most values are absent."""

    def __init__(self, members: np.ndarray):
        self._members = np.sort(members)
        bits = max(16, len(members).bit_length() + 4)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[members >> self._shift] = True

    def positions_in(self, values: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            self._occupied[(values >> self._shift).view(np.int64)]
        )
        nearest = self._members.take(
            np.searchsorted(self._members, values[candidates]), mode="clip"
        )
        return candidates[nearest == values[candidates]]


def _split_words(texts: pa.Array, translation_table: bytes) -> Words:
    data, byte_bounds = flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    normalised = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    edges = np.flatnonzero(np.diff(normalised != SPACE, prepend=False))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(
        hash_spans(normalised, starts, lengths),
        bounds,
        starts,
        lengths,
        data,
        byte_bounds,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with its distance from the span's end.

    Spans must be non-empty, and `data` must have at least seven bytes of padding after the last span.
    """
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = ragged_indices(chunk_counts)
    remaining = lengths[span_idx] - 8 * chunk_idx
    values = (
        sliding_uint64_view(data)[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
