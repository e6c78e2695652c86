"""Encode text as token ids using a `tokenizers` vocabulary file.

Most words in a corpus are repeats, so each Python worker caches token ids by word and calls the
tokenizer only on cache misses.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from viewtally.llm.arrays import binary_array, flatten_strings
from viewtally.llm.frames import valid_text
from viewtally.llm.tasks import map_texts, release_memory, slices_by_bytes
from viewtally.llm.words import NEWLINE, SPACE, hash_spans

# The dtype of token ids serialised in a binary column.
ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_LIBRARY_BATCH_BYTES = 16 * 1024
# The tokenizer makes many small allocations per text. Small batches let it reuse those of the previous call.
_TEXTS_PER_CALL = 32
# Clause-ending punctuation. Splitting it from the preceding word avoids cache misses on known words.
_PUNCTUATION = ".,;:!?"
_LETTER_AND_PUNCTUATION = re.compile(f"[A-Za-z][{_PUNCTUATION}]")
# Average number of bytes and token ids reserved per cached word.
_WORD_BYTES, _WORD_IDS = 16, 6
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# Synthetic text with every kind of word boundary, used to detect tokenizers that depend on context across them.
_PROBE_TEXT = "It's one of the  12 345 things, isn't it?\nYes.\n\n\tÉté   à l'été \n 東京 - x !\r\n  end.  "


class _WordCache:
    """Fixed-size cache of token ids by word. Frequent words tend to appear early, so entries are never evicted."""

    def __init__(self, capacity: int, id_type: np.dtype):
        self._slots = np.zeros(4 * capacity, np.int32)
        self._bytes = np.zeros(capacity * _WORD_BYTES, np.uint8)
        self._ids = np.zeros(capacity * _WORD_IDS, id_type)
        self._byte_bounds, self._id_bounds = np.zeros((2, capacity + 1), np.int32)
        # Free slots point to entry 0, an empty-word sentinel that never occurs in a text.
        self._size = 1

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache-hit mask for `words` and the token ids of the hits."""
        entries = self._slots[self._slots_of(words)]
        buffers = [None, pa.py_buffer(self._byte_bounds), pa.py_buffer(self._bytes)]
        cached_words = pa.Array.from_buffers(pa.binary(), self._size, buffers).take(
            entries
        )
        is_cached = pc.equal(cached_words, words).to_numpy(zero_copy_only=False)
        return is_cached, pa.ListArray.from_arrays(
            self._id_bounds[: self._size + 1], self._ids
        ).take(entries[is_cached])

    def add(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache as many of `words` as fit. A word that hashes to an occupied slot remains a cache miss."""
        size, (data, bounds) = self._size, flatten_strings(words)
        byte_ends = self._byte_bounds[size] + bounds
        id_ends = self._id_bounds[size] + ids.offsets.to_numpy()
        n_valid_offsets = np.count_nonzero(
            (byte_ends <= len(self._bytes)) & (id_ends <= len(self._ids))
        )
        count = min(n_valid_offsets, len(self._id_bounds) - size) - 1
        self._bytes[byte_ends[0] : byte_ends[count]] = data[: bounds[count]]
        self._ids[id_ends[0] : id_ends[count]] = ids[:count].flatten()
        self._byte_bounds[size : size + count + 1] = byte_ends[: count + 1]
        self._id_bounds[size : size + count + 1] = id_ends[: count + 1]
        slots = self._slots_of(words[:count])
        free = np.flatnonzero(self._slots[slots] == 0)
        self._slots[slots[free]] = size + free
        self._size += count

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, bounds = flatten_strings(words)
        return hash_spans(np.pad(data, (0, 8)), bounds[:-1], np.diff(bounds)) % len(
            self._slots
        )


class Encoder:
    """Caching encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    As with `Tokenizer.encode`, a special token that appears literally in a text is encoded as its id.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        id_type = np.min_scalar_type(self.largest_id)
        self._known = _WordCache(REMEMBERED_WORDS, id_type)
        self._lists = pa.list_(pa.from_numpy_dtype(id_type))
        self.works_by_word = self._passes_probe(at_stops=False)
        self.parts_stops = not any(
            map(_LETTER_AND_PUNCTUATION.search, vocabulary)
        ) and self._passes_probe(at_stops=True)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `end_id` appended to each text, and the text offsets into it."""
        if self.works_by_word:
            words, word_offsets = _pretokenize(texts, self.parts_stops)
            ids = self._look_up(words)
            bounds = ids.offsets.to_numpy()[word_offsets]
        else:
            ids = self._ask_library(texts)
            bounds = ids.offsets.to_numpy()
        return np.insert(
            ids.values.to_numpy().astype(ID_TYPE), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _passes_probe(self, at_stops: bool) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._ask_library(_pretokenize(probe, at_stops)[0]).values.equals(
            self._ask_library(probe).values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        encoded = pc.dictionary_encode(words)
        is_cached, cached_ids = self._known.find(encoded.dictionary)
        new_words = encoded.dictionary.filter(~is_cached)
        new_ids = self._ask_library(new_words)
        self._known.add(new_words, new_ids)
        row_indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            row_indices[encoded.indices.to_numpy()]
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.large_string())
        chunks = [pa.array([], self._lists)]
        for row_slice in slices_by_bytes(texts, _LIBRARY_BATCH_BYTES):
            chunks.append(
                pa.array(
                    list(self._library_ids(texts[row_slice].to_pylist())), self._lists
                )
            )
        return pa.concat_arrays(chunks)

    def _library_ids(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            yield from [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]


_encoders: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def get_encoder(vocabulary: Broadcast) -> Encoder:
    """Return this worker's encoder, reusing it and its word cache across tasks until the broadcast is released."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary.value)
        release_memory()
    return _encoders[vocabulary]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors, so it only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes allowed for a vocabulary"
        )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def token_ids(spark: SparkSession, tokenizer_path: str, end_id: int) -> Column:
    """Encode the full `text` as little-endian uint32 token ids followed by `end_id`. Null is treated as empty."""
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return binary_array(*get_encoder(vocabulary).encode(texts, end_id))

    return map_texts(spark, valid_text(), encode, "binary")


def _pretokenize(texts: pa.Array, at_stops: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Texts are split before each space or newline that is not preceded by whitespace. With `at_stops`,
    they are also split between an ASCII letter and clause-ending punctuation.
    """
    data, bounds = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == SPACE) | (data[2:] == NEWLINE)) & (
        data[1:-1] > SPACE
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte], _UNICODE_SPACE_BYTES)] + 2
    ] = False
    if at_stops:
        before_punctuation = np.flatnonzero(
            np.logical_or.reduce([data[1:] == byte for byte in _PUNCTUATION.encode()])
        )
        is_boundary[
            before_punctuation[np.char.isalpha(data[before_punctuation].view("S1"))] + 1
        ] = True
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return binary_array(data, word_bounds), np.searchsorted(word_bounds, bounds)
