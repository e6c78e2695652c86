"""Document-level statistics that separate prose from menus, spam and noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import run_start_mask
from viewtally.llm.words import Words, ngrams, split_on_whitespace

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "quote_or_dash": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_OTHER_BYTES = len(_BYTE_CLASSES)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        _OTHER_BYTES,
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b'.?"')
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_WORDS = 3

STATISTICS = (
    "bytes",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "control_share",
    "words",
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_bigram_share",
    "repeated_fivegram_share",
    "lines",
    "mean_line_words",
    "short_line_share",
    "sentence_line_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in `STATISTICS`.

    Shares and means with a zero denominator are 0.
    """
    words = split_on_whitespace(texts)
    stats = {
        **_byte_statistics(words),
        **_word_statistics(words),
        **_line_statistics(words),
    }
    return np.stack([stats[name] for name in STATISTICS], axis=1).astype(np.float32)


def _byte_statistics(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.byte_bounds)
    n_classes = _OTHER_BYTES + 1
    bin_ids = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bin_ids += np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    histogram = np.bincount(bin_ids, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    counts = dict(zip([*_BYTE_CLASSES, "control"], histogram.T, strict=True))
    # Exclude the newline separator appended to each text.
    counts["white_space"] -= 1
    return {
        "bytes": sizes - 1,
        **{f"{name}_share": _ratio(count, sizes - 1) for name, count in counts.items()},
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = np.diff(words.bounds)
    text_ids = np.repeat(np.arange(len(counts)), counts)

    def mean(values: np.ndarray) -> np.ndarray:
        return _ratio(np.bincount(text_ids, values, len(counts)), counts)

    def repeated_ngram_share(n: int) -> np.ndarray:
        hashes = ngrams(words.hashes, n)
        in_text = np.flatnonzero(text_ids[: len(hashes)] == text_ids[n - 1 :])
        total = np.maximum(counts - n + 1, 0)
        return _ratio(
            total
            - _distinct_and_mode_counts(
                hashes[in_text], text_ids[in_text], len(counts)
            )[0],
            total,
        )

    distinct_counts, mode_counts = _distinct_and_mode_counts(
        words.hashes, text_ids, len(counts)
    )
    mean_bytes = mean(words.lengths)
    return {
        "words": counts,
        "mean_word_bytes": mean_bytes,
        "word_bytes_deviation": np.sqrt(
            np.maximum(mean(words.lengths**2) - mean_bytes**2, 0)
        ),
        "short_word_share": mean(words.lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean(words.lengths >= _LONG_WORD_BYTES),
        "distinct_word_share": _ratio(distinct_counts, counts),
        "top_word_share": _ratio(mode_counts, counts),
        "repeated_bigram_share": repeated_ngram_share(2),
        "repeated_fivegram_share": repeated_ngram_share(5),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute line statistics per text, ignoring blank lines. Lines with the same words count as duplicates."""
    bounds = words.line_bounds()
    n_texts = len(words.bounds) - 1
    bounds = bounds[run_start_mask(bounds)]
    first_word = bounds[:-1]
    last_word = bounds[1:] - 1
    text_ids = words.texts_of(first_word)
    counts = np.bincount(text_ids, minlength=n_texts)
    ends_sentence = np.isin(
        words.data[words.starts[last_word] + words.lengths[last_word] - 1],
        _SENTENCE_ENDS,
    )
    distinct_counts, _ = _distinct_and_mode_counts(
        np.add.reduceat(words.hashes, first_word), text_ids, n_texts
    )
    return {
        "lines": counts,
        "mean_line_words": _ratio(np.diff(words.bounds), counts),
        "short_line_share": _ratio(
            np.bincount(text_ids, np.diff(bounds) <= _SHORT_LINE_WORDS, n_texts), counts
        ),
        "sentence_line_share": _ratio(
            np.bincount(text_ids, ends_sentence, n_texts), counts
        ),
        "repeated_line_share": _ratio(counts - distinct_counts, counts),
    }


def _distinct_and_mode_counts(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    text_id_bits = n_texts.bit_length()
    keys = np.sort(
        text_ids.astype(np.uint64) << (64 - text_id_bits) | hashes >> text_id_bits
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        mode_counts, text_ids[run_starts], np.diff(run_starts, append=len(keys))
    )
    return np.bincount(text_ids[run_starts], minlength=n_texts), mode_counts


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
