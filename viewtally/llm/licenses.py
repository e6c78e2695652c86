"""Detect licences using the Dice coefficient between sets of word bigrams.

Two sets can only reach a coefficient t if the smaller is at least t / (2 - t) times the size of the larger.
Templates are sorted by size, so each passage is only compared with those in a narrow size range.
"""

import tomllib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtally.llm.arrays import lengths_to_offsets, distinct, ragged_indices
from viewtally.llm.frames import valid_text
from viewtally.llm.tasks import map_texts
from viewtally.llm.words import HashFilter, Words, ngrams, split_alphanumeric

DICE_PERCENT = 85
MOST_TEMPLATE_BYTES = 8 * 1024 * 1024

LICENSES = "array<struct<license: string, dice: double, shared_bigrams: int, first_word: bigint, end_word: bigint>>"

# Maps equivalent spellings in licence text to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "neighbouring": "neighboring",
    "sublicence": "sublicense",
}
# Consecutive out-of-vocabulary bigrams allowed within a span: none, enough for a changed word, enough for a name.
_GAPS = (0, 2, 12)


class Match(NamedTuple):
    license: str
    dice: float
    shared_bigrams: int
    first_word: int
    end_word: int


def common_templates() -> list[tuple[str, str]]:
    """Load the built-in (licence, text) pairs: full texts, standard headers, one-line notices and SPDX tags."""
    config = tomllib.loads(
        files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )
    licenses, templates = config["licenses"], []
    for family, editions in config["editions"].items():
        for version in editions["versions"]:
            licenses[f"{family}-{version}"] = {
                "names": [name.format(version) for name in editions["names"]]
            }
    for license_id, entry in licenses.items():
        notices = [
            phrase.format(name)
            for name in entry.get("names", [])
            for phrase in config["phrases"]
        ]
        texts = [*entry.get("texts", []), *notices, config["tag"].format(license_id)]
        templates += [(license_id, text) for text in texts]
    return templates


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    dice_percent: int = DICE_PERCENT,
) -> DataFrame:
    """Add a `licenses` column listing the passages of `text` that match a template, most shared bigrams first.

    Case, punctuation, layout and a few spelling variants are normalised. Candidate passages are the whole
    text, each line, and each span of bigrams from the template vocabulary. A passage matches the template
    with the highest Dice coefficient, if that is at least `dice_percent`; ties are broken by licence name.
    When passages overlap, the one that shares more bigrams with its template is kept.

    The list is empty for null, empty and one-word texts, or if there are no templates. Templates that are null
    or shorter than two words are ignored. Only `text` is read, so duplicate rows get the same result. An existing
    `licenses` column is replaced. Templates are broadcast and must not exceed `MOST_TEMPLATE_BYTES` in total.
    """
    raw_templates = common_templates() if templates is None else templates
    templates = [(name, text) for name, text in raw_templates if name and text]
    if not 0 < dice_percent <= 100:
        raise ValueError("dice_percent must be from 1 to 100")
    if sum(len(text.encode()) for _, text in templates) > MOST_TEMPLATE_BYTES:
        raise ValueError(
            f"scan for at most {MOST_TEMPLATE_BYTES} bytes of templates at a time"
        )
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(Templates(templates, dice_percent))
    return docs.withColumn(
        "licenses",
        map_texts(spark, valid_text(), lambda texts: index.value.scan(texts), LICENSES),
    )


class Templates:
    def __init__(self, templates: Sequence[tuple[str, str]], dice_percent: int):
        self._percent = dice_percent
        self._spellings = split_alphanumeric(
            pa.array([" ".join(pair) for pair in _SPELLING_VARIANTS.items()])
        ).by_text()
        template_words = self._normalised(
            pa.array([text for _, text in templates], pa.string())
        ).by_text()
        bigram_sets = [frozenset(ngrams(words, 2).tolist()) for words in template_words]
        named_sets = [
            (name, bigrams)
            for (name, _), bigrams in zip(templates, bigram_sets, strict=True)
            if bigrams
        ]
        self._templates = sorted(named_sets, key=lambda template: len(template[1]))
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        self._vocabulary = HashFilter(
            np.fromiter(frozenset().union(*bigram_sets), np.uint64)
        )

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        words = self._normalised(texts)
        bigrams = ngrams(words.hashes, 2)
        vocab_hits = self._vocabulary.positions_in(bigrams)
        vocab_hits = vocab_hits[
            words.texts_of(vocab_hits) == words.texts_of(vocab_hits + 1)
        ]
        matches = defaultdict(list)
        if len(vocab_hits):
            starts, ends = self._promising(
                bigrams, vocab_hits, *_find_passages(words, vocab_hits)
            )
            for i, start, end in zip(
                words.texts_of(starts).tolist(),
                starts.tolist(),
                ends.tolist(),
                strict=True,
            ):
                if best_match := self._closest(set(bigrams[start : end - 1].tolist())):
                    text_offset = int(words.bounds[i])
                    matches[i].append(
                        Match(*best_match, start - text_offset, end - text_offset)
                    )
        return [
            list(_select_disjoint_matches(matches[i])) if i in matches else []
            for i in range(len(texts))
        ]

    def candidates(self, size: int) -> list[tuple[str, frozenset[int]]]:
        """Return the templates that pass the size filter for a passage with `size` distinct bigrams."""
        percent = self._percent
        min_size = -(-size * percent // (200 - percent))
        max_size = size * (200 - percent) // percent
        return self._templates[
            bisect_left(self._sizes, min_size) : bisect_right(self._sizes, max_size)
        ]

    def _normalised(self, texts: pa.Array) -> Words:
        words = split_alphanumeric(texts)
        for variant, canonical in self._spellings:
            words.hashes[words.hashes == variant] = canonical
        return words

    def _promising(
        self,
        bigrams: np.ndarray,
        vocab_hits: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep passages that would match in the best case: a template with exactly their in-vocabulary bigrams."""
        percent = self._percent
        in_vocab = np.zeros(len(bigrams), bool)
        in_vocab[vocab_hits] = True
        prefix_counts = lengths_to_offsets(in_vocab)
        has_min_hits = (prefix_counts[ends - 1] - prefix_counts[starts]) * (
            200 - percent
        ) >= percent * self._sizes[0]
        starts, ends = starts[has_min_hits], ends[has_min_hits]

        passage_ids, offsets = ragged_indices(ends - 1 - starts)
        positions = starts[passage_ids] + offsets
        id_bits = max(1, len(starts).bit_length())
        keys = (
            passage_ids.astype(np.uint64) << (64 - id_bits)
            | bigrams[positions] >> id_bits
        )
        sizes, max_overlap = (
            np.bincount(
                (distinct(subset) >> (64 - id_bits)).view(np.int64),
                minlength=len(starts),
            )
            for subset in (keys, keys[in_vocab[positions]])
        )
        can_match = 200 * max_overlap >= percent * (sizes + max_overlap)
        return starts[can_match], ends[can_match]

    def _closest(self, passage: set[int]) -> tuple[str, float, int] | None:
        matches = []
        for name, bigrams in self.candidates(len(passage)):
            overlap = len(passage & bigrams)
            total_size = len(passage) + len(bigrams)
            if 200 * overlap >= self._percent * total_size:
                matches.append((name, 2 * overlap / total_size, overlap))
        return min(
            matches, key=lambda match: (-match[1], match[0], -match[2]), default=None
        )


def _find_passages(
    words: Words, vocab_hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every text, line and in-vocabulary span with at least two words."""
    spans = [
        (bounds[:-1], bounds[1:]) for bounds in (words.bounds, words.line_bounds())
    ]
    gap_sizes = np.diff(vocab_hits) - 1
    is_new_text = np.diff(words.texts_of(vocab_hits)) > 0
    for max_gap in _GAPS:
        breaks = (gap_sizes > max_gap) | is_new_text
        spans.append(
            (
                vocab_hits[np.append(True, breaks)],
                vocab_hits[np.append(breaks, True)] + 2,
            )
        )
    starts, ends = map(np.concatenate, zip(*spans, strict=True))
    return starts[ends - starts > 1], ends[ends - starts > 1]


def _select_disjoint_matches(matches: list[Match]) -> Iterator[Match]:
    covered = np.zeros(max(match.end_word for match in matches), bool)
    for match in sorted(
        matches, key=lambda match: (-match.shared_bigrams, -match.dice, match)
    ):
        if not covered[match.first_word : match.end_word].any():
            covered[match.first_word : match.end_word] = True
            yield match
