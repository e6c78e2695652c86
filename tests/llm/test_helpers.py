import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, random_text
from viewtally.llm import tokens
from viewtally.llm.tasks import slices_by_bytes, rebatch_by_key
from viewtally.llm.words import HashFilter, split_alphanumeric, split_on_whitespace

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \t\n\x0b\x0c\r\x00\x1c\u00a0", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_on_whitespace(pa.array(texts, pa.string())).by_text()
    expected = [text.encode().lower().split() for text in texts]
    assert [len(hashes) for hashes in actual] == [len(words) for words in expected]
    pairs = {
        pair
        for hashes, words in zip(actual, expected, strict=True)
        for pair in zip(hashes, words, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_split_alphanumeric_ignores_case_and_punctuation():
    left, right = split_alphanumeric(
        pa.array(["«L’ÉTÉ» — est\u00a0là!", "l été\nest, là"])
    ).by_text()
    assert len(left) == 4 and left.tolist() == right.tolist()


@pytest.mark.parametrize("members", [0, 1, 5_000])
def test_hash_filter_membership_is_exact(members):
    values = np.random.default_rng(0).integers(0, 1 << 64, 100_000, np.uint64)
    assert HashFilter(values[:members]).positions_in(values).tolist() == list(
        range(members)
    )


def test_slices_respect_byte_limit_except_for_oversized_values():
    values = pa.array(["ab", "c", "", "defgh", "i", "jkl"])
    assert [values[part].to_pylist() for part in slices_by_bytes(values, 3)] == [
        ["ab", "c", ""],
        ["defgh"],
        ["i"],
        ["jkl"],
    ]


def test_rebatch_by_key_never_splits_a_group():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 2], [3], [3, 4, 5])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ] == [[1], [2] * 4, [3, 3, 4], [5]]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text or "" for text in texts], pa.string()), 7
    )
    return [ids[start:end].tobytes() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    path = f"{tokenizer_dir}/{name}"
    rng = random.Random(1)
    encoder = tokens.Encoder(Tokenizer.from_file(path).to_str())
    assert encoder.works_by_word and encoder.parts_stops
    spaces = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ] + ["\u180e", "\u200b"]
    fragments = [
        *spaces,
        *"     \n\n\nabΣİé\u0301'.,;:!?1東🙂",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = (
            ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_000)]
            + EDGE_CASE_TEXTS
            + [random_text(rng, 500)]
        )
        assert encode_texts(encoder, texts) == reference_token_ids(path, texts, 7)
    assert encode_texts(encoder, []) == []


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    tokenizer_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{VOCABULARIES[0]}")
    path = str(tmp_path / "prefixed.json")
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(path)
    encoder = tokens.Encoder(tokenizer.to_str())
    assert not encoder.works_by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == reference_token_ids(
        path, EDGE_CASE_TEXTS, 7
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_trailing_punctuation_is_not_split_when_part_of_a_token(
    tokenizer_dir, tmp_path, name
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    path = str(tmp_path / "abbreviations.json")
    tokenizer.add_tokens(["etc."])
    tokenizer.save(path)
    encoder = tokens.Encoder(tokenizer.to_str())
    texts = ["one, two, etc. and so on.", "etc."]
    assert encoder.works_by_word and not encoder.parts_stops
    assert encode_texts(encoder, texts) == reference_token_ids(path, texts, 7)
