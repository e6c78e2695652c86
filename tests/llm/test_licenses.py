import random
import textwrap
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.brute_force import tokenize_words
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
from viewtally.llm import licenses, queries
from viewtally.llm.licenses import (
    DICE_PERCENT,
    Templates,
    common_templates,
    scan_licenses,
)

TEMPLATES = common_templates()
FULL_TEXTS = {name: text for name, text in TEMPLATES if len(text) > 150}


def dice(left_words, right_words):
    left_bigrams = set(pairwise(left_words))
    right_bigrams = set(pairwise(right_words))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def scanned(*texts):
    return Templates(TEMPLATES, DICE_PERCENT).scan(pa.array(texts))


def test_detects_every_template_standalone_and_embedded():
    rng = random.Random(1)
    for wrapper in (
        "{}",
        f"{random_text(rng, 50)}\n{{}}\n{random_text(rng, 50)}",
        f"{random_text(rng, 50)} {{}} {random_text(rng, 50)}",
    ):
        results = scanned(*(wrapper.format(text) for _, text in TEMPLATES))
        assert [[match[:2] for match in matches] for matches in results] == [
            [(name, 1.0)] for name, _ in TEMPLATES
        ]


def test_detection_tolerates_formatting_spelling_and_holder_name():
    # The copyright holder is fictional.
    text = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Fernwhistle Widgets Ltd"
    )
    comment = textwrap.indent(
        textwrap.fill(f"Copyright 2031 Fernwhistle Widgets Ltd. {text}".upper(), 60),
        " * ",
    )
    [[comment_match], [british_match]] = scanned(
        f"/*\n{comment}\n */\nint main();", "Licenced under the MIT Licence"
    )
    assert (comment_match.license, british_match.license, british_match.dice) == (
        "BSD-3-Clause",
        "MIT",
        1,
    )


def test_size_pruning_preserves_matches_and_exact_scores():
    rng = random.Random(2)
    tokenized = [(name, tokenize_words(text)) for name, text in TEMPLATES]
    texts = [
        apply_random_edits(rng, text, len(text.split()) // words_per_edit)
        for text in FULL_TEXTS.values()
        for words_per_edit in (33, 11, 3)
    ]
    texts += [
        text[: len(text) * percent // 100]
        for text in FULL_TEXTS.values()
        for percent in (70, 80)
    ]
    for text, matches in zip(texts, scanned(*texts), strict=True):
        words = tokenize_words(text)
        assert (
            matches
            or max(dice(words, template) for _, template in tokenized)
            < DICE_PERCENT / 100
        )
        for match in matches:
            scores = [
                (-dice(words[match.first_word : match.end_word], template), name)
                for name, template in tokenized
            ]
            assert (
                min(scores) == (-match.dice, match.license)
                and match.dice >= DICE_PERCENT / 100
            )
    assert 0 < len(Templates(TEMPLATES, DICE_PERCENT).candidates(150)) < 6


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        (
            "This work is licensed under the Mozilla Public License, version 1.1",
            ["MPL-1.1"],
        ),
        ("This work is licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        (
            "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
            ["CC-BY-SA-3.0"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 1",
            ["GPL-1.0"],
        ),
        (
            "This work is licensed under the GNU Library General Public License, version 2",
            ["LGPL-2.0"],
        ),
        (
            "This work is licensed under the GNU General Public License.",
            ["LicenseRef-GPL"],
        ),
        ("// SPDX-License-Identifier: MIT\nint main();", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("# SPDX-License-Identifier: NOASSERTION", []),
    ],
)
def test_detects_license_version_from_notice_or_spdx_tag(notice, expected):
    [matches] = scanned(notice)
    assert [match.license for match in matches] == expected


def test_detects_multiple_licenses_within_but_not_across_documents():
    [matches, *split_matches] = scanned(
        f"Licensed under CC BY 4.0.\n{FULL_TEXTS['ISC']}", "All rights", "reserved"
    )
    assert [match.license for match in matches] == [
        "ISC",
        "CC-BY-4.0",
    ] and split_matches == [[], []]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    notice = "Released under the MIT License."
    licensed = [
        (None, notice),
        (50, notice),
        (50, notice),
        (51, f"{random_text(random.Random(3), 150_000)} {notice}"),
    ]
    result = scan_licenses(
        with_conflicting_columns(
            table(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed]), "licenses"
        )
    )
    assert_conflicting_columns_preserved(result)
    expected = [(doc_id, ()) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (doc_id, ("MIT",)) for doc_id, _ in licensed
    ]
    assert same(
        [
            (doc_id, tuple(names))
            for doc_id, names in rows(result, "doc_id", "licenses.license")
        ],
        expected,
    )


def test_handles_empty_input_and_unusable_templates(spark):
    assert scan_licenses(table(spark, [])).count() == 0
    for templates in ([], [("A", None), ("B", ""), ("C", "word"), (None, "word word")]):
        assert rows(
            scan_licenses(table(spark, [(1, "word word")]), templates), "licenses"
        ) == [([],)]


def test_rejects_templates_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MOST_TEMPLATE_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100 bytes"):
        scan_licenses(table(spark, []))


def test_report_identifies_license_for_documents_with_license_keywords(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id
        for doc_id, text in docs
        if {"licensed", "license", "reserved"} & set(tokenize_words(text))
    }
    result = rows(queries.document_licenses(spark, sample_dir), "doc_id", "license")
    assert (
        len(result) == len(docs)
        and expected
        and {doc_id for doc_id, name in result if name} == expected
    )
