import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow, rows, same
from viewtally.llm import queries
from viewtally.session import Scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(input_dir, docs=(), labels=(), items=()):
    rows_by_table = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
            for doc_id, text in docs
        ],
        "labels": [
            {"doc_id": doc_id, "quality": quality} for doc_id, quality in labels
        ],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in enumerate(items)
        ],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow(rows_by_table[name], schema), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def test_removes_low_quality_duplicate_and_contaminated_text(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(1)
    clean = dict(enumerate(random_text(rng, 200) for _ in range(60)))
    # Deliberately corrupt the text so that the quality classifier rejects it.
    low_quality = {
        doc_id: random_text(rng, 200).replace(" ", "### ") for doc_id in range(100, 150)
    }
    item = random_text(rng, 30)
    unique_text = random_text(rng, 140)
    injected = {
        200: clean[0],
        201: apply_random_edits(rng, clean[1], 1),
        202: f"{unique_text}\n{clean[2][:400]}",
        203: f"{random_text(rng, 85)} {apply_random_edits(rng, item, 2)} {random_text(rng, 85)}",
    }
    labels = [
        *((doc_id, 1) for doc_id in range(50)),
        *((doc_id, 0) for doc_id in range(100, 140)),
    ]
    result = corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, (clean | low_quality | injected).items(), labels, [item]
        ),
    )

    expected = clean | {202: f"{unique_text}\n"}
    ids = reference_token_ids(
        f"{tokenizer_dir}/word_bpe_49k.json", list(expected.values()), 0
    )
    assert same(rows(result, "doc_id", "ids"), zip(expected, ids, strict=True))


@pytest.mark.usefixtures("tokenizer_dir")
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    line = "a line that is made up for this test and has over fifty bytes"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, line),
        (20, line),
        (21, f"{line}é one two three four five"),
    ]
    input_dir = write_input_tables(tmp_path, docs)
    df = source_df = with_conflicting_columns(
        queries.table(spark, input_dir, "documents"), "score", "kept", "spans"
    )
    with Scratch(spark, "test") as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            df = scratch.store(stage(spark, df, input_dir))
            assert df.dtypes == source_df.dtypes
        assert same(
            rows(df, "doc_id", "text"), [*docs[:-2], (21, "é one two three four five")]
        )
        assert rows(df.filter("doc_id = 21"), "n_chars") == [(25,)]
        packed_df = corpus_pipeline.pack_sequences(spark, df, input_dir)
        assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(df, "doc_id")


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path)).count() == 0
