import random
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows, same
from viewtally.llm import queries
from viewtally.llm.sharding import assign_shards, write_shards


def shard_sizes(result, num_shards):
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    sizes = [0] * num_shards
    next_slots = [0] * num_shards
    for shard, slot, size in sorted(rows(result, "shard", "slot", "size")):
        assert shard >= 0 and slot == next_slots[shard]
        next_slots[shard] += 1
        sizes[shard] += size
    return sizes


def test_splits_skewed_group_and_keeps_small_groups_together(spark):
    rng = random.Random(1)
    texts = [f"{i} " + "x" * rng.randrange(200) for i in range(10_000)]
    docs_df = table(
        spark, list(enumerate(texts + texts[:3_000] * 2 + ["hot " * 25] * 8_000))
    ).repartition(3)
    result = assign_shards(docs_df, 7, ranges_per_shard=8)
    sizes = shard_sizes(result, 7)
    assert max(sizes) - min(sizes) < 0.005 * max(sizes)

    shards_by_text = defaultdict(set)
    for text, shard in rows(result, "text", "shard"):
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 25
    ]
    assert rows(assign_shards(docs_df.repartition(5), 7, ranges_per_shard=8)) == rows(
        result
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-(2**63), "no id"),
        *[(50, "the same row")] * 500,
    ]
    for extra_docs in ([], [(51, "long " * 400_000)]):
        result = assign_shards(
            with_conflicting_columns(table(spark, docs + extra_docs), "shard", "Size"),
            4,
        )
        assert_conflicting_columns_preserved(result)
        expected_sizes = [
            (doc_id, len((text or "").encode()) + 1)
            for doc_id, text in docs + extra_docs
        ]
        assert same(rows(result, "doc_id", "size"), expected_sizes)
        assert sum(shard_sizes(result, 4)) == sum(size for _, size in expected_sizes)
        assert len(set(rows(result.where("doc_id = 50"), "shard"))) == 1


def test_empty_input(spark):
    assert rows(assign_shards(table(spark, []), 4)) == []


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, [(n, f"{n:04}") for n in range(900)]), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(300))


def test_document_shards_report_is_complete_and_balanced_without_python_udfs(
    spark, sample_dir
):
    result = queries.document_shards(spark, sample_dir)
    encoded_docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in encoded_docs
    ]
    assert same(
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    sizes = shard_sizes(result, 16)
    max_doc_size = max(row[1] for row in expected)
    assert all(abs(size - sum(sizes) / 16) <= max_doc_size for size in sizes)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
