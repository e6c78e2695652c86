import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows, same
from viewtally.llm import queries
from viewtally.llm.token_store import MAGIC, read_tokens, write_tokens


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def short_documents():
    rng = random.Random(1)
    phrases = [random_text(rng, 4) for _ in range(40)]
    return [(doc_id, " ".join(rng.sample(phrases, 5))) for doc_id in range(600)]


@pytest.fixture
def store(spark, configure, tmp_path, vocabulary, short_documents) -> Path:
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_tokens(
        table(spark, short_documents[::-1]), str(tmp_path / "store"), vocabulary, 2
    )
    return tmp_path / "store"


def expected_rows(docs, vocabulary, end_id=2):
    docs, token_offset = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0])), 0
    for (doc_id, _), token_bytes in zip(
        docs,
        reference_token_ids(vocabulary, [text for _, text in docs], end_id),
        strict=True,
    ):
        yield doc_id, token_offset, len(token_bytes) // 4, token_bytes
        token_offset += len(token_bytes) // 4


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, vocabulary, end_id, id_type
):
    docs = [
        (-5, "first"),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
        (2**62, random_text(random.Random(2), 60_000)),
    ]
    docs += enumerate(EDGE_CASE_TEXTS)
    store_path = f"file:{tmp_path}/store"
    manifest = write_tokens(
        with_conflicting_columns(table(spark, docs), "text_hash"),
        store_path,
        vocabulary,
        end_id,
    )
    expected = list(expected_rows(docs, vocabulary, end_id))
    assert same(rows(read_tokens(spark, store_path)), expected)
    assert (manifest.id_type, manifest.documents, manifest.tokens) == (
        id_type,
        len(docs),
        sum(expected[-1][1:3]),
    )


def test_document_is_a_compact_frame_decodable_with_only_the_dictionary(
    spark, store, vocabulary, short_documents
):
    expected = list(expected_rows(short_documents, vocabulary))
    doc_ids = [310, 311, 317]
    assert rows(read_tokens(spark, str(store), F.col("doc_id").isin(doc_ids))) == [
        expected[n] for n in doc_ids
    ]

    index = pq.read_table(store / "index").sort_by(
        [("file", "ascending"), ("byte_offset", "ascending")]
    )
    assert (
        index["doc_id"].to_pylist() == list(range(600))
        and len(set(index["file"].to_pylist())) > 1
    )
    entry = index.to_pylist()[317]
    shard = (store / "shards" / entry["file"]).read_bytes()
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.bin").read_bytes())
    content = zstandard.ZstdDecompressor(dictionary).decompress(
        shard[entry["byte_offset"] :][: entry["byte_length"]]
    )
    assert (
        shard.startswith(MAGIC)
        and np.frombuffer(content, "<u2").astype("<u4").tobytes() == expected[317][3]
    )
    assert entry["byte_length"] < len(zstandard.compress(content)) / 2


def test_read_ignores_orphan_files_and_detects_corruption(spark, store):
    shards = sorted((store / "shards").iterdir())
    (store / "shards" / "00000000-lost.bin").write_bytes(MAGIC)
    assert len(rows(read_tokens(spark, str(store)))) == 600
    content = shards[0].read_bytes()
    shards[0].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(store)).collect()
    (store / "dictionary.bin").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one"):
        read_tokens(spark, str(store))


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, vocabulary):
    store_path = str(tmp_path / "store")
    assert write_tokens(table(spark, []), store_path, vocabulary, 2).tokens == 0
    assert read_tokens(spark, store_path).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, []), store_path, vocabulary, 2)


def test_stored_tokens_report_matches_reference_tokenizer(
    spark, sample_dir, tokenizer_dir, vocabulary
):
    expected = expected_rows(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), vocabulary
    )
    result = queries.stored_tokens(spark, sample_dir, tokenizer_dir)
    assert same(
        rows(result),
        [(*fields, zlib.crc32(token_bytes)) for *fields, token_bytes in expected],
    )


def test_path_without_scheme_resolves_to_default_filesystem(
    spark, configure, tmp_path, vocabulary
):
    # Simulate a cluster filesystem with a ViewFS mount table, so the path resolves differently than it does locally.
    mount_point = tmp_path / "mount"
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    configure(
        {
            "fs.defaultFS": "viewfs://cluster/",
            f"fs.viewfs.mounttable.cluster.link.{mount_point}": shared_dir.as_uri(),
            "fs.viewfs.mounttable.cluster.linkFallback": "file:///",
        }
    )
    docs = [(1, "one text"), (2, "and another")]
    write_tokens(table(spark, docs), f"{mount_point}/store", vocabulary, 2)
    assert not mount_point.exists() and list(shared_dir.glob("store/shards/*.bin"))
    assert same(
        rows(read_tokens(spark, f"{mount_point}/store")),
        expected_rows(docs, vocabulary),
    )
