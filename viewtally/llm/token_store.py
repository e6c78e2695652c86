"""Compressed binary storage for token ids, with random access by document.

Short documents compress poorly on their own, so all documents share one zstandard dictionary trained on
serialised id arrays. A store is a folder containing:

    shards/*.bin     `MAGIC`, the dictionary's SHA-256, then one zstandard frame per document
    index/           Parquet: doc_id, start, n_tokens, file, byte_offset, byte_length
    dictionary.bin   the dictionary; empty if there was too little training data
    manifest.json    dictionary and vocabulary hashes, the id dtype, and totals; written last

Shards sorted by file name hold the documents in ascending `doc_id` order. Each task attempt writes to a
unique file name, and only files listed in the index are read, so a lost executor leaves at most an orphan
file. Paths are resolved as in Spark: a path without a scheme refers to the cluster's default file system.
PyArrow must also be able to open that file system.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import binary_array, lengths_to_offsets
from viewtally.llm.frames import doc_id, valid_text
from viewtally.llm.tasks import prepare_session, slices_by_bytes, slices_by_weight
from viewtally.llm.tokens import ID_TYPE, Encoder, broadcast_vocabulary, get_encoder
from viewtally.session import Scratch
from viewtally.sources.files import Folder

MAGIC = b"TOKZSTD1"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCUMENTS = 2_000
LEVEL = 3

# Longer documents compress well without a dictionary and are excluded from training.
_SHORT_DOCUMENT_BYTES = 8 * 1024
_TRAINING_SEGMENT_BYTES = 256
_DECODE_TOKENS = 1 << 20
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, byte_offset bigint, byte_length bigint"


@dataclass(frozen=True)
class Manifest:
    dictionary_sha256: str
    vocabulary_sha256: str
    id_type: str
    end_id: int
    documents: int
    tokens: int


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    level: int = LEVEL,
) -> Manifest:
    """Tokenize each `text` in full, append `end_id`, and write a store to `folder`, which must not exist.

    A null or empty text is stored as just the end id. Null document ids sort first, rows with the same id
    are ordered by text hash, and duplicate rows are preserved. Empty input produces a store with no
    shards. Other columns are ignored. The dictionary is trained on at most `sample_documents` documents
    and affects only file size.
    """
    spark = docs.sparkSession
    store = Folder(spark, folder)
    if store.exists():
        raise FileExistsError(f"{folder} already exists")
    prepare_session(spark)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    encoder = Encoder(vocabulary.value)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"

    texts = docs.select(doc_id(), valid_text().alias("text"))
    samples = _serialise_ids(
        *encoder.encode(_sample_texts(texts, sample_documents), end_id), id_type
    )
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    store.child("shards").create()
    folder = store.resolved()
    _write_file(folder, "dictionary.bin", dictionary)

    sort_keys = ["doc_id", "text_hash"]
    sorted_texts = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard,
        _StoreFormat(folder, dictionary, id_type),
        vocabulary,
        end_id,
        level,
    )
    with Scratch(spark, "token-index") as scratch:
        entries = scratch.store(sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA))
        # There is only one row per shard, so an unpartitioned window is cheap.
        shards = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        shard_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
        index = entries.join(
            shards.select("file", shard_offset.alias("before")), "file"
        )
        index = index.withColumn("start", F.col("start") + F.col("before")).select(
            entries.columns
        )
        index.sortWithinPartitions("start").write.parquet(f"{folder}/index")
        n_documents, n_tokens = entries.select(
            F.count("*"), F.zeroifnull(F.sum("n_tokens"))
        ).first()

    hashes = (
        hashlib.sha256(content).hexdigest()
        for content in (dictionary, vocabulary.value.encode())
    )
    manifest = Manifest(*hashes, id_type, end_id, n_documents, n_tokens)
    _write_file(
        folder, "manifest.json", json.dumps(asdict(manifest), indent=2).encode()
    )
    return manifest


def read_tokens(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read one row per document, with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers. `where` filters the index, so only the frames of
    matching documents are read. A mismatched dictionary or a corrupt frame raises an error.
    """
    prepare_session(spark)
    folder = Folder(spark, folder).resolved()
    manifest = Manifest(**json.loads(_read_file(folder, "manifest.json")))
    dictionary = _read_file(folder, "dictionary.bin")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was written with"
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    filtered_index = index if where is None else index.filter(where)
    read_partition = partial(
        _read_frames, _StoreFormat(folder, dictionary, manifest.id_type)
    )
    return filtered_index.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@dataclass(frozen=True)
class _StoreFormat:
    folder: str
    dictionary: bytes
    id_type: str

    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _sample_texts(texts: DataFrame, max_samples: int) -> pa.Array:
    sample_interval = max(1, texts.count() // max_samples)
    sampled = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_interval)) == 0)
    short_texts = sampled.filter(F.octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    return (
        short_texts.orderBy(F.xxhash64("text", "doc_id"))
        .limit(max_samples)
        .toArrow()["text"]
        .combine_chunks()
    )


def _train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    size = min(max_bytes, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=_TRAINING_SEGMENT_BYTES, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to no dictionary, which only increases file size.
        return b""


def _serialise_ids(ids: np.ndarray, bounds: np.ndarray, id_type: str) -> list[bytes]:
    cast_ids = ids.astype(id_type)
    return [cast_ids[start:stop].tobytes() for start, stop in pairwise(bounds.tolist())]


def _write_shard(
    form: _StoreFormat,
    vocabulary: Broadcast,
    end_id: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = get_encoder(vocabulary)
    compressor = zstandard.ZstdCompressor(
        level, form.shared(), write_checksum=True, write_dict_id=False
    )
    shard_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.bin"
    fs, root = _resolve_filesystem(form.folder)
    with fs.open_output_stream(f"{root}/shards/{shard_name}") as file:
        token_offset, byte_offset = 0, file.write(form.header())
        for chunk in chain([first_chunk], chunks):
            ids, bounds = encoder.encode(chunk["text"], end_id)
            frames = [
                compressor.compress(document)
                for document in _serialise_ids(ids, bounds, form.id_type)
            ]
            lengths = np.array([len(frame) for frame in frames])
            entries = {
                "doc_id": chunk["doc_id"],
                "start": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "file": pa.repeat(shard_name, len(frames)),
                "byte_offset": byte_offset + lengths_to_offsets(lengths)[:-1],
                "byte_length": lengths,
            }
            token_offset, byte_offset = token_offset + len(
                ids
            ), byte_offset + file.write(b"".join(frames))
            yield pa.record_batch(entries)


def _read_frames(
    form: _StoreFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(form.shared())
    fs, root = _resolve_filesystem(form.folder)
    for batch in batches:
        for row_slice in slices_by_weight(batch["n_tokens"].to_numpy(), _DECODE_TOKENS):
            entries, documents = batch[row_slice], []
            for shard_name, shard_entries in groupby(
                entries.to_pylist(), itemgetter("file")
            ):
                with fs.open_input_file(f"{root}/shards/{shard_name}") as file:
                    if file.read(len(form.header())) != form.header():
                        raise ValueError(
                            f"{shard_name} was not written with the dictionary of {form.folder}"
                        )
                    documents += map(
                        decompressor.decompress,
                        _fetch_frames(file, list(shard_entries)),
                    )
            counts = (
                np.array([len(document) for document in documents])
                // np.dtype(form.id_type).itemsize
            )
            ids = binary_array(
                np.frombuffer(b"".join(documents), form.id_type).astype(ID_TYPE),
                lengths_to_offsets(counts),
            )
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "n_tokens": counts,
                    "ids": ids.cast("binary"),
                }
            )


def _fetch_frames(file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing adjacent frames into a single read."""
    offsets, lengths = (
        np.array([entry[key] for entry in entries])
        for key in ("byte_offset", "byte_length")
    )
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    for run_start, run_stop in pairwise([0, *gaps, len(entries)]):
        bounds = lengths_to_offsets(lengths[run_start:run_stop]).tolist()
        content = file.read_at(bounds[-1], offsets[run_start])
        yield from (content[start:end] for start, end in pairwise(bounds))


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(folder: str, name: str, content: bytes) -> None:
    fs, root = _resolve_filesystem(folder)
    with fs.open_output_stream(f"{root}/{name}") as file:
        file.write(content)


def _read_file(folder: str, name: str) -> bytes:
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{name}") as file:
        return file.read()
