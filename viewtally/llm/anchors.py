"""Find candidate duplicate spans in a corpus and assign partition keys that co-locate identical byte windows.

A window's anchor is its minimiser: the minimum hash of its shorter substrings. Identical windows have the same
anchor, and adjacent windows usually share one. Each block of text reports its distinct anchors. An anchor that
occurs only once in the corpus rules out its windows. For other anchors, the partition key (`home`) is the first
corpus page containing them, so a duplicated passage keeps one key across anchors and is shuffled as one span.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sliding_uint64_view,
    flatten_strings,
    mix64,
    ragged_indices,
    run_start_mask,
)
from viewtally.llm.tasks import prepare_session, slices_by_bytes
from viewtally.session import Scratch, get_parallelism

# Sentinel `home` for spans whose anchors are hot keys, with too many occurrences to process in one task.
HOT_ANCHOR = -1

_UNIQUE_ANCHOR = -2
_ANCHORS_PER_PAGE = 128
_HASH_BATCH_SIZE = 1 << 15
# An anchor id is its bucket plus 32 more hash bits. The bucket count scales with the corpus, so collisions stay
# rare, and they only produce false-positive candidate spans.
_REPORT_DTYPE = np.dtype([("check", "<u4"), ("page", "<u2"), ("count", "u1")])
_REPLY_DTYPE = np.dtype([("check", "<u4"), ("home", "<i8")])
_BLOCKS_SCHEMA = "block bigint, size bigint, pieces binary"
_MESSAGES_SCHEMA = "block bigint, bucket bigint, records binary"
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, home bigint, content binary"
)


@dataclass(frozen=True)
class AnchorConfig:
    """Window and anchor sizes in bytes, anchors per block, and the count (`crowd`) above which an anchor is hot."""

    window: int
    anchor: int
    block_anchors: int
    crowd: int | None

    def __post_init__(self):
        if not 8 <= self.anchor <= self.window:
            raise ValueError("windows and anchors need at least 8 bytes")
        if (
            not _ANCHORS_PER_PAGE <= self.block_anchors <= _ANCHORS_PER_PAGE << 15
            or not 0 < (self.crowd or 1) < 255
        ):
            raise ValueError(
                f"a block holds {_ANCHORS_PER_PAGE} to {_ANCHORS_PER_PAGE << 15} anchors, and a crowd under 255"
            )

    @property
    def choices(self) -> int:
        return self.window - self.anchor + 1

    @property
    def spacing(self) -> int:
        """The expected distance in bytes between consecutive anchors."""
        return (self.choices + 1) // 2

    @property
    def page_bytes(self) -> int:
        return _ANCHORS_PER_PAGE * self.spacing

    @property
    def block_bytes(self) -> int:
        return self.block_anchors * self.spacing


def find_shared_spans(
    texts: DataFrame, config: AnchorConfig, scratch: Scratch
) -> DataFrame:
    """Return candidate duplicate spans with their `start` offset and `home` key, materialised in `scratch`.

    `texts` must have `doc_id`, `text_hash` and `content` columns. Each occurrence of a repeated window
    falls in exactly one span, and identical windows fall in spans with the same `home`.
    """
    spark = texts.sparkSession
    prepare_session(spark)
    with Scratch(spark, "blocks") as block_scratch:
        chunks = _split_with_overlap(texts, config)
        serialised = chunks.mapInArrow(
            lambda batches: _serialise_blocks(batches, config), _BLOCKS_SCHEMA
        )
        # Both passes must see the same blocks, even if an executor is lost between them.
        blocks = block_scratch.store(serialised)
        total_bytes = blocks.select(F.sum("size")).first()[0] or 0
        num_buckets = max(
            get_parallelism(spark), math.ceil(total_bytes / config.block_bytes / 2)
        )

        def report_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, content in zip(
                    batch["block"].to_pylist(), batch["pieces"], strict=True
                ):
                    yield _Block(content, config, num_buckets).report(block)

        def resolve_anchors(reports: pa.Table) -> pa.Table:
            return _resolve_repeated_anchors(reports, config.crowd)

        def extract_spans(block: pa.Table, replies: pa.Table) -> pa.Table:
            return _Block(block["pieces"][0], config, num_buckets).spans(replies)

        replies = (
            blocks.mapInArrow(report_anchors, _MESSAGES_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(resolve_anchors, _MESSAGES_SCHEMA)
        )
        return scratch.store(
            blocks.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(extract_spans, _SPANS_SCHEMA)
        )


def _split_with_overlap(texts: DataFrame, config: AnchorConfig) -> DataFrame:
    """Split long texts into overlapping chunks that fit in a block, with each window in exactly one chunk."""
    stride = config.block_bytes // 4
    last_start = F.octet_length("content") - config.window
    exploded = texts.filter(last_start >= 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    chunk = F.substring("content", F.col("start") + 1, stride + config.window - 1)
    return exploded.select(
        "doc_id", "text_hash", F.col("start").cast("bigint"), chunk.alias("content")
    )


def _serialise_blocks(
    batches: Iterator[pa.RecordBatch], config: AnchorConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its chunks serialised as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block, chunks in enumerate(
        _iter_blocks(batches, config.block_bytes), TaskContext.get().partitionId() << 20
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunks.schema, options=options) as stream:
            stream.write(chunks)
        size = chunks["content"].total_values_length
        yield pa.record_batch(
            {"block": [block], "size": [size], "pieces": [sink.getvalue().to_pybytes()]}
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slices_by_bytes(chunks["content"], block_bytes)
        yield from (chunks[block_slice] for block_slice in full_slices)
        pending = [chunks[last_slice]]
    yield from pending


class _Block:
    """A block's runs of windows that share an anchor, with offsets in `firsts` and `ends` and anchor ids in `names`."""

    def __init__(
        self, serialised: pa.BinaryScalar, config: AnchorConfig, num_buckets: int
    ):
        self._anchoring = config
        options = pa.ipc.IpcReadOptions(use_threads=False)
        self._pieces = pa.ipc.open_stream(
            serialised.as_buffer(), options=options
        ).read_next_batch()
        self._data, self._bounds = flatten_strings(self._pieces["content"])

        window_ends = self._bounds[1:] - config.window + 1
        num_windows = int(window_ends[-1])
        is_run_start = np.zeros(num_windows + 1, bool)
        anchors = []
        is_run_start[self._bounds[:-1]] = is_run_start[window_ends] = True
        for start in range(0, num_windows, _HASH_BATCH_SIZE):
            overlap = min(start, 1)
            end = min(start + _HASH_BATCH_SIZE, num_windows)
            batch_anchors = window_anchors(
                self._data[start - overlap : end + config.window - 1], config
            )
            is_run_start[start:end] |= run_start_mask(batch_anchors)[overlap:]
            anchors.append(batch_anchors[overlap:].compress(is_run_start[start:end]))
        run_offsets = np.flatnonzero(is_run_start)

        start_runs = np.searchsorted(run_offsets, self._bounds[:-1])
        end_runs = np.searchsorted(run_offsets, window_ends)
        chunk_idx, run_in_chunk = ragged_indices(end_runs - start_runs)
        valid_runs = start_runs[chunk_idx] + run_in_chunk
        self.firsts = run_offsets[valid_runs]
        self.ends = run_offsets[valid_runs + 1]
        hashes = mix64(np.concatenate(anchors)[valid_runs])
        self.names = (hashes >> 32) * np.uint64(
            num_buckets
        ) >> 32 << 32 | hashes & 0xFFFFFFFF

    def report(self, block: int) -> pa.RecordBatch:
        """Return each distinct anchor with its first page and occurrence count, packed into one message per bucket."""
        order = np.argsort(self.names)
        anchor_ids = self.names[order]
        group_starts = np.flatnonzero(run_start_mask(anchor_ids))
        # In periodic text, a single run covers many occurrences of its anchor.
        occurrences = -((self.firsts - self.ends) // self._anchoring.choices)
        records = np.empty(len(group_starts), _REPORT_DTYPE)
        records["check"] = anchor_ids[group_starts] & 0xFFFFFFFF
        records["page"] = (
            np.minimum.reduceat(self.firsts[order], group_starts)
            // self._anchoring.page_bytes
        )
        records["count"] = np.minimum(
            np.add.reduceat(occurrences[order], group_starts), 255
        )
        buckets, messages = _pack_messages(
            records, (anchor_ids[group_starts] >> 32).view(np.int64)
        )
        return pa.record_batch(
            {
                "block": np.full(len(buckets), block),
                "bucket": buckets,
                "records": messages,
            }
        )

    def spans(self, replies: pa.Table) -> pa.Table:
        """Merge adjacent runs with the same `home` key into spans of at most one page of windows."""
        home_keys = self._homes(replies)
        page_bytes = self._anchoring.page_bytes
        is_start = run_start_mask(home_keys)
        is_start[1:] |= self.firsts[1:] != self.ends[:-1]
        is_shared = home_keys != _UNIQUE_ANCHOR
        is_end = np.append(is_start[1:], True)
        starts, ends, home_keys = (
            self.firsts[is_start & is_shared],
            self.ends[is_end & is_shared],
            home_keys[is_start & is_shared],
        )

        span_idx, page_idx = ragged_indices(-((starts - ends) // page_bytes))
        starts = starts[span_idx] + page_idx * page_bytes
        stops = (
            np.minimum(starts + page_bytes, ends[span_idx]) + self._anchoring.window - 1
        )
        chunk_idx = np.searchsorted(self._bounds, starts, side="right") - 1
        data = self._data.tobytes()
        contents = [
            data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]
        return pa.table(
            {
                "doc_id": self._pieces["doc_id"].take(chunk_idx),
                "text_hash": self._pieces["text_hash"].take(chunk_idx),
                "start": self._pieces["start"].to_numpy()[chunk_idx]
                + starts
                - self._bounds[chunk_idx],
                "home": home_keys[span_idx],
                "content": pa.array(contents, pa.binary()),
            }
        )

    def _homes(self, replies: pa.Table) -> np.ndarray:
        if not len(replies):
            return np.full(len(self.names), _UNIQUE_ANCHOR)
        records, buckets = _unpack_messages(
            replies.sort_by("bucket"), _REPLY_DTYPE, "bucket"
        )
        anchor_ids = buckets.astype(np.uint64) << 32 | records["check"]
        match_idx = np.minimum(
            np.searchsorted(anchor_ids, self.names), len(anchor_ids) - 1
        )
        return np.where(
            anchor_ids[match_idx] == self.names,
            records["home"][match_idx],
            _UNIQUE_ANCHOR,
        )


def window_anchors(data: np.ndarray, config: AnchorConfig) -> np.ndarray:
    """Return the anchor of every window of `data`. Hashes and sliding minima both double their width at each step."""
    hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    width = 8
    while width < config.anchor:
        step = min(width, config.anchor - width)
        prefix = hashes[:-step]
        hashes = (
            (prefix ^ (prefix >> 29)) + hashes[step:] * GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64
        width = width + step
    width = 1
    while width < config.choices:
        step = min(width, config.choices - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _resolve_repeated_anchors(reports: pa.Table, hot_threshold: int | None) -> pa.Table:
    """Assign a `home` key to each repeated anchor in a bucket, and return the keys to the blocks that reported it."""
    records, blocks = _unpack_messages(reports, _REPORT_DTYPE, "block")
    fingerprints = np.ascontiguousarray(records["check"])
    order = np.argsort(fingerprints)
    is_group_start = run_start_mask(fingerprints[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    counts = np.add.reduceat(records["count"][order], group_starts, dtype=np.int64)
    home_keys = np.minimum.reduceat(
        (blocks << 16 | records["page"])[order], group_starts
    )
    if hot_threshold:
        home_keys[counts > hot_threshold] = HOT_ANCHOR

    shared_idx = np.flatnonzero((counts > 1)[group_ids])
    replies = np.empty(len(shared_idx), _REPLY_DTYPE)
    replies["check"], replies["home"] = (
        fingerprints[shared_idx],
        home_keys[group_ids[shared_idx]],
    )
    blocks, messages = _pack_messages(replies, blocks[shared_idx])
    return pa.table(
        {
            "block": blocks,
            "bucket": pa.repeat(reports["bucket"][0], len(blocks)),
            "records": messages,
        }
    )


def _pack_messages(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive records with the same destination key into one binary value, so Spark shuffles fewer rows."""
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(starts, len(records)) * records.itemsize
    return keys[starts], binary_array(records.view(np.uint8), offsets).cast(pa.binary())


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype, source_column: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(messages["records"].combine_chunks())
    return data.view(dtype), np.repeat(
        messages[source_column].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
