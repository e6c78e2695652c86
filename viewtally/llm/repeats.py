"""Exact substring deduplication: remove passages that occur in an earlier document, at byte granularity.

A suffix array of the whole corpus would not fit in one task, so `anchors` extracts candidate spans and gives
those that share a window the same partition key (`home`). Each task builds suffix arrays over the distinct spans
of a few keys at a time, and finds the repeats by interval expansion on their Burrows-Wheeler transform (`bwt`).
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.anchors import HOT_ANCHOR, AnchorConfig, find_shared_spans
from viewtally.llm.arrays import flatten_strings, ragged_indices, run_start_mask
from viewtally.llm.bwt import min_over_equal_windows
from viewtally.llm.frames import (
    document_key,
    input_column,
    text_bytes,
    unwrap_rows,
    with_working_columns,
)
from viewtally.llm.tasks import slices_by_weight, rebatch_by_key
from viewtally.operators.lookup import Lookup
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import Scratch, get_parallelism

WINDOW_BYTES = 50
BLOCK_ANCHORS = 400_000
HOT_ANCHOR_THRESHOLD = 64

SPANS = "array<struct<start: bigint, end: bigint>>"

_INDEX_BYTES = 128 * 1024
_TEXT_KEY = ["doc_id", "text_hash"]
_NO_DOCUMENT = np.iinfo(np.int64).max


def find_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    block_anchors: int = BLOCK_ANCHORS,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `spans`, the ranges of each `text` that repeat an earlier document, and `kept`, the remaining bytes.

    A byte is a repeat if it lies in a window of `window_bytes` (at least 8) UTF-8 bytes that also occurs in a text
    with a smaller `doc_id`. Matching always uses the original texts. Spans are the maximal runs of such bytes,
    in order, from `start` (inclusive) to `end` (exclusive).

    Null text is treated as empty. Rows with the same id do not match each other, so duplicate rows get the same
    result. Rows with a null id are excluded from matching. Existing columns with the output names are replaced.
    `block_anchors` controls task size, and `hot_threshold` is the number of occurrences above which an anchor
    is split as a hot key; neither affects the result.
    """
    joined = _with_repeats(docs, window_bytes, block_anchors, hot_threshold)
    return unwrap_rows(
        joined, spans=F.coalesce("spans", F.array().cast(SPANS)), kept=F.col("kept")
    )


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    block_anchors: int = BLOCK_ANCHORS,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, and drop rows whose entire text is repeated.

    A character that a span partially covers is removed too. Texts without repeats, including null
    and empty ones, are unchanged, as are all other columns.
    """
    joined = _with_repeats(
        docs, window_bytes, block_anchors, hot_threshold, whole_characters=True
    )
    no_repeats = F.col("spans").isNull()
    text = F.when(no_repeats, input_column("text")).otherwise(
        F.col("kept").cast("string")
    )
    fully_repeated = F.col("spans")[0]["end"] - F.col("spans")[0][
        "start"
    ] == F.octet_length(input_column("text"))
    return unwrap_rows(joined.filter(no_repeats | ~fully_repeated), text=text)


def _with_repeats(
    docs: DataFrame,
    window_bytes: int,
    block_anchors: int,
    hot_threshold: int,
    whole_characters: bool = False,
) -> DataFrame:
    config = AnchorConfig(
        window_bytes, max(8, window_bytes // 2 - 1), block_anchors, hot_threshold
    )
    texts = docs.select(
        document_key().alias("key"), text_bytes().alias("content")
    ).select("key.*", "content")
    texts = texts.filter(F.col("doc_id").isNotNull())
    with Scratch(docs.sparkSession, "repeats") as scratch:
        repeats = Lookup(
            _merge_ranges(_find_repeated_ranges(texts, config, scratch)), ["key"]
        )

    def strip_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                ranges and _remove_spans(content, ranges, whole_characters)
                for content, ranges in rows
            ],
            pa.binary(),
        )

    joined = repeats.join(
        with_working_columns(docs, key=document_key()), "left"
    ).withColumn("text", input_column("text"))
    deduplicated = F.arrow_udf(strip_spans, "binary")(
        F.when(F.col("spans").isNotNull(), text_bytes()), "spans"
    )
    return joined.withColumn("kept", F.coalesce(deduplicated, text_bytes()))


def _find_repeated_ranges(
    texts: DataFrame, config: AnchorConfig, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping (`start`, `end`) ranges that cover the repeats of each `doc_id` and `text_hash`."""
    spans = find_shared_spans(texts, config, scratch)
    span_hash = F.xxhash64("content")

    # Search only the first copy of each span; copies in later documents are repeats in full.
    first_copies = (
        spans.groupBy("home", "content")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("text_hash", span_hash)
    )
    partitioned = first_copies.filter(F.col("home") != HOT_ANCHOR).repartition(
        get_parallelism(texts.sparkSession), "home"
    )
    matches = partitioned.sortWithinPartitions("home").mapInArrow(
        lambda batches: _search_span_groups(batches, config.window),
        "doc_id long, text_hash long, start long, end long",
    )
    if config.crowd:
        # Reprocess hot anchors with full-window anchors, which match only exact copies and so
        # exclude the text around a common passage.
        full_window_config = replace(config, anchor=config.window, crowd=None)
        matches = matches.union(
            _find_repeated_ranges(
                first_copies.filter(F.col("home") == HOT_ANCHOR),
                full_window_config,
                scratch,
            )
        )

    join_keys = ["span_hash", "second_hash"]
    occurrences = spans.select(
        *_TEXT_KEY,
        "start",
        (F.col("start") + F.octet_length("content")).alias("end"),
        span_hash.alias("span_hash"),
        F.xxhash64("home", "content").alias("second_hash"),
    )
    id_bounds = aggregate_for_skew_join(
        occurrences, join_keys, first=F.min("doc_id"), last=F.max("doc_id")
    ).filter("first < last")
    later_copies = (
        occurrences.join(id_bounds, join_keys)
        .filter("doc_id > first")
        .select(*_TEXT_KEY, "start", "end")
    )
    span_matches = occurrences.join(
        matches.toDF("doc_id", "span_hash", "from", "to"), ["doc_id", "span_hash"]
    )
    return later_copies.union(
        span_matches.select(
            *_TEXT_KEY, F.col("start") + F.col("from"), F.col("start") + F.col("to")
        )
    )


def _search_span_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for spans in rebatch_by_key(batches, "home"):
        group_starts = np.flatnonzero(run_start_mask(spans["home"].to_numpy()))
        sizes = np.add.reduceat(
            pc.binary_length(spans["content"]).to_numpy(), group_starts
        )
        bounds = np.append(group_starts, len(spans))
        for groups in slices_by_weight(sizes, _INDEX_BYTES):
            yield _search_spans(
                spans[bounds[groups.start] : bounds[groups.stop]], window
            )


def _search_spans(spans: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of `spans` covered by windows that also occur in a span with a smaller `doc_id`."""
    data, bounds = flatten_strings(spans["content"])
    lengths = np.diff(bounds)
    span_indices, offsets = ragged_indices(lengths)
    is_window = offsets + window <= lengths[span_indices]
    doc_ids = np.where(
        is_window, spans["doc_id"].to_numpy()[span_indices], _NO_DOCUMENT
    )
    is_repeat = is_window & (min_over_equal_windows(data, doc_ids, window) < doc_ids)
    edges = np.flatnonzero(np.diff(is_repeat, prepend=False))
    run_starts, run_ends = edges[::2], edges[1::2] - 1
    key_columns = {
        name: spans[name].take(span_indices[run_starts]) for name in _TEXT_KEY
    }
    return pa.record_batch(
        {**key_columns, "start": offsets[run_starts], "end": offsets[run_ends] + window}
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges within each text. Their number is bounded by the text's length."""
    window_spec = Window.partitionBy(_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("opens", F.col("start") > prev_max_end)
    run_id = F.count_if("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = flagged.withColumn("run", run_id).groupBy(*_TEXT_KEY, "run")
    spans = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    spans_by_text = spans.groupBy(_TEXT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return spans_by_text.select(F.struct(*_TEXT_KEY).alias("key"), "spans")


def _remove_spans(content: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(content)]
    parts = [content[start:stop] for start, stop in zip(starts, stops, strict=True)]
    return b"".join(
        part.decode(errors="ignore").encode() if whole_characters else part
        for part in parts
    )
