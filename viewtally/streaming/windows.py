"""Event-time windows over the live event stream. Watermarks finalize windows and evict their state.

Deduplication uses aggregation rather than `dropDuplicates`: partial aggregation combines rows
before the shuffle, so a burst from one MAC address does not overload a single task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally import schemas
from viewtally.audience.counts import MINUTE_WINDOWING, format_for_output
from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import MINUTE_MS, shift_time
from viewtally.operators.dedup import ARRIVAL_ORDER
from viewtally.operators.lateness import Windowing
from viewtally.operators.viewing import channel_events, viewing_events
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset, create_output_dataset
from viewtally.streaming.replay import replay
from viewtally.streaming.runner import RunConfig

CLOCK_TOLERANCE_MS = 5 * MINUTE_MS
SLIDING_WINDOW_MS = 5 * MINUTE_MS
VISIT_GAP_MS = 10 * MINUTE_MS
VISIT_FINAL_AFTER_MS = 30 * MINUTE_MS


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def filter_on_time_events(
    events: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Keep events whose event time is within `tolerance_ms` of their arrival time, in either direction.

    When read in arrival order, these events are out of order by at most twice the tolerance, so a
    watermark with that delay drops none of them.
    """
    return events.filter(_is_on_time(tolerance_ms))


def _is_on_time(tolerance_ms: int = CLOCK_TOLERANCE_MS) -> Column:
    return F.col("event_ts").between(
        shift_time("arrived_at", -tolerance_ms), shift_time("arrived_at", tolerance_ms)
    )


def _start_windowed_count(
    df: DataFrame, output: Dataset, run: RunConfig, windowing: Windowing, slide_ms: int
) -> StreamingQuery:
    """Start a distinct device count that keeps one small state row per open window, channel and device.

    All rows for a window are emitted in the batch that closes it, so the final count is stateless.
    """
    window = F.window("event_ts", _interval(windowing.size_ms), _interval(slide_ms))
    viewers = (
        df.withWatermark("event_ts", _interval(windowing.grace_ms))
        .groupBy(window, "channel", "mac")
        .count()
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]

    def count_viewers(batch: DataFrame) -> DataFrame:
        return format_for_output(
            batch.groupBy("channel", *bounds).agg(F.count("*").alias("audience")),
            output,
        )

    return run.append(viewers, output, count_viewers)


def start_final_audience(
    events: DataFrame,
    output: Dataset,
    run: RunConfig,
    windowing: Windowing = MINUTE_WINDOWING,
) -> StreamingQuery:
    """Emit one count per channel and window once event time passes the window end plus the grace period.

    Events within the grace period of the maximum event time so far are always counted. The watermark
    only advances between batches, so events delayed further may also be counted.
    """
    return _start_windowed_count(
        channel_events(events), output, run, windowing, windowing.size_ms
    )


def start_sliding_audience(
    events: DataFrame,
    output: Dataset,
    run: RunConfig,
    size_ms: int = SLIDING_WINDOW_MS,
    slide_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Emit distinct device counts per channel over windows of `size_ms` that slide every `slide_ms`."""
    return _start_windowed_count(
        viewing_events(filter_on_time_events(events)),
        output,
        run,
        Windowing(size_ms, 2 * CLOCK_TOLERANCE_MS),
        slide_ms,
    )


def start_visits(
    events: DataFrame,
    output: Dataset,
    run: RunConfig,
    gap_ms: int = VISIT_GAP_MS,
    final_after_ms: int = VISIT_FINAL_AFTER_MS,
) -> StreamingQuery:
    """Sessionize events by device and channel on `gap_ms`, emitting each visit `final_after_ms` after its last event."""
    if final_after_ms <= gap_ms + 2 * CLOCK_TOLERANCE_MS:
        raise ValueError(
            "a visit cannot be final while a punctual event could still extend it"
        )
    # Watermarks have millisecond precision. Scale event time by 1000 to get microsecond precision.
    visits = (
        viewing_events(filter_on_time_events(events))
        .withColumn("fast_clock", F.timestamp_millis(F.unix_micros("event_ts")))
        .withWatermark("fast_clock", _interval(1000 * (final_after_ms - gap_ms)))
        .groupBy(
            F.session_window("fast_clock", _interval(1000 * gap_ms)),
            *hash_prefixed_keys("mac", "channel"),
        )
        .agg(
            F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end")
        )
    )
    return run.append(visits, output)


def _deduplicate_per_window(
    df: DataFrame, key_cols: Sequence[str], window_ms: int
) -> DataFrame:
    """Keep the first row to arrive per key and `window`. Requires on-time rows and update output mode.

    In update mode, each batch emits the groups it updated. A group is new if no other batch has updated
    it. `current_timestamp` is constant within a micro-batch, so it serves as a batch identifier.
    """
    window = F.window("event_ts", _interval(Windowing(window_ms).size_ms))
    value_cols = [
        name
        for name in dict.fromkeys([*ARRIVAL_ORDER, *df.columns])
        if name not in key_cols
    ]
    groups = (
        df.withColumns({"_batch": F.current_timestamp(), "_row": F.struct(*value_cols)})
        .withWatermark("event_ts", _interval(2 * CLOCK_TOLERANCE_MS))
        .groupBy(*hash_prefixed_keys(*key_cols), window)
        .agg(
            F.min("_row").alias("_row"),
            (F.min("_batch") == F.max("_batch")).alias("is_new"),
        )
    )
    return groups.filter("is_new").select(*key_cols, "window", "_row.*")


def start_first_events(
    events: DataFrame, output: Dataset, run: RunConfig, window_ms: int = MINUTE_MS
) -> StreamingQuery:
    """Emit the first on-time event per device, channel and window without waiting for the window to close."""
    deduplicated = _deduplicate_per_window(
        filter_on_time_events(events).drop("record_key"), ["group_id", "mac"], window_ms
    )
    return run.append(
        deduplicated.withColumn("window_start", F.col("window.start")),
        output,
        mode="update",
    )


def start_dedup(
    log: DataFrame,
    output: Dataset,
    run: RunConfig,
    event_id: Column | str,
    window_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Deduplicate any log by `event_id` and window, emitting the first row immediately and unchanged.

    Rows with a null ID, and rows outside the clock tolerance (whose state may already be evicted),
    always pass through without creating state.
    """
    keyed_log = log.withColumn(
        "_id", F.col(event_id) if isinstance(event_id, str) else event_id
    )
    can_deduplicate = F.isnotnull("_id") & _is_on_time()
    deduplicated = _deduplicate_per_window(
        keyed_log.filter(can_deduplicate), ["_id"], window_ms
    ).select(log.columns)
    return run.append(
        deduplicated.union(keyed_log.filter(~can_deduplicate).select(log.columns)),
        output,
        mode="update",
    )


def _replay_and_read_output(
    log: DataFrame,
    start_job: Callable[[DataFrame, Dataset, RunConfig], StreamingQuery],
    schema: str,
) -> DataFrame:
    output = create_output_dataset(log.sparkSession, "replayed", schema)
    replay(log, lambda stream, run: start_job(stream, output, run))
    return output.read(log.sparkSession)


def _read_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.events(spark, data_dir).select(
        "event_ts", "arrived_at", "group_id", "mac"
    )


def run_audience_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log through the streaming audience count."""
    return _replay_and_read_output(
        _read_view_events(spark, data_dir),
        start_final_audience,
        schemas.AUDIENCE_WINDOWS,
    )


def run_sliding_audience_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and return audience counts over five-minute windows that slide every minute."""
    return _replay_and_read_output(
        _read_view_events(spark, data_dir),
        start_sliding_audience,
        schemas.AUDIENCE_WINDOWS,
    )


def run_channel_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and return completed channel visits."""
    return _replay_and_read_output(
        _read_view_events(spark, data_dir), start_visits, schemas.VISITS
    )


def run_dedup_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log, deduplicating to one event per device, channel and minute."""
    return _replay_and_read_output(
        logs.events(spark, data_dir).drop("record_key"),
        start_first_events,
        schemas.FIRST_EVENTS,
    )


def run_dedup_id_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw event log, deduplicating by payload within each one-minute window."""
    raw_events = logs.read(spark, data_dir, logs.RAW_EVENTS)
    return _replay_and_read_output(
        raw_events, partial(start_dedup, event_id="payload"), schemas.JSON_LOG
    )
