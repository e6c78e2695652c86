"""Publish final audience counts incrementally and idempotently, without recomputing published history.

A window can only be closed by an event with a later timestamp. Windows from a given cutoff onward therefore
depend only on events from that cutoff onward, so a rerun pushes the cutoff down into its scans.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.audience.counts import (
    MINUTE_WINDOWING,
    final_audience,
    format_for_output,
)
from viewtally.operators.lateness import (
    WindowClosingOffsets,
    PartitionProgress,
    Windowing,
)
from viewtally.operators.viewing import channel_events
from viewtally.session import checkpoint
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset, create_output_dataset
from viewtally.sources.framed import AvroDataset, message_hex
from viewtally.sources.tables import KeyedTable, SnapshotTable

_POSITIONS_SCHEMA = "log_partition int, log_offset bigint, stream_time bigint"


def publish_audience(
    events: DataFrame,
    output: Dataset,
    windowing: Windowing = MINUTE_WINDOWING,
    progress: str | None = None,
    published_table: KeyedTable | None = None,
) -> None:
    """Append closed windows not yet in `output`, and upsert their counts into `published_table` if given.

    If a `progress` directory is given, each run stores the offset and stream time per partition, and the
    next run resumes from the windows that were still open or that new records can still contribute to.
    A record is new if its offset is greater than the stored offset.
    """
    spark, previous_positions, cutoff_micros = events.sparkSession, {}, None
    if progress:
        positions_table = SnapshotTable(
            spark,
            f"{progress}/{windowing.size_ms}-{windowing.grace_ms}",
            _POSITIONS_SCHEMA,
        )
        previous_positions = {
            partition: PartitionProgress(*values)
            for partition, *values in positions_table.read().collect()
        }
    if previous_positions:
        cutoff_micros = _earliest_pending_window(
            channel_events(events), previous_positions, windowing
        )
        if cutoff_micros is None:
            return
        events = events.filter(F.col("event_ts") >= _timestamp_literal(cutoff_micros))

    closing_offsets = WindowClosingOffsets(
        channel_events(events), windowing.size_ms, [windowing.grace_ms]
    )
    audience = final_audience(events, windowing, closing_offsets)
    if published_table:
        audience = checkpoint(audience)
        published_table.upsert(audience)
    output_rows = format_for_output(audience, output)
    keys = [
        "channel" if "channel" in output_rows.columns else "record_key",
        "window_start",
    ]
    output.append_new(
        output_rows,
        keys,
        (
            F.lit(True)
            if cutoff_micros is None
            else _window_start_filter(cutoff_micros, output)
        ),
    )

    if progress:
        current_positions = {
            partition: map(max, position, previous_positions.get(partition, position))
            for partition, position in closing_offsets.positions().items()
        }
        position_rows = [
            (partition, *position)
            for partition, position in (previous_positions | current_positions).items()
        ]
        if position_rows:
            arrow_table = pa.table(
                [list(column) for column in zip(*position_rows, strict=True)],
                positions_table.read().columns,
            )
            positions_table.replace(spark.createDataFrame(arrow_table).coalesce(1))


def _earliest_pending_window(
    events: DataFrame,
    previous_positions: dict[int, PartitionProgress],
    windowing: Windowing,
) -> int | None:
    """Return the start, in microseconds, of the first window a rerun may need to publish, or None if nothing is new."""
    size_micros = windowing.size_ms * 1000
    partition_col = F.col("log_partition")
    first_open_starts = {
        partition: (stream_time - windowing.grace_ms * 1000)
        // size_micros
        * size_micros
        for partition, (_, stream_time) in previous_positions.items()
    }
    new_record_filters = [
        (partition_col == partition)
        & (F.col("log_offset") > offset)
        & (F.col("event_ts") >= _timestamp_literal(first_open_starts[partition]))
        for partition, (offset, _) in previous_positions.items()
    ]
    pending_events = events.filter(
        _balanced_or(
            [~partition_col.isin(list(previous_positions)), *new_record_filters]
        )
    )
    earliest_micros = pending_events.select(F.unix_micros(F.min("event_ts"))).first()[0]
    return (
        None
        if earliest_micros is None
        else min(
            earliest_micros // size_micros * size_micros,
            max(first_open_starts.values()),
        )
    )


def _window_start_filter(cutoff_micros: int, output: Dataset) -> Column:
    if output.schema == schemas.AUDIENCE_RECORDS:
        return F.col("window_start").cast("bigint") >= cutoff_micros // 1000
    return F.col("window_start") >= _timestamp_literal(cutoff_micros)


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced expression tree that stays shallow for thousands of partitions."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )


def _publish_and_read(
    spark: SparkSession, data_dir: str, schema: str, windowing: Windowing
) -> DataFrame:
    output = create_output_dataset(spark, "audience", schema)
    publish_audience(logs.events(spark, data_dir), output, windowing)
    return output.read(spark)


def run_audience_count(
    spark: SparkSession, data_dir: str, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Publish one final text message per channel and minute."""
    return _publish_and_read(
        spark, data_dir, schemas.AUDIENCE_MESSAGES, windowing
    ).select("record_key", "message")


def run_audience_structured(
    spark: SparkSession, data_dir: str, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Publish one final typed record per channel and minute."""
    return _publish_and_read(spark, data_dir, schemas.AUDIENCE_RECORDS, windowing)


def run_audience_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final audience counts as framed Avro messages keyed by channel and return them hex-encoded."""
    messages = create_output_dataset(spark, "audience-messages", schemas.AVRO_LOG)
    output = AvroDataset(messages, schemas.AUDIENCE_RECORDS, schemas.AUDIENCE_SCHEMA_ID)
    publish_audience(logs.events(spark, data_dir), output)
    return messages.read(spark).select(
        "record_key", F.col("event_ts").alias("window_start"), message_hex()
    )
