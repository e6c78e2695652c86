"""Incrementally updated tables that accept arbitrarily late events.

A watermark could never evict their state, so it is kept in tables on shared storage instead of the
state store. All merges use min, max or set union, so reprocessing a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.audience.backfill import audience_table
from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    period_index,
    period_start,
    shift_time,
    utc_day,
)
from viewtally.operators.viewing import (
    count_by_minute,
    build_masks,
    merge_masks,
    channel_events,
)
from viewtally.schemas import RECORD_ID
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import DAY_COLUMN, DayPartitionedTable, KeyedTable
from viewtally.streaming.replay import replay_unordered
from viewtally.streaming.runner import RunConfig

ACTIVE_DEVICE_TIMEOUT_MS = 10 * MINUTE_MS

VIEWER_MASKS = "channel string, mac string, hour bigint, minutes bigint"
DEVICE_STATES = "mac string, channel string, first_seen timestamp, last_seen timestamp, log_partition int, log_offset bigint"


class LiveAudience:
    """Maintains distinct device counts per channel and minute over all events received so far."""

    def __init__(self, spark: SparkSession, location: str):
        self.counts = audience_table(spark, f"{location}/counts")
        self._viewers = DayPartitionedTable(
            spark, f"{location}/viewers", VIEWER_MASKS, self._united
        )

    @staticmethod
    def _united(masks: DataFrame) -> DataFrame:
        """Merge bitmasks per channel, device and hour, sorting by hour so recounts can skip unaffected data."""
        merged = masks.groupBy(DAY_COLUMN, "hour", "channel", "mac").agg(
            F.bit_or("minutes").alias("minutes")
        )
        return merged.sortWithinPartitions(DAY_COLUMN, "hour")

    def add(self, events: DataFrame) -> None:
        """Append bitmasks of each device's viewed minutes, then recount only the affected channel hours."""
        period_cols = {
            "hour": period_index("period_start", HOUR_MS),
            DAY_COLUMN: utc_day("period_start"),
        }
        masks = (
            build_masks(channel_events(events))
            .withColumns(period_cols)
            .drop("period_start", "last_seen")
            .persist()
        )
        try:
            day_by_hour = dict(masks.select("hour", DAY_COLUMN).distinct().collect())
            if not day_by_hour:
                return
            self._viewers.append(masks)
            affected_masks = (
                self._viewers.read(day_by_hour.values())
                .filter(F.col("hour").isin(list(day_by_hour)))
                .join(
                    masks.select("channel", "hour").distinct(),
                    ["channel", "hour"],
                    "left_semi",
                )
                .withColumn("period_start", period_start(F.col("hour"), HOUR_MS))
            )
            self.counts.upsert(
                count_by_minute(
                    merge_masks(affected_masks, "channel", "mac"), "channel"
                )
            )
        finally:
            masks.unpersist()

    def start(self, events: DataFrame, run: RunConfig) -> StreamingQuery:
        return run.each_batch(
            events.select("event_ts", "group_id", "mac"),
            lambda batch, _: self.add(batch),
        )


class CurrentChannels:
    """Tracks each device's latest channel and its first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, DEVICE_STATES, self._newest)

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        latest_state = F.max(F.struct("last_seen", *RECORD_ID, "channel")).alias(
            "newest"
        )
        merged = states.groupBy(*hash_prefixed_keys("mac")).agg(
            F.min("first_seen").alias("first_seen"), latest_state
        )
        return merged.select("mac", "first_seen", "newest.*")

    def add(self, events: DataFrame) -> None:
        state_cols = {
            "channel": F.col("group_id"),
            "first_seen": F.col("event_ts"),
            "last_seen": F.col("event_ts"),
        }
        self._table.upsert(
            events.filter(F.col("mac").isNotNull()).withColumns(state_cols)
        )

    def start(self, events: DataFrame, run: RunConfig) -> StreamingQuery:
        return run.each_batch(
            events.drop("arrived_at", "record_key"), lambda batch, _: self.add(batch)
        )

    def read(self, active_timeout_ms: int = ACTIVE_DEVICE_TIMEOUT_MS) -> DataFrame:
        """Return device states. `reporting` is computed on read, as it depends on the latest event of any device."""
        states = self._table.read()
        is_reporting = (
            shift_time("last_seen", active_timeout_ms)
            > states.select(F.max("last_seen")).scalar()
        )
        return states.select(
            "mac", "channel", "first_seen", "last_seen", is_reporting.alias("reporting")
        )


def run_audience_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log into the live table of per-minute audience counts."""
    audience = LiveAudience(spark, new_shared_path(spark, "live-audience"))
    replay_unordered(
        spark,
        logs.dataset(data_dir, logs.EVENTS).without("record_key", *RECORD_ID),
        audience.start,
    )
    return audience.counts.read()


def run_current_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log into the live table of each device's current channel."""
    channels = CurrentChannels(spark, new_shared_path(spark, "current-channels"))
    replay_unordered(
        spark, logs.dataset(data_dir, logs.EVENTS).without("record_key"), channels.start
    )
    return channels.read()
