"""Aggregate the viewing log into bitmasks of the minutes each device spent on each channel.

Set-top boxes report several times a minute for as long as they stay on a channel. Using one bit per
minute collapses up to an hour of events into a single row before the first shuffle. It also
deduplicates them and caps a hot device's contribution at one row per channel and hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range
from viewtally.functions.time import (
    MINUTE_MS,
    floor_time,
    timestamp_literal,
    period_index,
    utc_day,
)

MINUTES_PER_HOUR = 60


def channel_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `group_id`, renaming that column to `channel`."""
    return events.filter(F.col("group_id").isNotNull()).withColumnRenamed(
        "group_id", "channel"
    )


def viewing_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `channel` and `mac`."""
    return channel_events(events).filter(F.col("mac").isNotNull())


def viewing_days(events: DataFrame) -> DataFrame:
    """Return the distinct (`channel`, `mac`, `event_day`) combinations."""
    return (
        viewing_events(events)
        .select("channel", "mac", utc_day("event_ts").alias("event_day"))
        .distinct()
    )


def before(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(F.col("event_ts") < timestamp_literal(cutoff))


def minute_bit(
    timestamp: Column | str,
    period_minutes: int = MINUTES_PER_HOUR,
    window_ms: int = MINUTE_MS,
) -> Column:
    """Return a bitmask with one bit set, at the minute offset of `timestamp` within its period."""
    minute = F.pmod(period_index(timestamp, window_ms), F.lit(period_minutes)).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), minute)


def build_masks(
    df: DataFrame,
    period_minutes: int = MINUTES_PER_HOUR,
    window_ms: int = MINUTE_MS,
    **conditions: Column,
) -> DataFrame:
    """Build a `minutes` bitmask and `last_seen` timestamp per `channel`, `mac` and `period_start`.

    Each of the `conditions` adds a bitmask of the minutes in which a row satisfied it. With a custom
    `window_ms`, each bit represents a window of that size instead of a minute.
    """
    if not 0 < period_minutes <= MINUTES_PER_HOUR:
        raise ValueError(
            f"a mask covers 1 to {MINUTES_PER_HOUR} minutes, not {period_minutes}"
        )
    bit = F.col("_bit")
    return (
        df.withColumn("_bit", minute_bit("event_ts", period_minutes, window_ms))
        .groupBy(
            "channel",
            "mac",
            floor_time("event_ts", period_minutes * window_ms).alias("period_start"),
        )
        .agg(
            F.bit_or(bit).alias("minutes"),
            F.max("event_ts").alias("last_seen"),
            *[
                F.bit_or(F.when(condition, bit).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def minute_masks(
    events: DataFrame, period_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Build minute bitmasks from events that have both a channel and a device."""
    return build_masks(viewing_events(events), period_minutes)


def merge_masks(masks: DataFrame, *keys: str) -> DataFrame:
    """Merge masks per `keys` and period with a bitwise OR, so that each minute counts only once."""
    return masks.groupBy(*keys, "period_start").agg(
        F.bit_or("minutes").alias("minutes")
    )


def device_minutes() -> Column:
    """Return an aggregate expression that sums the minutes set in a group of masks."""
    return F.sum(F.bit_count("minutes"))


def channel_minutes(events: DataFrame) -> DataFrame:
    """Count the viewing `minutes` per `mac` and `channel`."""
    return (
        minute_masks(events)
        .groupBy("mac", "channel")
        .agg(device_minutes().alias("minutes"))
    )


def explode_minutes(masks: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Explode `minutes` into one row per set bit, with its position as `minute` and its time as `window_start`."""
    start_ms = (
        F.unix_millis("period_start") + F.col("minute").cast("bigint") * window_ms
    )
    return (
        masks.withColumn("minute", explode_range(MINUTES_PER_HOUR))
        .filter(F.bit_get("minutes", "minute") == 1)
        .withColumn("window_start", F.timestamp_millis(start_ms))
    )


def count_by_minute(
    masks: DataFrame, *keys: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute `audience` per `keys` and `window_start` as the number of masks with that minute's bit set."""
    return (
        explode_minutes(masks, window_ms)
        .groupBy(*keys, "window_start")
        .agg(F.count("*").alias("audience"))
    )
