"""Sessionisation of viewing events and device cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import MINUTE_MS, period_index, utc_day
from viewtally.operators.dedup import EVENT_ORDER
from viewtally.operators.skew import partition_by_key
from viewtally.operators.viewing import viewing_events
from viewtally.sources import logs

SESSION_GAP_MS = 10 * MINUTE_MS


def viewing_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Split each device's events into sessions at inactivity gaps longer than `gap_ms`."""
    return partition_by_key(
        viewing_events(events).select("mac", *EVENT_ORDER, "channel"),
        ["mac"],
        usual=lambda df: _merge_session_fragments(
            _fragments_from_change_points(df, gap_ms)
        ),
        hot=lambda df, _: _merge_session_fragments(
            _fragments_from_time_buckets(df, gap_ms)
        ),
    )


def _device_window(*order_cols: str) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_keys("mac")).orderBy(*order_cols)


def _is_session_boundary(
    earlier_ts: Column | str, later_ts: Column | str, gap_ms: int
) -> Column:
    """Return true if the gap between the timestamps exceeds `gap_ms` or either is null."""
    return F.coalesce(
        F.unix_micros(later_ts) - F.unix_micros(earlier_ts) > gap_ms * 1000, F.lit(True)
    )


def _fragments_from_change_points(df: DataFrame, gap_ms: int) -> DataFrame:
    """Build session fragments from the records that start a session, end one or change the channel.

    Expects rows partitioned by device. Each fragment counts the records since the previous change point.
    """
    window = _device_window(*EVENT_ORDER)
    sort_key = F.struct(*EVENT_ORDER)
    marker_cols = {
        "number": F.dense_rank().over(window),
        "starts": _is_session_boundary(
            F.lag("event_ts").over(window), "event_ts", gap_ms
        ),
        "ends": _is_session_boundary(
            "event_ts", F.lead("event_ts").over(window), gap_ms
        ),
        "changes": F.lag("channel").over(window) != F.col("channel"),
    }
    change_points = df.withColumns(marker_cols).filter(
        F.col("starts") | F.col("ends") | F.col("changes")
    )
    n_events = F.col("number") - F.lag("number", default=0).over(window)
    return change_points.withColumns(
        {"n_events": n_events, "first": sort_key, "last": sort_key}
    )


def _fragments_from_time_buckets(df: DataFrame, gap_ms: int) -> DataFrame:
    """Build session fragments for hot keys, one per device, channel and time bucket.

    Buckets are `gap_ms` wide, so a fragment cannot span two sessions. The fragment count per device
    is bounded by the number of channels and buckets, regardless of event volume.
    """
    sort_key = F.struct(*EVENT_ORDER)
    fragments = (
        df.distinct()
        .groupBy(
            *hash_prefixed_keys("mac", "channel", period_index("event_ts", gap_ms))
        )
        .agg(
            F.count("*").alias("n_events"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    prev_max_ts = F.max("last.event_ts").over(
        _device_window("first").rowsBetween(Window.unboundedPreceding, -1)
    )
    return fragments.repartition("mac").withColumn(
        "starts", _is_session_boundary(prev_max_ts, "first.event_ts", gap_ms)
    )


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    session_start = F.max(F.when(F.col("starts"), F.col("first.event_ts"))).over(
        _device_window("first")
    )
    return (
        fragments.withColumn("session_start", session_start)
        .groupBy(*hash_prefixed_keys("mac", "session_start"))
        .agg(
            F.max("last.event_ts").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.size(F.collect_set("channel")).cast("bigint").alias("n_channels"),
            F.min_by("channel", "first").alias("first_channel"),
            F.max_by("channel", "last").alias("last_channel"),
        )
        .select(
            "mac",
            "session_start",
            "session_end",
            "n_events",
            "n_channels",
            "first_channel",
            "last_channel",
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of devices grouped by first-seen date."""
    device_days = (
        events.filter(F.col("mac").isNotNull())
        .select("mac", utc_day("event_ts").alias("day"))
        .distinct()
    )
    cohorts = (
        device_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("mac"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_number"))
        .agg(F.count("*").alias("active_devices"))
        # Every device in a cohort is active on day 0, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_devices").over(Window.partitionBy("cohort_day")),
        )
    )
    return cohorts.withColumn(
        "retention", F.col("active_devices") / F.col("cohort_size")
    )


def run_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's events into sessions using a ten-minute inactivity gap."""
    return viewing_sessions(logs.events(spark, data_dir))


def run_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new devices."""
    return retention(logs.events(spark, data_dir))
