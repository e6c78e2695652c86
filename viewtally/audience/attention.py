"""Audience metrics that exclude idle devices and brief views caused by channel surfing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import MINUTE_MS, floor_div, floor_time
from viewtally.operators.decoding import decode_json, json_error_reason
from viewtally.operators.dedup import EVENT_ORDER
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.sources import logs

IDLE_AFTER_MS = 10 * MINUTE_MS

_MINUTE_US = MINUTE_MS * 1000


def active_audience(
    raw_events: DataFrame, idle_after_ms: int = IDLE_AFTER_MS
) -> DataFrame:
    """Count all devices and those with recent remote control activity, per channel and minute.

    The JSON field `lkp` is the time since the last key press, in milliseconds. Devices that omit it count as active.
    """
    last_key_press = F.col("lkp")
    is_numeric = (last_key_press["type"] == "number") | last_key_press["text"].rlike(
        r"\A[0-9]+\z"
    )
    is_idle = F.coalesce(
        is_numeric & (last_key_press["text"].try_cast("double") >= idle_after_ms),
        F.lit(False),
    )
    viewers_df = (
        decode_json(raw_events, ["groupId", "mac", "lkp"])
        .filter(json_error_reason(["groupId", "mac"]).isNull())
        .groupBy(
            F.col("groupId.text").alias("channel"),
            floor_time("event_ts", MINUTE_MS).alias("window_start"),
            F.col("mac.text").alias("mac"),
        )
        .agg(F.bool_or(~is_idle).alias("active"))
    )
    return viewers_df.groupBy("channel", "window_start").agg(
        F.count("*").alias("audience"), F.count_if("active").alias("active_audience")
    )


def attributed_audience(events: DataFrame) -> DataFrame:
    """Count devices per channel and minute, attributing each device to its most-watched channel in that minute.

    An event lasts until the device's next event, capped at one minute. Ties are broken by ascending channel name.
    """
    device_events = events.filter(F.col("mac").isNotNull()).select(
        "mac", *EVENT_ORDER, F.col("group_id").alias("channel")
    )
    window_start = F.timestamp_micros(F.col("minute") * _MINUTE_US).alias(
        "window_start"
    )
    attributed_df = apply_in_order(
        device_events, ["mac"], EVENT_ORDER, _select_dominant_channel
    )
    return attributed_df.groupBy("channel", window_start).agg(
        F.count("*").alias("audience")
    )


def _select_dominant_channel(rows: DataFrame, order: OrderSpec) -> DataFrame:
    """Return one row per device and `minute`, with the `channel` it watched longest."""
    start = F.col("start")
    end = F.col("end")
    minute = F.col("minute")
    intervals_df = (
        order.with_next(rows, "event_ts")
        .withColumn("start", F.unix_micros("event_ts"))
        .withColumn("end", F.least(F.unix_micros("next.event_ts"), start + _MINUTE_US))
        .select(
            "mac",
            "channel",
            "start",
            "end",
            floor_div(start, _MINUTE_US).alias("minute"),
        )
    )
    # An interval can extend into the next minute, so split its duration at the minute boundary.
    boundary = (minute + 1) * _MINUTE_US
    durations = F.stack(
        F.lit(2), minute, F.least(end, boundary) - start, minute + 1, end - boundary
    ).alias("minute", "shown")
    return (
        intervals_df.select("mac", "channel", durations)
        .filter(F.col("channel").isNotNull() & (F.col("shown") > 0))
        .groupBy("mac", "minute", "channel")
        .agg(F.sum("shown").alias("shown"))
        .groupBy(*hash_prefixed_keys("mac", "minute"))
        .agg(F.min(F.struct(-F.col("shown"), "channel")).alias("longest"))
        .select("minute", "longest.channel")
    )


def run_active_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's per-minute audience with and without idle devices."""
    return active_audience(logs.read(spark, data_dir, logs.RAW_EVENTS))


def run_minute_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each device-minute to the channel watched longest."""
    return attributed_audience(logs.events(spark, data_dir))
