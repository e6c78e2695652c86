"""Channel ratings: viewing time, audience over time and comparisons between channels.

Late events are included. All metrics derive from the minute masks, so window functions partitioned by channel
or period only process a row count bounded by the number of channels and time periods.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range, hash_prefixed_keys
from viewtally.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_time,
    period_index,
    shift_time,
    utc_day,
)
from viewtally.operators.viewing import (
    MINUTES_PER_HOUR,
    count_by_minute,
    device_minutes,
    explode_minutes,
    build_masks,
    merge_masks,
    minute_masks,
    viewing_events,
)
from viewtally.session import checkpoint
from viewtally.sources import logs


def rollup(events: DataFrame) -> DataFrame:
    """Compute hourly, daily and total reach and device minutes, per channel and overall (null channel)."""
    with_all_channels = viewing_events(events).withColumn(
        "channel", F.explode(F.array("channel", F.lit(None)))
    )
    # There is one mask per device, channel and hour. Once co-located, only the final sums need another shuffle.
    hourly_masks = build_masks(with_all_channels).repartition("channel", "mac")
    start_by_grain = {
        "hour": F.col("period_start"),
        "day": floor_time("period_start", DAY_MS),
        "total": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    device_totals = (
        hourly_masks.select("channel", "mac", "minutes", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "channel", "mac")
        .agg(device_minutes().alias("device_minutes"))
    )
    return device_totals.groupBy("grain", "period_start", "channel").agg(
        F.count("*").alias("reach"), F.sum("device_minutes").alias("device_minutes")
    )


def audience_shares(events: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute the average minute audience and share of total viewing per channel and slot."""
    slot_totals = (
        minute_masks(events, slot_minutes)
        .groupBy("channel", F.col("period_start").alias("slot_start"))
        .agg(device_minutes().alias("device_minutes"))
    )
    minutes = F.col("device_minutes")
    total_minutes = F.sum(minutes).over(Window.partitionBy("slot_start"))
    return slot_totals.withColumns(
        {"avg_audience": minutes / slot_minutes, "share": minutes / total_minutes}
    )


def hourly_top_channels(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most watched channels per hour, with their rank in the previous hour."""
    hourly_totals = (
        minute_masks(events)
        .groupBy(F.col("period_start").alias("hour_start"), "channel")
        .agg(device_minutes().alias("device_minutes"))
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("device_minutes"), "channel"
    )
    previous_hour_window = (
        Window.partitionBy("channel")
        .orderBy(period_index("hour_start", HOUR_MS))
        .rangeBetween(-1, -1)
    )
    return (
        hourly_totals.withColumn("place", F.row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(previous_hour_window))
        .filter(F.col("place") <= top_n)
        .select("hour_start", "place", "channel", "device_minutes", "previous_place")
    )


def daily_peaks(events: DataFrame) -> DataFrame:
    """Find each channel's daily peak minute (earliest on ties) and its share of all devices viewing in that minute."""
    masks = minute_masks(events)
    peak = F.min(F.struct((-F.col("audience")).alias("negated"), "window_start"))
    peaks = (
        count_by_minute(masks, "channel")
        .withColumn("event_day", utc_day("window_start"))
        .groupBy(*hash_prefixed_keys("channel", "event_day"))
        .agg(
            peak["window_start"].alias("window_start"),
            F.max("audience").alias("peak_audience"),
        )
    )
    total_audience = count_by_minute(merge_masks(masks, "mac")).withColumnRenamed(
        "audience", "all_devices"
    )
    return peaks.join(total_audience, "window_start").select(
        "channel",
        "event_day",
        F.col("window_start").alias("peak_minute"),
        "peak_audience",
        "all_devices",
        (F.col("peak_audience") / F.col("all_devices")).alias("peak_share"),
    )


def audience_flow(events: DataFrame) -> DataFrame:
    """Count devices per channel and minute that stayed, switched on or off, or moved from or to another channel."""
    minutes = F.col("minutes")
    empty_mask = F.lit(0).cast("bigint")

    def build_mask_struct(
        start: Column, current_mask: Column, previous_mask: Column
    ) -> Column:
        return F.struct(
            start.alias("period_start"),
            current_mask.alias("now"),
            previous_mask.alias("before"),
        )

    # Shifting a mask left by one bit lags it by one minute; its last minute carries over into the next hour.
    this_hour = build_mask_struct(
        F.col("period_start"),
        minutes,
        F.shiftleft(minutes, 1).bitwiseAND(2**MINUTES_PER_HOUR - 1),
    )
    next_hour = build_mask_struct(
        shift_time("period_start", HOUR_MS),
        empty_mask,
        F.shiftright(minutes, MINUTES_PER_HOUR - 1),
    )
    device_hour_window = Window.partitionBy("mac", "period_start")
    masks = (
        minute_masks(events)
        .select("channel", "mac", F.inline(F.array(this_hour, next_hour)))
        .filter((F.col("now") != 0) | (F.col("before") != 0))
        .repartition("mac", "period_start")
        .groupBy("mac", "period_start", "channel")
        .agg(F.bit_or("now").alias("now"), F.bit_or("before").alias("before"))
        .withColumns(
            {
                f"any_{mask}": F.bit_or(mask).over(device_hour_window)
                for mask in ("now", "before")
            }
        )
        .withColumn("minutes", F.col("now").bitwiseOR(F.col("before")))
    )
    is_on_channel, was_on_channel, is_active, was_active = (
        F.bit_get(mask, "minute") == 1
        for mask in ("now", "before", "any_now", "any_before")
    )
    return (
        explode_minutes(masks)
        .groupBy("channel", "window_start")
        .agg(
            F.count_if(is_on_channel & was_on_channel).alias("stayed"),
            F.count_if(is_on_channel & ~was_on_channel & was_active).alias(
                "from_other"
            ),
            F.count_if(is_on_channel & ~was_active).alias("switched_on"),
            F.count_if(was_on_channel & ~is_on_channel & is_active).alias("to_other"),
            F.count_if(was_on_channel & ~is_active).alias("switched_off"),
        )
    )


def drop_alerts(
    events: DataFrame, baseline_minutes: int = 5, min_baseline: int = 2
) -> DataFrame:
    """Find completed minutes in which a channel's audience is less than half its trailing average.

    Each minute's audience is exploded into the following minutes, so minutes with no events are also evaluated.
    """
    masks = checkpoint(minute_masks(events))
    log_end = masks.select(F.max("last_seen")).scalar()
    minute_offset = F.col("ahead")
    target_minute = F.timestamp_millis(
        F.unix_millis("window_start") + minute_offset * MINUTE_MS
    ).alias("window_start")
    minute_totals = (
        count_by_minute(masks, "channel")
        .repartition("channel")
        .withColumn("ahead", explode_range(baseline_minutes + 1))
        .groupBy("channel", target_minute)
        .agg(
            F.sum(F.when(minute_offset == 0, F.col("audience")).otherwise(0)).alias(
                "audience"
            ),
            F.sum(F.when(minute_offset > 0, F.col("audience"))).alias("earlier"),
        )
    )
    trailing_sum = F.col("earlier")
    is_drop = (trailing_sum >= min_baseline * baseline_minutes) & (
        2 * baseline_minutes * F.col("audience") < trailing_sum
    )
    return minute_totals.filter(
        is_drop & (shift_time("window_start", MINUTE_MS) <= log_end)
    ).select(
        "channel",
        "window_start",
        "audience",
        (trailing_sum / baseline_minutes).alias("baseline"),
    )


def run_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach and minutes watched by hour, by day and overall."""
    return rollup(logs.events(spark, data_dir))


def run_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's average audience and share per quarter hour."""
    return audience_shares(logs.events(spark, data_dir))


def run_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most watched channels of every hour."""
    return hourly_top_channels(logs.events(spark, data_dir))


def run_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's daily peak minute."""
    return daily_peaks(logs.events(spark, data_dir))


def run_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's minute-to-minute audience retention, inflow and outflow."""
    return audience_flow(logs.events(spark, data_dir))


def run_audience_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which a channel loses more than half its audience."""
    return drop_alerts(logs.events(spark, data_dir))
