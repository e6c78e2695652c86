"""Detect devices with faulty or automated reporting, for review and exclusion from audience counts.

Each signal is a rate: occurrences divided by exposure. A device is scored by its deviation from the
fleet median, scaled by both the spread among healthy devices and its own sampling variance. This
prevents a device with only a few events from being flagged by chance.

    flooding        five-second slots with an event, per active minute
    restless        extra channels per active minute
    never_off       active minutes per active day
    delayed         minutes with an event that took over a minute to arrive, per active minute
    from_future     minutes with an event that arrived before its event time, per active minute
    undecodable     raw records without a usable channel, per raw record
    wrong_clock     raw records whose device clock is over five minutes off, per raw record
    shared_address  extra device models sharing one MAC address
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import (
    MINUTE_MS,
    SECOND_MS,
    millis_between,
    period_index,
    utc_day,
)
from viewtally.operators.decoding import decode_json, json_error_reason
from viewtally.operators.dedup import records
from viewtally.operators.lookup import Lookup
from viewtally.operators.viewing import device_minutes, build_masks, minute_masks
from viewtally.quality.payloads import string_member
from viewtally.session import checkpoint
from viewtally.sources import logs

FLAG_THRESHOLD = 6.0
SLOTS_PER_MINUTE = 12

# Per-signal lower bound on the spread among healthy devices, applied even if the fleet has no variance.
MIN_SPREAD = {
    "flooding": 0.5,
    "restless": 0.1,
    "never_off": 60.0,
    "delayed": 0.05,
    "from_future": 0.05,
    "undecodable": 0.05,
    "wrong_clock": 0.05,
    "shared_address": 0.25,
}

# In a normal distribution, the 90th percentile lies this many standard deviations above the median.
_P90_DEVIATIONS = 1.2816


def _unpivot_signals(
    device_stats: DataFrame, **rates: tuple[Column | str, Column | str]
) -> DataFrame:
    signal_structs = [
        F.named_struct(
            F.lit("signal"),
            F.lit(name),
            F.lit("occurrences"),
            occurrences,
            F.lit("exposure"),
            exposure,
        )
        for name, (occurrences, exposure) in rates.items()
    ]
    return device_stats.select("mac", F.inline(F.array(*signal_structs)))


def viewing_signals(events: DataFrame) -> DataFrame:
    """Compute (`mac`, `signal`, `occurrences`, `exposure`) from the typed events.

    Signals are counted on minute bitmasks, which ignores duplicates and reduces the data before the first shuffle.
    They are pre-aggregated by day to reduce skew from MAC addresses shared by many devices.
    """
    slot = F.pmod(
        period_index("event_ts", MINUTE_MS // SLOTS_PER_MINUTE), F.lit(SLOTS_PER_MINUTE)
    )
    device_events = events.filter(F.col("mac").isNotNull()).withColumns(
        {
            "channel": F.col("group_id"),
            "slot": slot,
            "delay": millis_between("event_ts", "arrived_at"),
        }
    )
    slot_flags = {f"slot_{i}": F.col("slot") == i for i in range(SLOTS_PER_MINUTE)}
    timing_flags = {
        "delayed": F.col("delay") > MINUTE_MS,
        "from_future": F.col("delay") < -5 * SECOND_MS,
    }
    mask_aggs = [
        F.bit_or(name).alias(name) for name in ("minutes", *timing_flags, *slot_flags)
    ]
    total_aggs = [
        F.sum(name).alias(name)
        for name in ("channel_minutes", "slots", "minutes", *timing_flags)
    ]
    device_stats = (
        build_masks(device_events, **timing_flags, **slot_flags)
        .withColumn("event_day", utc_day("period_start"))
        .repartition("mac", "event_day")
        .groupBy("mac", "event_day", "period_start")
        .agg(device_minutes().alias("channel_minutes"), *mask_aggs)
        .groupBy("mac", "event_day")
        .agg(
            F.sum("channel_minutes").alias("channel_minutes"),
            F.sum(sum(map(F.bit_count, slot_flags))).alias("slots"),
            *[
                F.sum(F.bit_count(name)).alias(name)
                for name in ("minutes", *timing_flags)
            ],
        )
        .groupBy("mac")
        .agg(F.count("*").alias("days"), *total_aggs)
    )
    return _unpivot_signals(
        device_stats,
        flooding=("slots", "minutes"),
        restless=(F.col("channel_minutes") - F.col("minutes"), "minutes"),
        never_off=("minutes", "days"),
        delayed=("delayed", "minutes"),
        from_future=("from_future", "minutes"),
    )


def payload_signals(raw_events: DataFrame) -> DataFrame:
    """Compute (`mac`, `signal`, `occurrences`, `exposure`) from the raw events that have a MAC address."""
    clock_error = F.abs(F.col("ts.text").try_cast("double") - F.unix_millis("event_ts"))
    decoded = decode_json(raw_events, ["groupId", "mac", "shw", "ts"]).withColumns(
        {
            "mac": string_member("mac"),
            "model": string_member("shw"),
            "undecodable": json_error_reason(["groupId"]).isNotNull(),
            "wrong_clock": clock_error > 5 * MINUTE_MS,
        }
    )
    device_stats = (
        records(
            decoded.filter(F.col("mac").isNotNull()),
            "mac",
            "model",
            "undecodable",
            "wrong_clock",
        )
        .groupBy("mac")
        .agg(
            F.count("*").alias("records"),
            F.count_if("undecodable").alias("undecodable"),
            F.count_if("wrong_clock").alias("wrong_clock"),
            F.count_distinct("model").alias("models"),
        )
    )
    return _unpivot_signals(
        device_stats,
        undecodable=("undecodable", "records"),
        wrong_clock=("wrong_clock", "records"),
        shared_address=(F.greatest(F.col("models") - 1, F.lit(0)), F.lit(1)),
    )


def abnormal_devices(
    events: DataFrame, raw_events: DataFrame, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return each device's anomaly `score`, its top signal with `rate` and `fleet_rate`, and all flag `reasons`."""
    signals = checkpoint(viewing_signals(events).union(payload_signals(raw_events)))
    rate = F.col("occurrences") / F.col("exposure")
    median = F.col("fleet_rate")
    quantiles = F.percentile_approx(rate, [0.5, 0.9])
    fleet_stats = signals.groupBy("signal").agg(
        quantiles[0].alias("fleet_rate"), quantiles[1].alias("p90")
    )

    min_spread = F.create_map(
        *[F.lit(item) for pair in MIN_SPREAD.items() for item in pair]
    )[F.col("signal")]
    spread = F.greatest((F.col("p90") - median) / _P90_DEVIATIONS, min_spread)
    # Occurrences are approximately Poisson, so their variance is about their expected count.
    sampling_variance = (median + spread) / F.col("exposure")
    score = F.greatest(
        (rate - median) / F.sqrt(spread * spread + sampling_variance), F.lit(0.0)
    )
    top_signal = F.max(F.struct("score", "signal", "rate", "fleet_rate"))
    reasons = F.sort_array(
        F.collect_list(F.when(F.col("score") >= threshold, F.col("signal")))
    )
    # The fleet statistics have one row per signal, so they are always small enough to broadcast.
    return (
        signals.join(F.broadcast(fleet_stats), "signal")
        .withColumns({"rate": rate, "score": score})
        .groupBy(*hash_prefixed_keys("mac"))
        .agg(top_signal.alias("strongest"), F.array_join(reasons, ",").alias("reasons"))
        .select(
            "mac", "strongest.*", (F.col("reasons") != "").alias("flagged"), "reasons"
        )
    )


def drop_flagged_devices(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events from flagged devices to exclude them from audience counts."""
    return Lookup(scores.filter("flagged").select("mac"), ["mac"]).join(
        events, "left_anti"
    )


def trusted_audience(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute reach and minutes watched per channel and day, with and without flagged devices."""
    is_trusted = F.col("flagged").isNull()
    minutes = F.col("minutes")
    daily_viewing = (
        minute_masks(events)
        .join(scores.filter("flagged").select("mac", "flagged"), "mac", "left")
        .groupBy(
            "channel", utc_day("period_start").alias("event_day"), "mac", "flagged"
        )
        .agg(device_minutes().alias("minutes"))
    )
    return daily_viewing.groupBy("channel", "event_day").agg(
        F.count("*").alias("reach"),
        F.count_if(is_trusted).alias("trusted_reach"),
        F.sum(minutes).alias("device_minutes"),
        F.sum(F.when(is_trusted, minutes).otherwise(0)).alias("trusted_minutes"),
    )


def run_abnormal_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device for signs of faulty or automated reporting."""
    return abnormal_devices(
        logs.events(spark, data_dir), logs.read(spark, data_dir, logs.RAW_EVENTS)
    )


def run_trusted_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each channel's daily audience comes from devices flagged as faulty or automated."""
    return trusted_audience(
        logs.events(spark, data_dir), run_abnormal_devices(spark, data_dir)
    )
