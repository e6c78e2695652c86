"""Forecast next-day hourly audiences from the previous week's viewing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range
from viewtally.functions.time import (
    HOUR_MS,
    epoch_millis,
    floor_div,
    midnight,
    period_index,
    period_start,
)
from viewtally.operators.viewing import before, viewing_events
from viewtally.session import checkpoint
from viewtally.sources import logs

FORECAST_DAY = date(2025, 3, 10)

HISTORY_DAYS = 7
# Weight of a weekend day when forecasting a weekday, and vice versa.
DAY_TYPE_MISMATCH_WEIGHT = 0.3
# An hour this many standard deviations above its median is treated as a one-off live event and capped.
SPIKE_DEVIATIONS = 3
# Audience size at which a channel's hourly baseline and the all-channel daily curve have equal weight.
OWN_CURVE_AUDIENCE = 50

_HOURS = 24


def forecast_audience(events: DataFrame, day: date) -> DataFrame:
    """Forecast hourly device counts on `day` for every channel seen before it.

    The baseline for each hour is its mean audience over the past week, with spikes capped. This is
    noisy for small channels, so it is shrunk towards a pooled estimate: the channel's daily total
    distributed along the all-channel daily curve.
    """
    first_hour = epoch_millis(midnight(day)) // HOUR_MS
    hour_offset = period_index("event_ts", HOUR_MS) - first_hour
    age = (-floor_div(hour_offset, _HOURS)).alias("age")
    # Older events only establish that a channel exists, so collapse them into one row per channel.
    is_recent = age <= HISTORY_DAYS
    viewers = viewing_events(before(events, midnight(day))).select(
        "channel",
        F.when(is_recent, age).alias("age"),
        F.when(is_recent, F.pmod(hour_offset, F.lit(_HOURS))).alias("hour"),
        F.when(is_recent, F.col("mac")).alias("mac"),
    )
    history = checkpoint(viewers.distinct().groupBy("channel", "age", "hour").count())
    ages = sorted(
        row.age for row in history.select("age").dropna().distinct().collect()
    )

    baselines = _hourly_baseline(
        history, {age: _day_weight(day, day - timedelta(days=age)) for age in ages}
    )
    channel_baseline = F.col("typical")
    # Decimal sums are independent of row order, which keeps the forecast deterministic.
    total = F.sum(channel_baseline.cast("decimal(28, 12)"))
    curve = baselines.groupBy("hour").agg(
        (total / baselines.select(total.cast("double")).scalar()).alias("curve")
    )
    pooled = total.over(Window.partitionBy("channel")) * F.col("curve")
    blend_weight = pooled / (pooled + OWN_CURVE_AUDIENCE)
    channel_hours = (
        history.select("channel").distinct().withColumn("hour", explode_range(_HOURS))
    )
    return (
        channel_hours.join(baselines, ["channel", "hour"], "left")
        .join(curve, "hour", "left")
        .fillna(0.0)
        .select(
            "channel",
            period_start(F.col("hour").cast("bigint") + first_hour, HOUR_MS).alias(
                "hour_start"
            ),
            (blend_weight * channel_baseline + (1 - blend_weight) * pooled).alias(
                "forecast"
            ),
        )
    )


def _day_weight(day: date, history_day: date) -> float:
    return (
        1.0
        if (day.weekday() >= 5) == (history_day.weekday() >= 5)
        else DAY_TYPE_MISMATCH_WEIGHT
    )


def _hourly_baseline(history: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Compute the weighted mean audience per channel and hour over the days in `weights`; missing days count as 0."""
    audiences = [
        F.sum(F.when(F.col("age") == age, F.col("count")).otherwise(0))
        for age in weights
    ]
    median = F.get(
        F.sort_array(F.array(*audiences).cast("array<double>")), len(audiences) // 2
    )
    cap = median + SPIKE_DEVIATIONS * F.sqrt(median + 1)
    capped = [
        F.least(audience, cap) * weight
        for audience, weight in zip(audiences, weights.values(), strict=True)
    ]
    mean = sum(capped, F.lit(0.0)) / (sum(weights.values()) or 1)
    return (
        history.filter(F.col("age").isNotNull())
        .groupBy("channel", "hour")
        .agg(mean.alias("typical"))
    )


def run_audience_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each channel's hourly audience for one day."""
    return forecast_audience(logs.events(spark, data_dir), day)
