"""Reconcile the audience count's input rows with its published output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.audience.counts import MINUTE_WINDOWING
from viewtally.functions.time import HOUR_MS, floor_time
from viewtally.operators.lateness import WindowClosingOffsets, Windowing, is_late
from viewtally.operators.viewing import device_minutes, minute_bit, channel_events
from viewtally.sources import logs

EXCLUSION_REASONS = ("no_channel", "late", "still_open")


def reconcile_event_counts(
    events: DataFrame, grace_ms: int = MINUTE_WINDOWING.grace_ms
) -> DataFrame:
    """Count rows per hour by outcome; the outcome columns sum to `n_rows`.

    `counted` is the sum of the hour's published per-minute audience counts, and `repeats` is the number
    of additional rows from devices that were already counted.
    """
    windowing = Windowing(grace_ms=grace_ms)
    closing_offsets = WindowClosingOffsets(
        channel_events(events), windowing.size_ms, [grace_ms]
    )
    exclusion_reason = (
        F.when(F.col("group_id").isNull(), "no_channel")
        .when(is_late(grace_ms), "late")
        .when(
            windowing.deadline("window_start") > closing_offsets.log_end(), "still_open"
        )
    )
    device_totals = (
        closing_offsets.attach(events)
        .groupBy(
            floor_time("event_ts", HOUR_MS).alias("hour_start"),
            exclusion_reason.alias("reason"),
            "group_id",
            "mac",
        )
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(minute_bit("event_ts")).alias("minutes"),
        )
    )
    reason_totals = device_totals.groupBy("hour_start", "reason").agg(
        F.sum("rows").alias("rows"), device_minutes().alias("viewers")
    )

    def sum_for_reason(reason: str | None, column: str) -> Column:
        return F.sum(
            F.when(F.col("reason").eqNullSafe(reason), F.col(column)).otherwise(0)
        )

    return reason_totals.groupBy("hour_start").agg(
        F.sum("rows").alias("n_rows"),
        *[sum_for_reason(reason, "rows").alias(reason) for reason in EXCLUSION_REASONS],
        (sum_for_reason(None, "rows") - sum_for_reason(None, "viewers")).alias(
            "repeats"
        ),
        sum_for_reason(None, "viewers").alias("counted"),
    )


def run_audience_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly event log row counts with the published audience counts."""
    return reconcile_event_counts(logs.events(spark, data_dir))
