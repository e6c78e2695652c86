"""Analyze late events dropped from the audience count, their causes, and the effect of longer grace periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.audience.counts import MINUTE_WINDOWING
from viewtally.functions.time import MINUTE_MS, SECOND_MS, millis_between
from viewtally.operators.dedup import records
from viewtally.operators.lateness import (
    WindowClosingOffsets,
    Windowing,
    closed_at,
    is_late,
    with_lateness,
)
from viewtally.operators.lookup import Lookup
from viewtally.operators.ordered import OFFSET_BLOCK_BITS, OrderSpec
from viewtally.operators.viewing import device_minutes, build_masks, channel_events
from viewtally.schemas import RECORD_ID
from viewtally.session import checkpoint
from viewtally.sources import logs

GRACE_CANDIDATES_SECONDS = (0, 1, 5, 15, 60, 300)

# A microsecond timestamp leaves five spare bits when packed into a bigint.
_RUN_BITS = 5
_RUN = 1 << _RUN_BITS


def late_events(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Return records dropped as late, with the stream time on arrival and how far they missed the deadline.

    Only late records are shuffled in full. Each run of 32 offsets is shuffled as one row, in which all other
    records are packed into one bigint each, holding the timestamp and the position in the run.
    """
    valid_events = events.filter(F.col("group_id").isNotNull()).select(
        *RECORD_ID, "event_ts", "group_id", "mac"
    )
    packed_ts = F.unix_micros("event_ts") * _RUN + F.pmod("log_offset", F.lit(_RUN))
    late_record = F.when(
        F.col("late"), F.struct("log_offset", "event_ts", "group_id", "mac")
    )

    def with_preceding_max(record: Column) -> Column:
        position = F.pmod(record["log_offset"], F.lit(_RUN))
        preceding = F.filter(
            "marks", lambda packed: F.pmod(packed, F.lit(_RUN)) < position
        )
        return record.withField("within", F.array_max(preceding))

    runs = checkpoint(
        with_lateness(valid_events, windowing)
        .groupBy(F.shiftright("log_offset", _RUN_BITS).alias("run"), "log_partition")
        .agg(
            F.collect_set(packed_ts).alias("marks"),
            F.collect_set(late_record).alias("late"),
        )
        .select(
            "log_partition",
            "run",
            F.array_max("marks"),
            F.transform("late", with_preceding_max),
        )
        .toDF("log_partition", "run", "highest", "late")
    )
    log_order = OrderSpec(
        ["log_partition"], ["run"], F.shiftright("run", OFFSET_BLOCK_BITS)
    )
    stream_time = F.timestamp_micros(
        F.shiftright(F.greatest("before", "within"), _RUN_BITS)
    )
    return (
        log_order.fold(runs, {"before": (F.max, F.col("highest"))})
        .select("log_partition", "before", F.inline("late"))
        .select(*valid_events.columns, stream_time.alias("stream_time"))
        .withColumn(
            "missed_by_ms",
            millis_between(
                windowing.deadline(windowing.start("event_ts")), "stream_time"
            ),
        )
    )


def find_early_closures(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Find records that closed a window prematurely and count the records dropped because of each.

    A single device whose clock runs ahead advances stream time for its whole partition. Only records that
    arrived before their window's deadline are counted, since only such a jump can have made them late.
    """
    valid_events = channel_events(events)
    grace_ms = windowing.grace_ms
    with_closing_offsets = (
        WindowClosingOffsets(valid_events, windowing.size_ms, [grace_ms])
        .attach(valid_events)
        .withColumn("closer", closed_at(grace_ms))
    )
    arrived_before_deadline = F.col("arrived_at") < windowing.deadline("window_start")
    dropped_counts = (
        records(
            with_closing_offsets.filter(is_late(grace_ms) & arrived_before_deadline),
            "closer",
            "channel",
        )
        .groupBy("log_partition", F.col("closer").alias("log_offset"))
        .agg(
            F.count("*").alias("dropped_events"),
            F.count_distinct("channel").alias("channels"),
        )
    )
    closing_events = (
        Lookup(dropped_counts, RECORD_ID)
        .join(valid_events)
        .withColumn("ahead_ms", millis_between("arrived_at", "event_ts"))
    )
    return records(
        closing_events, "event_ts", "mac", "ahead_ms", "dropped_events", "channels"
    )


def evaluate_grace_periods(
    events: DataFrame,
    graces_seconds: Sequence[int] = GRACE_CANDIDATES_SECONDS,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count the records that would be dropped and the viewers that would be lost for each grace period.

    All candidates are evaluated in the same passes over the log, using separate columns for each.
    """
    graces_ms = sorted(
        {
            Windowing(window_ms, seconds * SECOND_MS).grace_ms
            for seconds in graces_seconds
        }
    )
    valid_events = channel_events(events)
    with_closing_offsets = WindowClosingOffsets(
        valid_events, window_ms, graces_ms
    ).attach(valid_events)
    return _count_dropped_records(with_closing_offsets, graces_ms).join(
        _count_lost_viewers(with_closing_offsets, graces_ms, window_ms), "grace_seconds"
    )


def _count_dropped_records(
    with_closing_offsets: DataFrame, graces_ms: list[int]
) -> DataFrame:
    """Count late records per grace period; only those late for the shortest are shuffled for deduplication."""
    late_records = (
        with_closing_offsets.filter(is_late(graces_ms[0]))
        .select(*RECORD_ID, *map(closed_at, graces_ms))
        .distinct()
    )
    return _aggregate_by_grace(
        late_records,
        {
            grace: [F.count_if(is_late(grace)).alias("late_events")]
            for grace in graces_ms
        },
    )


def _count_lost_viewers(
    with_closing_offsets: DataFrame, graces_ms: list[int], window_ms: int
) -> DataFrame:
    masks = build_masks(
        with_closing_offsets,
        window_ms=window_ms,
        **{f"in_time_{grace}": ~is_late(grace) for grace in graces_ms},
    )
    lost_masks = {
        grace: F.col("minutes").bitwiseXOR(F.col(f"in_time_{grace}"))
        for grace in graces_ms
    }
    period_totals = masks.groupBy("channel", "period_start").agg(
        device_minutes().alias("viewers"),
        *[
            F.sum(F.bit_count(mask)).alias(f"viewers_{grace}")
            for grace, mask in lost_masks.items()
        ],
        *[
            F.bit_count(F.bit_or(mask)).alias(f"windows_{grace}")
            for grace, mask in lost_masks.items()
        ],
    )

    def build_aggregates(grace: int) -> list[Column]:
        return [
            F.zeroifnull(F.sum(f"viewers_{grace}")).alias("lost_viewers"),
            F.zeroifnull(F.sum(f"windows_{grace}")).alias("windows_affected"),
            (F.sum(f"viewers_{grace}") / F.sum("viewers")).alias("lost_share"),
        ]

    return _aggregate_by_grace(
        period_totals, {grace: build_aggregates(grace) for grace in graces_ms}
    )


def _aggregate_by_grace(
    df: DataFrame, aggregates: dict[int, list[Column]]
) -> DataFrame:
    results = [
        F.struct(F.lit(grace // SECOND_MS).alias("grace_seconds"), *aggregates[grace])
        for grace in aggregates
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def run_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that miss the grace period."""
    return late_events(logs.events(spark, data_dir))


def run_early_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose timestamps caused otherwise on-time events to be dropped as late."""
    return find_early_closures(logs.events(spark, data_dir))


def run_grace_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grace periods from zero to five minutes."""
    return evaluate_grace_periods(logs.events(spark, data_dir))
