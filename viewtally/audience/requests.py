"""Answer audience requests for a channel over an inclusive range of minutes.

The requested channels and times are pushed down into the log scan, which is aggregated into minute masks
once. Each range is then equi-joined to the hours it overlaps, so the cost of even an all-time request
is bounded by the hours that have events.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.audience.counts import MINUTE_WINDOWING
from viewtally.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    floor_time,
    period_index,
    shift_time,
)
from viewtally.operators.lateness import WindowClosingOffsets, with_lateness
from viewtally.operators.viewing import (
    MINUTES_PER_HOUR,
    count_by_minute,
    build_masks,
    channel_events,
    viewing_events,
)
from viewtally.session import checkpoint
from viewtally.sources import logs

SLOT_KEYS = ["channel", "from_ts", "to_ts"]
# Above this limit, the scan reads all channels and the join filters out those not requested.
MAX_PUSHDOWN_CHANNELS = 1_000

_HOUR_KEYS = ["channel", "period_start"]


class _RequestScope(NamedTuple):
    """Pushdown predicates for the events that requests may need, and their range sizes as `_range_level` values."""

    not_too_early: Column
    wanted: Column
    levels: list[int]


def look_up_audience(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the per-minute audience for each request, excluding late events and including open windows."""
    valid_requests = _filter_valid_requests(requests)
    scope = _build_request_scope(valid_requests)
    valid_events = channel_events(events)
    # A later event on any channel can close a window but an earlier one cannot, so apply only the lower time bound.
    closing_offsets = WindowClosingOffsets(
        valid_events.filter(scope.not_too_early),
        MINUTE_WINDOWING.size_ms,
        [MINUTE_WINDOWING.grace_ms],
    )
    masks = checkpoint(
        build_masks(
            with_lateness(
                valid_events.filter(scope.wanted), MINUTE_WINDOWING, closing_offsets
            ).filter(~F.col("late"))
        )
    )
    request_minutes = _expand_to_minutes(
        _expand_to_hours(valid_requests, masks, scope.levels),
        count_by_minute(masks, "channel"),
    )
    return request_minutes.select("request_id", "window_start", "channel", "audience")


def slot_ratings(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute reach, average and peak audience per request, including late events. Identical slots are computed once."""
    valid_requests = _filter_valid_requests(requests)
    scope = _build_request_scope(valid_requests)
    masks = checkpoint(
        build_masks(viewing_events(events).filter(scope.wanted)).drop("last_seen")
    )
    slot_hours = checkpoint(
        _expand_to_hours(
            valid_requests.select(SLOT_KEYS).distinct(), masks, scope.levels
        )
    )

    first_minute = -floor_div(-F.unix_micros("from_ts"), MINUTE_MS * 1000)
    end_minute = period_index("to_ts", MINUTE_MS) + 1
    hour_start_minute = period_index("period_start", MINUTE_MS)
    slot_mask = _low_bits_mask(end_minute - hour_start_minute).bitwiseAND(
        F.bitwise_not(_low_bits_mask(first_minute - hour_start_minute))
    )
    reach = (
        masks.join(slot_hours.withColumn("wanted", slot_mask), _HOUR_KEYS)
        .filter(F.col("minutes").bitwiseAND(F.col("wanted")) != 0)
        .groupBy(SLOT_KEYS)
        .agg(F.count_distinct("mac").alias("reach"))
    )
    totals = (
        _expand_to_minutes(slot_hours, count_by_minute(masks, "channel"))
        .groupBy(SLOT_KEYS)
        .agg(
            F.sum("audience").alias("device_minutes"),
            F.max("audience").alias("peak_audience"),
        )
    )
    metrics = [
        F.zeroifnull(name).alias(name)
        for name in ("reach", "device_minutes", "peak_audience")
    ]
    return (
        valid_requests.join(reach.join(totals, SLOT_KEYS), SLOT_KEYS, "left")
        .select("request_id", (end_minute - first_minute).alias("n_minutes"), *metrics)
        .withColumn("avg_audience", F.try_divide("device_minutes", "n_minutes"))
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return channel_events(requests).filter(F.col("from_ts") <= F.col("to_ts"))


def _range_level() -> Column:
    """Return a level such that the range spans at most two aligned bins of 2**level hours."""
    return F.length(
        F.bin(period_index("to_ts", HOUR_MS) - period_index("from_ts", HOUR_MS))
    )


def _build_request_scope(requests: DataFrame) -> _RequestScope:
    bounds = [F.unix_micros(bound) for bound in (F.min("from_ts"), F.max("to_ts"))]
    min_micros, max_micros, levels = requests.select(
        *bounds, F.collect_set(_range_level())
    ).first()
    lower_bound_filter = F.col("event_ts") >= F.timestamp_micros(F.lit(min_micros))
    event_filter = lower_bound_filter & (
        F.col("event_ts") < shift_time(F.timestamp_micros(F.lit(max_micros)), MINUTE_MS)
    )
    channels = [
        row.channel
        for row in requests.select("channel").distinct().take(MAX_PUSHDOWN_CHANNELS + 1)
    ]
    if len(channels) <= MAX_PUSHDOWN_CHANNELS:
        event_filter &= F.col("channel").isin(channels)
    return _RequestScope(lower_bound_filter, event_filter, levels)


def _expand_to_hours(
    slots: DataFrame, masks: DataFrame, levels: list[int]
) -> DataFrame:
    """Return one row per slot and overlapping hour (`period_start`) in which the slot's channel has masks."""

    def bin_index(ts_column: str) -> Column:
        return F.call_function(
            "shiftright", period_index(ts_column, HOUR_MS), F.col("level")
        )

    hours = (
        masks.select(_HOUR_KEYS)
        .distinct()
        .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    )
    slot_bins = F.explode(F.sequence(bin_index("from_ts"), bin_index("to_ts")))
    binned_slots = slots.withColumn("level", _range_level()).withColumn(
        "cell", slot_bins
    )
    candidates = binned_slots.join(
        hours.withColumn("cell", bin_index("period_start")),
        ["channel", "level", "cell"],
    )
    overlaps_slot = F.col("period_start").between(
        floor_time("from_ts", HOUR_MS), F.col("to_ts")
    )
    return candidates.filter(overlaps_slot).drop("level", "cell")


def _expand_to_minutes(slot_hours: DataFrame, audience: DataFrame) -> DataFrame:
    minutes = audience.withColumn(
        "period_start", floor_time("window_start", HOUR_MS)
    ).join(slot_hours, _HOUR_KEYS)
    return minutes.filter(
        F.col("window_start").between(F.col("from_ts"), F.col("to_ts"))
    )


def _low_bits_mask(n_bits: Column) -> Column:
    clipped = F.greatest(F.lit(0), F.least(n_bits, F.lit(MINUTES_PER_HOUR))).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), clipped) - 1


def run_audience_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the stored requests for a channel's audience over a range of minutes."""
    return look_up_audience(
        logs.events(spark, data_dir), logs.read(spark, data_dir, logs.AUDIENCE_REQUESTS)
    )


def run_slot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings for the requested time slots, such as programmes or advert breaks."""
    return slot_ratings(
        logs.events(spark, data_dir), logs.read(spark, data_dir, logs.AUDIENCE_REQUESTS)
    )
