"""Detect MAC addresses that distort audience counts: heavy hitters and devices with near-duplicate viewing."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.time import utc_day
from viewtally.operators.similarity import (
    candidate_pairs,
    many_to_many_join,
    minhash_signatures,
)
from viewtally.operators.skew import split_hot_keys, aggregate_for_skew_join
from viewtally.operators.viewing import explode_minutes, minute_masks
from viewtally.session import checkpoint
from viewtally.sources import logs

HEAVY_SHARE = Fraction(1, 200)
MIRROR_SIMILARITY = 0.6
MIRROR_MIN_MINUTES = 20


def heavy_devices(events: DataFrame, min_share: Fraction = HEAVY_SHARE) -> DataFrame:
    """Return the MAC addresses with at least `min_share` of each day's rows.

    Counts are exact and are partially aggregated before the shuffle.
    """
    device_counts = (
        events.filter(F.col("mac").isNotNull())
        .groupBy(utc_day("event_ts").alias("event_day"), "mac")
        .agg(F.count("*").alias("rows_estimate"))
    )
    daily_totals = device_counts.groupBy("event_day").agg(
        F.sum("rows_estimate").alias("day_rows")
    )
    is_heavy_hitter = (
        F.col("rows_estimate") * min_share.denominator
        >= F.col("day_rows") * min_share.numerator
    )
    # Broadcast the totals (one row per day); shuffling by day would put all of a day's devices in one task.
    return device_counts.join(F.broadcast(daily_totals), "event_day").filter(
        is_heavy_hitter
    )


def mirrored_devices(
    events: DataFrame, min_minutes: int = MIRROR_MIN_MINUTES
) -> DataFrame:
    """Return device pairs whose sets of viewed (channel, minute) have a Jaccard similarity of at least 0.6.

    MinHash generates candidate pairs and misses about 2% of those right at the threshold; every candidate
    is then verified exactly. Devices with identical sets are compared through one representative, their `leader`.
    """
    masks = checkpoint(minute_masks(events).drop("last_seen"))
    # For hot keys (MAC addresses shared by many devices), compute partial signatures without repartitioning.
    signatures = split_hot_keys(
        masks,
        ["mac"],
        usual=lambda df: _mask_signatures(df.repartition("mac")),
        hot=_mask_signatures,
    )
    eligible = checkpoint(signatures.filter(F.col("size") >= min_minutes))
    groups = aggregate_for_skew_join(
        eligible, ["size", "fingerprint"], leader=F.min("owner"), copies=F.count("*")
    )
    members = checkpoint(
        eligible.join(groups, ["size", "fingerprint"]).drop("fingerprint")
    )
    leaders = members.filter(F.col("owner") == F.col("leader"))

    scored = _measure_overlap(
        candidate_pairs(leaders, _mask_elements(masks), MIRROR_SIMILARITY), masks
    )
    identical = leaders.filter(F.col("copies") > 1).select(
        "owner", "leader", "size", F.lit(1.0)
    )
    return _expand_to_member_pairs(
        scored.filter(F.col("jaccard") >= MIRROR_SIMILARITY).union(identical), members
    )


def _mask_elements(masks: DataFrame) -> DataFrame:
    element = F.xxhash64("channel", "window_start").alias("element")
    return explode_minutes(masks).select(F.col("mac").alias("owner"), element)


def _mask_signatures(masks: DataFrame) -> DataFrame:
    return minhash_signatures(_mask_elements(masks))


def _measure_overlap(candidates: DataFrame, masks: DataFrame) -> DataFrame:
    period_keys = ["channel", "period_start"]
    overlap = F.col("shared_minutes")

    def alias_masks(side: str) -> DataFrame:
        return masks.select(
            F.col("mac").alias(side),
            *period_keys,
            F.col("minutes").alias(f"minutes_{side}"),
        )

    return (
        candidates.join(alias_masks("a"), "a")
        .join(alias_masks("b"), ["b", *period_keys])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(
            F.sum(F.bit_count(F.col("minutes_a").bitwiseAND(F.col("minutes_b")))).alias(
                "shared_minutes"
            )
        )
        .select(
            "a",
            "b",
            overlap,
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("jaccard"),
        )
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of group leaders into pairs of the devices they represent."""
    membership = members.select("leader", "owner")
    left = F.col("one")
    right = F.col("other")
    return (
        many_to_many_join(
            pairs.join(membership.toDF("a", "one"), "a"),
            membership.toDF("b", "other"),
            "b",
        )
        .filter((F.col("a") != F.col("b")) | (left < right))
        .select(
            F.least(left, right).alias("mac_a"),
            F.greatest(left, right).alias("mac_b"),
            "shared_minutes",
            "jaccard",
        )
    )


def run_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter MAC addresses in the event log, such as a factory default."""
    return heavy_devices(logs.events(spark, data_dir))


def run_mirrored_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices tuned to the same channels during the same minutes."""
    return mirrored_devices(logs.events(spark, data_dir))
