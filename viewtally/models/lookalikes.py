"""Predict audience segment membership for new devices from the channels they watch."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.audience.members import segment_members
from viewtally.functions.grouping import explode_range
from viewtally.functions.time import timestamp_literal, midnight
from viewtally.operators.lookup import Lookup
from viewtally.operators.viewing import channel_minutes, viewing_events
from viewtally.session import checkpoint, get_parallelism
from viewtally.sources import logs

NEW_FROM_DAY = date(2025, 3, 6)
# Pseudocount added to each channel's audience at the overall segment mix, so a few viewers cannot skew its shares.
SMOOTHING = 2.0
# Round for reproducibility: the last digits of a floating-point sum depend on task completion order.
SCORE_DIGITS = 9


def lookalike_scores(
    events: DataFrame, device_sets: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute a `score` from 0 to 1 for each new device and each `segment` that contains a known device.

    Devices first seen at or after `cutoff` are new; the rest are known. Known devices determine each
    segment's share of each channel's audience. A new device's score is the mean of those shares over its
    channels, weighted by the square root of its minutes on each. Only known devices' memberships are used.
    """
    devices = (
        viewing_events(events).groupBy("mac").agg(F.min("event_ts").alias("first_seen"))
    )
    interest = F.sqrt(
        F.col("minutes") / F.sum("minutes").over(Window.partitionBy("mac"))
    )
    profiles = checkpoint(
        channel_minutes(events).withColumn("interest", interest).join(devices, "mac")
    )
    is_new = F.col("first_seen") >= timestamp_literal(cutoff)
    known_profiles = profiles.filter(~is_new)
    new_profiles = profiles.filter(is_new)

    members = checkpoint(
        segment_members(device_sets).distinct().join(known_profiles, "mac", "left_semi")
    )
    n_known = known_profiles.select(F.count_distinct("mac")).scalar()
    segment_priors = members.groupBy("segment").agg(
        (F.count("*") / n_known).alias("share")
    )
    audiences = known_profiles.groupBy("channel").agg(
        F.sum("interest").alias("audience")
    )
    segment_audiences = (
        known_profiles.join(members, "mac")
        .groupBy("channel", "segment")
        .agg(F.sum("interest").alias("members"))
    )

    # The smoothed share is (members + SMOOTHING * segment prior) / (audience + SMOOTHING). The first term is
    # non-zero only for channels where the segment has viewers, and the second needs just one sum per device.
    weight = F.col("interest") / F.sum("interest").over(Window.partitionBy("mac"))
    weighted = Lookup(audiences, ["channel"]).join(
        new_profiles.withColumn("weight", weight), "left"
    )
    weighted = weighted.withColumn(
        "weight", F.col("weight") / (F.zeroifnull("audience") + SMOOTHING)
    )
    observed = (
        Lookup(segment_audiences, ["channel"])
        .join(weighted)
        .groupBy("mac", "segment")
        .agg(F.sum(F.col("weight") * F.col("members")).alias("observed"))
    )
    n_buckets = get_parallelism(events.sparkSession)
    score = F.zeroifnull("observed") + SMOOTHING * F.col("weight") * F.col("share")
    return (
        weighted.groupBy("mac", "first_seen")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("lane", F.pmod(F.hash("mac"), F.lit(n_buckets)))
        .join(segment_priors.withColumn("lane", explode_range(n_buckets)), "lane")
        .join(observed, ["mac", "segment"], "left")
        .select(
            "segment", "mac", "first_seen", F.round(score, SCORE_DIGITS).alias("score")
        )
    )


def run_segment_lookalikes(
    spark: SparkSession, data_dir: str, day: date = NEW_FROM_DAY
) -> DataFrame:
    """Score new devices for each audience segment."""
    return lookalike_scores(
        logs.events(spark, data_dir),
        logs.read(spark, data_dir, logs.DEVICE_SETS),
        midnight(day),
    )
