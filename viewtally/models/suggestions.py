"""Channel suggestions per device: next-channel prediction and new-channel recommendations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.behaviour.switches import switches
from viewtally.functions.time import midnight
from viewtally.operators.overlap import intersections
from viewtally.operators.ranking import recommend_new_items
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.operators.viewing import before, channel_minutes, viewing_events
from viewtally.session import checkpoint
from viewtally.sources import logs

NEXT_CHANNEL_DAY = date(2025, 3, 9)
RECOMMENDATION_DAY = date(2025, 3, 8)

# Next-channel model: weight of the per-device probability in the blended score.
DEVICE_TRANSITION_WEIGHT = 0.6
# Added to the denominator of transition probabilities so that small samples are not overweighted.
TRANSITION_SMOOTHING = 15

# Recommendation model: the equivalent smoothing for audience overlap, and the weight of global popularity.
AFFINITY_SMOOTHING = 5
POPULARITY_WEIGHT = 2


def next_channels(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Predict the `top_n` most likely next channels for each device and channel it has viewed.

    The score blends the device's destination probabilities with the global transition probabilities from
    the current channel. Only the device's past destinations and the channel's `top_n` most frequent ones
    are scored, as no other can outrank them. Channels viewed by the most devices fill any remaining ranks.
    """
    transitions = checkpoint(
        switches(events).groupBy("mac", "from_channel", "to_channel").count()
    )
    viewed = checkpoint(
        viewing_events(events)
        .select("mac", F.col("channel").alias("from_channel"))
        .distinct()
    )
    popular = (
        viewed.groupBy("from_channel")
        .count()
        .orderBy(F.desc("count"), "from_channel")
        .take(top_n + 1)
    )
    fallbacks = F.lit([row.from_channel for row in popular]).cast("array<string>")

    def build_sort_key(target: Column) -> Column:
        device_prob, global_prob = (
            F.zeroifnull(F.col(map_col)[target]) for map_col in ("own", "common")
        )
        score = (
            DEVICE_TRANSITION_WEIGHT * device_prob
            + (1 - DEVICE_TRANSITION_WEIGHT) * global_prob
        )
        return F.struct((-score).alias("negated"), target.alias("channel"))

    device_targets, global_targets = (
        F.coalesce(F.map_keys(map_col), F.array()) for map_col in ("own", "common")
    )
    ranked = F.sort_array(
        F.transform(
            F.array_union(device_targets, F.slice(global_targets, 1, top_n)),
            build_sort_key,
        )
    )["channel"]
    predictions = F.slice(
        F.array_remove(F.array_union(ranked, fallbacks), F.col("from_channel")),
        1,
        top_n,
    )
    return (
        viewed.join(_transition_probabilities(transitions, "mac", "own"), "mac", "left")
        .join(
            _transition_probabilities(transitions, "from_channel", "common"),
            "from_channel",
            "left",
        )
        .select(
            "mac",
            "from_channel",
            F.posexplode(predictions).alias("place", "to_channel"),
        )
        .withColumn("place", F.col("place") + 1)
    )


def recommendations(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend unviewed channels to each device using item-based collaborative filtering.

    A device's contribution to audience overlap is inversely proportional to the number of channels it
    has viewed. Global popularity has more influence on devices with little viewing history.
    """
    n_viewed = F.count("*").over(Window.partitionBy("mac"))
    viewed = checkpoint(channel_minutes(events).withColumn("vote", 1 / n_viewed))

    pairs = intersections(
        viewed.select("channel", "mac", "vote").toDF("set", "member", "weight")
    )
    symmetric = pairs.select(
        F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a").alias(
            "item", "candidate"
        ),
        "shared",
    )
    affinity = symmetric.select(
        "item", "candidate", _share("shared", "item", AFFINITY_SMOOTHING).alias("score")
    )
    popularity = (
        POPULARITY_WEIGHT * F.col("count") / viewed.select(F.count("*")).scalar()
    )
    popular = (
        viewed.groupBy("channel").count().select(F.lit(None), "channel", popularity)
    )

    interactions = viewed.select("mac", "channel", F.sqrt("minutes")).toDF(
        "user", "item", "weight"
    )
    return recommend_new_items(
        interactions, checkpoint(affinity.union(popular)), top_n
    ).toDF("mac", "place", "channel")


def _transition_probabilities(
    transitions: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Build a map per `key` of destination to smoothed probability, highest first. The channel count bounds its size."""
    counts = transitions.groupBy(key, "to_channel").agg(F.sum("count").alias("count"))
    targets = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "to_channel", "count"))
    )
    totals = aggregate_for_skew_join(
        counts, [key], targets=targets, total=F.sum("count") + TRANSITION_SMOOTHING
    )
    probabilities = F.transform("targets.count", lambda count: count / F.col("total"))
    return totals.select(
        key, F.map_from_arrays("targets.to_channel", probabilities).alias(output_col)
    )


def _share(value_col: str, key: str, smoothing: float) -> Column:
    return F.col(value_col) / (
        F.sum(value_col).over(Window.partitionBy(key)) + smoothing
    )


def run_next_channel(
    spark: SparkSession, data_dir: str, day: date = NEXT_CHANNEL_DAY
) -> DataFrame:
    """Predict the three channels a device is most likely to switch to, so that they can be preloaded."""
    return next_channels(before(logs.events(spark, data_dir), midnight(day)))


def run_channel_recommendations(
    spark: SparkSession, data_dir: str, day: date = RECOMMENDATION_DAY
) -> DataFrame:
    """Recommend to each device five channels that it has not viewed yet."""
    return recommendations(before(logs.events(spark, data_dir), midnight(day)))
