"""Reach metrics: the number of distinct devices that watched a channel or a selection of channel hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.time import HOUR_MS, period_index, period_start
from viewtally.operators.overlap import intersections
from viewtally.operators.viewing import viewing_events, viewing_days
from viewtally.session import checkpoint, get_parallelism
from viewtally.sources import logs


def cumulative_reach(events: DataFrame) -> DataFrame:
    """Compute daily, new and cumulative reach per channel for each day in the log since the channel first appeared."""
    first_day = F.min("event_day").over(Window.partitionBy("channel", "mac"))
    daily_counts = checkpoint(
        viewing_days(events)
        .withColumn("is_new", F.col("event_day") == first_day)
        .groupBy("channel", "event_day")
        .agg(
            F.count("*").alias("daily_reach"), F.count_if("is_new").alias("new_devices")
        )
    )
    calendar = daily_counts.select(F.collect_set("event_day")).scalar()
    channel_days = (
        daily_counts.groupBy("channel")
        .agg(F.min("event_day").alias("first_day"))
        .withColumn("calendar", calendar)
        .select("channel", "first_day", F.explode("calendar").alias("event_day"))
        .filter(F.col("event_day") >= F.col("first_day"))
        .drop("first_day")
    )
    cumulative_window = Window.partitionBy("channel").orderBy("event_day")
    filled = channel_days.join(daily_counts, ["channel", "event_day"], "left").fillna(0)
    return filled.withColumn(
        "cumulative_reach", F.sum("new_devices").over(cumulative_window)
    )


def reach_frequency(events: DataFrame) -> DataFrame:
    """Count the devices that watched each channel on exactly, and on at least, `days_watched` days."""
    device_frequency = (
        viewing_days(events)
        .groupBy("mac", "channel")
        .agg(F.count("*").cast("int").alias("days_watched"))
        .withColumn("exclusive", F.count("*").over(Window.partitionBy("mac")) == 1)
    )
    counts = device_frequency.groupBy("channel", "days_watched").agg(
        F.count("*").alias("devices"),
        F.count_if("exclusive").alias("exclusive_devices"),
    )
    cumulative_devices = F.sum("devices").over(
        Window.partitionBy("channel").orderBy(F.desc("days_watched"))
    )
    return counts.select(
        "channel",
        "days_watched",
        "devices",
        cumulative_devices.alias("devices_at_least"),
        "exclusive_devices",
    )


def channel_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared device count and Jaccard similarity for each pair of channels with a device in common."""
    viewers = checkpoint(viewing_events(events).select("channel", "mac").distinct())
    reach = viewers.groupBy("channel").count()
    shared = F.col("shared")
    return (
        intersections(viewers.toDF("set", "member").withColumn("weight", F.lit(1)))
        .select(
            F.col("set_a").alias("channel_a"),
            F.col("set_b").alias("channel_b"),
            shared.cast("bigint"),
        )
        .join(reach.toDF("channel_a", "reach_a"), "channel_a")
        .join(reach.toDF("channel_b", "reach_b"), "channel_b")
        .select("channel_a", "channel_b", "shared", "reach_a", "reach_b")
        .withColumn("jaccard", shared / (F.col("reach_a") + F.col("reach_b") - shared))
    )


def plan_reach(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Greedily select channel hours, choosing the one with the highest incremental reach at each step.

    The audiences are cached and partitioned by device, so excluding devices already reached is
    partition-local and each step shuffles only one count per slot.
    """
    spark = events.sparkSession
    slot_viewers = (
        viewing_events(events)
        .select("mac", "channel", period_index("event_ts", HOUR_MS).alias("hour"))
        .distinct()
    )
    slot_viewers = (
        slot_viewers.repartition(get_parallelism(spark), "mac")
        .sortWithinPartitions("mac")
        .persist()
    )
    selected_slots = []
    is_selected = F.lit(False)
    total_reach = 0
    try:
        for step in range(1, max_steps + 1):
            reached_devices = (
                slot_viewers.filter(is_selected)
                .select("mac")
                .distinct()
                .withColumn("reached", F.lit(True))
            )
            best_slot = (
                slot_viewers.join(reached_devices, "mac", "left")
                .groupBy("channel", "hour")
                .agg(
                    F.count("*").alias("slot_reach"),
                    F.count_if(F.col("reached").isNull()).alias("new_devices"),
                )
                .orderBy(F.desc("new_devices"), "hour", "channel")
                .first()
            )
            if best_slot is None or best_slot.new_devices == 0:
                break
            total_reach += best_slot.new_devices
            selected_slots.append((step, *best_slot, total_reach))
            is_selected |= (F.col("channel") == best_slot.channel) & (
                F.col("hour") == best_slot.hour
            )
    finally:
        slot_viewers.unpersist()
    schema = "step int, channel string, hour bigint, slot_reach bigint, new_devices bigint, total_reach bigint"
    plan = spark.createDataFrame(selected_slots, schema)
    return plan.withColumn(
        "hour", period_start(F.col("hour"), HOUR_MS)
    ).withColumnRenamed("hour", "hour_start")


def run_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's cumulative reach by day."""
    return cumulative_reach(logs.events(spark, data_dir))


def run_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's distribution of devices by number of days watched."""
    return reach_frequency(logs.events(spark, data_dir))


def run_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the audience overlap for each pair of channels."""
    return channel_overlap(logs.events(spark, data_dir))


def run_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten channel hours to maximize combined reach."""
    return plan_reach(logs.events(spark, data_dir))
