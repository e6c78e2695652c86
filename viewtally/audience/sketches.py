"""Audience estimates from mergeable sketches, whose size is bounded regardless of the device count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.audience.members import segment_members
from viewtally.functions.grouping import explode_range, hash_prefixed_keys
from viewtally.functions.time import HOUR_MS, floor_time, utc_day
from viewtally.operators.viewing import viewing_events
from viewtally.session import new_shared_path, get_parallelism
from viewtally.sources import logs
from viewtally.sources.tables import KeyedTable

# 2^14 HLL registers or Theta sketch entries give a standard error of about 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES_SCHEMA = "channel string, event_day date, devices binary"


def _device_hash() -> Column:
    # Hash first: sketches ignore empty strings, but an empty MAC address still counts as a device.
    return F.xxhash64("mac")


def estimate_audience(events: DataFrame, period_ms: int = HOUR_MS) -> DataFrame:
    """Estimate the distinct device count per channel and `period_start`."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_device_hash(), SKETCH_BITS))
    return (
        viewing_events(events)
        .withColumn("period_start", floor_time("event_ts", period_ms))
        .groupBy(*hash_prefixed_keys("channel", "period_start"))
        .agg(estimate.alias("audience_estimate"))
        .select("channel", "period_start", "audience_estimate")
    )


class ReachSketchStore:
    """Stores one HLL sketch per channel and day, which can be merged to estimate reach over any date range."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, DAILY_SKETCHES_SCHEMA, self._unite)

    @staticmethod
    def _unite(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("channel", "event_day").agg(
            F.hll_union_agg("devices").alias("devices")
        )

    def add(self, events: DataFrame) -> None:
        """Merge new or late-arriving events into the daily sketches. This operation is idempotent."""
        daily_groups = (
            viewing_events(events)
            .withColumn("event_day", utc_day("event_ts"))
            .groupBy(*hash_prefixed_keys("channel", "event_day"))
        )
        self._table.upsert(
            daily_groups.agg(
                F.hll_sketch_agg(_device_hash(), SKETCH_BITS).alias("devices")
            )
        )

    def rolling_reach(self, days: int = 7) -> DataFrame:
        """Estimate daily reach and reach over a trailing window of `days` days, per channel and stored day."""
        daily_reach = F.when(F.col("ahead") == 0, F.hll_sketch_estimate("devices"))
        window_reach = F.hll_sketch_estimate(F.hll_union_agg("devices"))
        return (
            self._table.read()
            .withColumn("ahead", explode_range(days))
            .groupBy(
                "channel", F.date_add("event_day", F.col("ahead")).alias("event_day")
            )
            .agg(
                F.max(daily_reach).alias("reach_1d"),
                window_reach.alias(f"reach_{days}d"),
            )
            .filter(F.col("reach_1d").isNotNull())
        )


def estimate_segment_reach(events: DataFrame, device_sets: DataFrame) -> DataFrame:
    """Estimate the device overlap of every segment and channel pair.

    Each segment and channel is aggregated to one Theta sketch, which avoids a device-level join.
    Channels are hashed into buckets, and each segment's sketch is replicated to every bucket.
    """
    num_buckets = get_parallelism(events.sparkSession)
    sketch = F.theta_sketch_agg(_device_hash(), SKETCH_BITS)
    channels = (
        viewing_events(events)
        .groupBy(*hash_prefixed_keys("channel"))
        .agg(sketch.alias("watching"))
    )
    segments = (
        segment_members(device_sets).groupBy("segment").agg(sketch.alias("targeted"))
    )
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("watching", "targeted")
    )
    return (
        channels.withColumn("lane", F.pmod(F.hash("channel"), F.lit(num_buckets)))
        .join(segments.withColumn("lane", explode_range(num_buckets)), "lane")
        .select("segment", "channel", overlap_estimate.alias("reach_estimate"))
    )


def run_approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per channel and hour."""
    return estimate_audience(logs.events(spark, data_dir)).withColumnRenamed(
        "period_start", "hour_start"
    )


def run_reach_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and roll them up into daily and seven-day reach."""
    sketch_store = ReachSketchStore(spark, new_shared_path(spark, "reach-summaries"))
    sketch_store.add(logs.events(spark, data_dir))
    return sketch_store.rolling_reach()


def run_approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's reach within each segment."""
    return estimate_segment_reach(
        logs.events(spark, data_dir), logs.read(spark, data_dir, logs.DEVICE_SETS)
    )
