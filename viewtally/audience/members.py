"""Device sets stored as pipe-delimited strings, and the audiences of the segments they define."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.text import MEMBER_SEPARATOR, join_members, split_members
from viewtally.functions.time import MINUTE_MS, floor_time
from viewtally.operators.skew import split_hot_keys
from viewtally.operators.viewing import (
    explode_minutes,
    build_masks,
    viewing_events,
    viewing_days,
)
from viewtally.session import get_parallelism
from viewtally.sources import logs

_WINDOW_KEYS = ["window_start", "channel"]


def window_members(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate the devices of each channel and window into one delimited string.

    Each output row must hold an entire set. For a hot key, multiple tasks each sort and concatenate
    one range of MAC addresses, and the final step only concatenates their partial results.
    """

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        return _aggregate_members(
            explode_minutes(build_masks(df, window_ms=window_ms), window_ms),
            _WINDOW_KEYS,
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        viewers = df.select(*_WINDOW_KEYS, "mac").distinct()
        range_partitioned = viewers.repartitionByRange(
            get_parallelism(df.sparkSession), *viewers.columns
        )
        partials = _aggregate_members(
            range_partitioned.withColumn("range", F.spark_partition_id()),
            [*_WINDOW_KEYS, "range"],
        )
        sorted_members = F.sort_array(F.collect_list(F.struct("range", "members")))[
            "members"
        ]
        return partials.groupBy(_WINDOW_KEYS).agg(
            F.sum("n_members").alias("n_members"),
            F.array_join(sorted_members, MEMBER_SEPARATOR).alias("members"),
        )

    windowed = viewing_events(events).withColumn(
        "window_start", floor_time("event_ts", window_ms)
    )
    return split_hot_keys(
        windowed, _WINDOW_KEYS, aggregate_regular_keys, aggregate_hot_keys
    ).select("channel", "window_start", "n_members", "members")


def _aggregate_members(viewers: DataFrame, keys: list[str]) -> DataFrame:
    members = join_members(F.collect_list("mac"))
    return viewers.groupBy(keys).agg(
        F.count("*").alias("n_members"), members.alias("members")
    )


def explode_device_sets(device_sets: DataFrame) -> DataFrame:
    """Explode device sets into one row per set and member, without a shuffle."""
    return device_sets.select(
        "set_id", F.explode(split_members(F.col("members"))).alias("mac"), "segment"
    )


def segment_members(device_sets: DataFrame) -> DataFrame:
    """Return the (`segment`, `mac`) pairs of all sets, without deduplicating across sets."""
    return (
        explode_device_sets(device_sets)
        .filter(F.col("segment").isNotNull() & (F.col("mac") != ""))
        .drop("set_id")
    )


def segment_reach(events: DataFrame, device_sets: DataFrame) -> DataFrame:
    """Compute reach and penetration per segment, channel and day."""
    members = segment_members(device_sets).distinct()
    segment_sizes = members.groupBy("segment").agg(F.count("*").alias("segment_size"))
    segment_viewing = viewing_days(events).join(members, "mac")
    reach = segment_viewing.groupBy("segment", "channel", "event_day").agg(
        F.count("*").alias("reach")
    )
    return reach.join(segment_sizes, "segment").withColumn(
        "penetration", F.col("reach") / F.col("segment_size")
    )


def run_audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the viewing devices per channel and minute."""
    return window_members(logs.events(spark, data_dir))


def run_members_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the stored device sets into one row per member."""
    return explode_device_sets(logs.read(spark, data_dir, logs.DEVICE_SETS))


def run_segment_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's daily reach on each channel."""
    return segment_reach(
        logs.events(spark, data_dir), logs.read(spark, data_dir, logs.DEVICE_SETS)
    )
