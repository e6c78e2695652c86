"""Channel switches: two consecutive events from a device, on different channels and within a maximum time gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.time import MINUTE_MS, shift_time
from viewtally.operators.communities import communities
from viewtally.operators.dedup import EVENT_ORDER
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.operators.pagerank import pagerank
from viewtally.operators.viewing import viewing_events
from viewtally.sources import logs

MAX_SWITCH_GAP_MS = 10 * MINUTE_MS


def switches(events: DataFrame, max_gap_ms: int = MAX_SWITCH_GAP_MS) -> DataFrame:
    """Return one row per channel switch, with `mac`, `from_channel` and `to_channel`."""

    def detect_switches(df: DataFrame, order: OrderSpec) -> DataFrame:
        return (
            order.with_previous(df, "event_ts", "channel")
            .filter(F.col("previous.channel") != F.col("channel"))
            .filter(F.col("event_ts") <= shift_time("previous.event_ts", max_gap_ms))
            .select(
                "mac",
                F.col("previous.channel").alias("from_channel"),
                F.col("channel").alias("to_channel"),
            )
        )

    return apply_in_order(
        viewing_events(events).select("mac", *EVENT_ORDER, "channel"),
        ["mac"],
        EVENT_ORDER,
        detect_switches,
    )


def switch_counts(events: DataFrame) -> DataFrame:
    """Compute the switch count, distinct devices and share of outgoing switches per ordered channel pair."""
    return (
        switches(events)
        .groupBy("from_channel", "to_channel")
        .agg(F.count("*").alias("switches"), F.count_distinct("mac").alias("devices"))
        .withColumn(
            "share",
            F.col("switches")
            / F.sum("switches").over(Window.partitionBy("from_channel")),
        )
    )


def switch_graph(events: DataFrame) -> DataFrame:
    """Build the edge list of the directed channel graph, weighted by switch count."""
    return (
        switches(events)
        .groupBy("from_channel", "to_channel")
        .count()
        .toDF("source", "target", "weight")
    )


def run_channel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches for each ordered pair of channels."""
    return switch_counts(logs.events(spark, data_dir))


def run_channel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channels by PageRank on the switch graph."""
    return pagerank(switch_graph(logs.events(spark, data_dir))).withColumnRenamed(
        "node", "channel"
    )


def run_channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect channel communities in the switch graph."""
    return communities(switch_graph(logs.events(spark, data_dir))).withColumnRenamed(
        "node", "channel"
    )
