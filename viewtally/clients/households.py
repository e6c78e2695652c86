"""Client-level viewing metrics. Events are pre-aggregated to minute bitmasks before joining the client table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.clients.table import device_client_mapping
from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import HOUR_MS, shift_time, utc_day
from viewtally.operators.viewing import device_minutes, explode_minutes, minute_masks
from viewtally.session import checkpoint
from viewtally.sources import logs

SILENT_AFTER_MS = 72 * HOUR_MS


def household_audience(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Count devices, distinct clients and unmatched devices per channel and minute."""
    household_keys = ["channel", "period_start", "client_id"]
    # The grouping sets produce one mask per device, plus a client-level rollup with a null `mac`.
    masks = (
        minute_masks(events)
        .join(device_client_mapping(client_log), "mac", "left")
        .groupingSets(
            [[*household_keys, "mac"], household_keys], *household_keys, "mac"
        )
        .agg(F.bit_or("minutes").alias("minutes"))
    )
    is_device = F.col("mac").isNotNull()
    has_client = F.col("client_id").isNotNull()
    return (
        explode_minutes(masks)
        .groupBy("channel", "window_start")
        .agg(
            F.count_if(is_device).alias("devices"),
            F.count_if(~is_device & has_client).alias("households"),
            F.count_if(is_device & ~has_client).alias("unmatched_devices"),
        )
    )


def viewing_profiles(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Compute each client's viewing activity, channel count and favourite channel across all their devices."""
    masks = checkpoint(
        minute_masks(events).join(device_client_mapping(client_log), "mac")
    )
    activity_stats = (
        masks.groupBy("client_id", "mac", "period_start")
        .agg(
            F.bit_or("minutes").alias("minutes"), F.max("last_seen").alias("last_seen")
        )
        .groupBy("client_id")
        .agg(
            F.count_distinct("mac").alias("n_devices"),
            F.count_distinct(utc_day("period_start")).alias("active_days"),
            device_minutes().alias("device_minutes"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    favourite_channel = F.min(F.struct(-F.col("minutes"), "channel"))["channel"]
    channel_stats = (
        masks.groupBy("client_id", "channel")
        .agg(device_minutes().alias("minutes"))
        .groupBy(*hash_prefixed_keys("client_id"))
        .agg(
            F.count("*").alias("n_channels"),
            favourite_channel.alias("favourite_channel"),
        )
    )
    return activity_stats.join(channel_stats, "client_id").select(
        "client_id",
        "n_devices",
        "n_channels",
        "active_days",
        "device_minutes",
        "favourite_channel",
        "last_seen",
    )


def silent_clients(
    events: DataFrame, client_log: DataFrame, inactivity_ms: int = SILENT_AFTER_MS
) -> DataFrame:
    """Return current clients with no device activity within `inactivity_ms` of the latest event in the log."""
    device_last_seen = checkpoint(
        events.groupBy("mac").agg(F.max("event_ts").alias("last_seen"))
    )
    max_event_ts = device_last_seen.select(F.max("last_seen")).scalar()
    return (
        device_client_mapping(client_log)
        .join(device_last_seen, "mac", "left")
        .groupBy("client_id")
        .agg(F.count("*").alias("n_devices"), F.max("last_seen").alias("last_seen"))
        .filter(
            F.col("last_seen").isNull()
            | (shift_time("last_seen", inactivity_ms) < max_event_ts)
        )
    )


def run_household_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients (households) per channel and minute."""
    return household_audience(
        logs.events(spark, data_dir), logs.clients(spark, data_dir)
    )


def run_client_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's viewing."""
    return viewing_profiles(logs.events(spark, data_dir), logs.clients(spark, data_dir))


def run_silent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients whose devices have all been inactive for three days."""
    return silent_clients(logs.events(spark, data_dir), logs.clients(spark, data_dir))
