"""Reports on events and devices dropped by enrichment, including MAC address format mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.clients.table import client_table, latest_records
from viewtally.functions.text import normalise_mac
from viewtally.functions.time import HOUR_MS, floor_time
from viewtally.operators.dedup import records
from viewtally.operators.lookup import Lookup
from viewtally.sources import logs


def _known_devices(client_log: DataFrame) -> DataFrame:
    return (
        latest_records(client_log)
        .select("record_key", F.col("client").isNull())
        .toDF("mac", "deleted")
    )


def _unmatched_reason() -> Column:
    """Return why a row left-joined to `_known_devices` has no current client record, or null if it has one."""
    return F.when(F.col("deleted"), "deleted").when(
        F.col("deleted").isNull(), "unknown"
    )


def enrich_coverage(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Count the rows that enrichment matches or drops per hour, by reason. The counts sum to `n_rows`."""
    hour_start = floor_time("event_ts", HOUR_MS).alias("hour_start")
    has_null_key = F.col("record_key").isNull().alias("keyless")
    outcome = (
        F.when(F.col("mac").isNull(), "no_address")
        .when(F.col("keyless"), "no_key")
        .otherwise(F.coalesce(_unmatched_reason(), F.lit("matched")))
    )
    outcome_counts = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(name)
        for name in ("matched", "no_address", "no_key", "deleted", "unknown")
    ]
    return (
        events.groupBy(hour_start, "mac", has_null_key)
        .count()
        .join(_known_devices(client_log), "mac", "left")
        .withColumn("outcome", outcome)
        .groupBy("hour_start")
        .agg(F.sum("count").alias("n_rows"), *outcome_counts)
        .withColumn("coverage", F.col("matched") / F.col("n_rows"))
    )


def unmatched_devices(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Return devices with no current client record, with the reason, event count and first and last event times.

    The lookup runs first, so only the few unmatched events are shuffled for deduplication.
    """
    joined = Lookup(_known_devices(client_log), ["mac"]).join(
        events.filter(F.col("mac").isNotNull()), "left"
    )
    unmatched_events = joined.withColumn("reason", _unmatched_reason()).filter(
        F.col("reason").isNotNull()
    )
    return (
        records(unmatched_events, "mac", "reason", "event_ts")
        .groupBy("mac", "reason")
        .agg(
            F.count("*").alias("n_events"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def find_mac_format_mismatches(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Return unmatched devices that would match a client if MAC address case and separators were ignored."""
    canonical_mac = normalise_mac(F.col("mac")).alias("canonical_mac")
    first_candidate = F.min(F.struct("mac", "client.client_id"))
    candidates = (
        client_table(client_log)
        .groupBy(canonical_mac)
        .agg(first_candidate.alias("first"), F.count("*").alias("n_candidates"))
        .select(
            "canonical_mac",
            F.col("first.mac").alias("matched_key"),
            "first.client_id",
            "n_candidates",
        )
    )
    return (
        unmatched_devices(events, client_log)
        .select("mac", canonical_mac, "n_events")
        .join(candidates, "canonical_mac")
        .select(
            "mac",
            "canonical_mac",
            "matched_key",
            "client_id",
            "n_candidates",
            "n_events",
        )
    )


def run_enrich_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly client match rate and unmatched event counts by reason."""
    return enrich_coverage(logs.events(spark, data_dir), logs.clients(spark, data_dir))


def run_unmatched_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices that have no entry in the client table."""
    return unmatched_devices(
        logs.events(spark, data_dir), logs.clients(spark, data_dir)
    )


def run_mac_spelling_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that are unmatched only because of MAC address formatting."""
    return find_mac_format_mismatches(
        logs.events(spark, data_dir), logs.clients(spark, data_dir)
    )
