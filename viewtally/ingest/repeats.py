"""Deduplicate a stored event log to one event per key per minute."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.dedup import first_per_window, first_per_window_unless_null
from viewtally.sources import logs


def run_dedup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event per device and channel in each one-minute window."""
    return first_per_window(
        logs.events(spark, data_dir).drop("record_key"), ["group_id", "mac"]
    )


def run_dedup_null_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event per record key in each one-minute window, keeping all events with a null key."""
    return first_per_window_unless_null(logs.events(spark, data_dir), "record_key")
