"""Profile the raw JSON feeds and identify the firmware versions that send invalid records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.json import json_type, members
from viewtally.operators.decoding import (
    decode_json,
    is_json_object,
    json_error_reason,
    parse_json,
)
from viewtally.operators.dedup import EVENT_ORDER, records
from viewtally.schemas import RECORD_ID
from viewtally.session import checkpoint
from viewtally.sources import logs


def member_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return record counts and first and last seen times per feed, top-level field and JSON type.

    Records are pre-aggregated by shape (their list of fields and types) before the shapes are exploded.
    """
    tagged = [
        df.select(F.lit(name).alias("source"), *RECORD_ID, "event_ts", "payload")
        for name, df in feeds.items()
    ]
    # A variant's schema prefix identifies its JSON type; the full schema would only add more distinct shapes.
    field_types = F.transform_values(
        members(F.col("document")), lambda _, v: F.schema_of_variant(v).substr(1, 7)
    )
    json_objects = parse_json(reduce(DataFrame.union, tagged).distinct()).filter(
        is_json_object()
    )
    shape_counts = checkpoint(
        json_objects.groupBy("source", F.map_entries(field_types).alias("shape")).agg(
            F.count("*").alias("n_records"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    totals = shape_counts.groupBy("source").agg(F.sum("n_records").alias("total"))
    return (
        shape_counts.select("*", F.inline("shape").alias("member", "kind"))
        .groupBy("source", "member", json_type(F.col("kind")).alias("json_type"))
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(totals, "source")
        .withColumn("share", F.col("n_records") / F.col("total"))
        .select(
            "source",
            "member",
            "json_type",
            "n_records",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def string_member(name: str) -> Column:
    """Return the value of a `decode_json` field if it is a JSON string, otherwise null."""
    return F.when(F.col(name)["type"] == "string", F.col(name)["text"])


def firmware_census(raw_events: DataFrame) -> DataFrame:
    """Count records, undecodable records, all-time devices and current devices per model and firmware."""
    json_objects = (
        decode_json(raw_events, ["groupId", "mac", "shw", "sfw"])
        .filter(is_json_object())
        .withColumns(
            {
                "model": string_member("shw"),
                "firmware": string_member("sfw"),
                "device": string_member("mac"),
                "rejected": json_error_reason(["groupId", "mac"]).isNotNull(),
            }
        )
    )
    device, latest = F.col("device"), F.col("latest")
    device_stats = (
        records(json_objects, "event_ts", "model", "firmware", "device", "rejected")
        .groupBy(*hash_prefixed_keys("model", "firmware", "device"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("rejected").alias("n_rejected"),
            F.max(F.struct(*EVENT_ORDER)).alias("latest"),
        )
        .withColumn(
            "current",
            device.isNotNull()
            & (latest == F.max(latest).over(Window.partitionBy(device))),
        )
    )
    return device_stats.groupBy("model", "firmware").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_rejected").alias("n_rejected"),
        F.count(device).alias("n_devices"),
        F.count_if("current").alias("n_current"),
    )


def run_payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of both raw feeds to detect schema drift."""
    return member_profile(
        {
            name: logs.read(spark, data_dir, name)
            for name in (logs.RAW_EVENTS, logs.RAW_CLIENTS)
        }
    )


def run_firmware_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices and undecodable events per model and firmware."""
    return firmware_census(logs.read(spark, data_dir, logs.RAW_EVENTS))
