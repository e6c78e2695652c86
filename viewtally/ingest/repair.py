"""Recover quarantined events whose channel and device can be determined unambiguously.

Three kinds of defect are repaired: payloads that are single-quoted, truncated, or wrapped in an array or
string; fields with a differently cased name or a value wrapped in an array or object; and missing channels,
which are inferred from the channel number `lcn`. A channel is not inferred if it is JSON null, which means
the set-top box was in a menu or on standby, or if its truncated prefix conflicts with the channel number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.functions import json
from viewtally.ingest.normalise import EVENT_FEED
from viewtally.operators.decoding import decode_json, evaluate_once, parse_json
from viewtally.operators.lookup import Lookup
from viewtally.sources import logs

# A channel number maps to a channel if at least this fraction of the events with both fields agree.
MIN_AGREEMENT = 0.9

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches an object up to the end of its last complete field. A number is complete only if a comma follows it.
_COMPLETE_FIELDS_PATTERN = rf"\A\s*+\{{(?:\s*+,?\s*+{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|[\w.+-]++(?=\s*,)))++"
# Captures the partial channel value when the payload is truncated inside it.
_TRUNCATED_CHANNEL_PATTERN = (
    rf'(?is){_COMPLETE_FIELDS_PATTERN}\s*+,\s*+"groupId"\s*+:\s*+(.*)'
)


def build_channel_number_lookup(
    raw_events: DataFrame, min_agreement: float = MIN_AGREEMENT
) -> Lookup:
    """Map each `lcn` to its most frequent channel, `numbered_channel`, if that channel meets `min_agreement`."""
    pairs = (
        decode_json(raw_events, ["lcn", "groupId"])
        .select("lcn.text", "groupId.text")
        .toDF("lcn", "channel")
    )
    top_channels = (
        pairs.dropna()
        .groupBy("lcn", "channel")
        .count()
        .groupBy("lcn")
        .agg(
            F.max(F.struct("count", "channel")).alias("usual"),
            F.sum("count").alias("total"),
        )
        .filter(F.col("usual.count") >= min_agreement * F.col("total"))
    )
    return Lookup(
        top_channels.select("lcn", F.col("usual.channel").alias("numbered_channel")),
        ["lcn"],
    )


def repair_events(quarantine: DataFrame, channel_lookup: Lookup) -> DataFrame:
    """Return repaired typed events with their original rejection `reason` and whether the channel was `inferred`."""
    channel_prefix = F.when(
        F.col("document").isNull(),
        F.regexp_extract("payload", _TRUNCATED_CHANNEL_PATTERN, 1),
    ).otherwise("")
    repaired = evaluate_once(
        parse_json(quarantine), mended=_repair_payload(), cut_channel=channel_prefix
    )
    reparsed = parse_json(
        repaired.drop("payload", "document").withColumnRenamed("mended", "payload")
    )
    extracted = evaluate_once(
        reparsed.withColumn("members", F.map_entries(json.members(F.col("document")))),
        **{
            column: _extract_field(name)
            for column, name in (
                ("channel", "groupId"),
                ("device", "mac"),
                ("number", "lcn"),
            )
        },
    )
    is_inferred = F.col("channel").isNull()
    mac = _variant_to_string(F.col("device"))
    lcn_channel = F.col("numbered_channel")
    matches_prefix = F.to_json(lcn_channel.cast("variant")).startswith(
        F.col("cut_channel")
    )
    channel = F.when(~is_inferred, _variant_to_string(F.col("channel"))).when(
        matches_prefix, lcn_channel
    )
    return (
        channel_lookup.join(
            extracted.withColumn("lcn", _variant_to_string(F.col("number"))), "left"
        )
        .withColumns(
            {
                "record_key": mac,
                "group_id": channel,
                "mac": mac,
                "inferred": is_inferred,
            }
        )
        .select(
            *schemas.RECORD_ID,
            "event_ts",
            "arrived_at",
            "record_key",
            "group_id",
            "mac",
            "reason",
            "inferred",
        )
        .dropna(subset=["group_id", "mac"])
    )


def _repair_payload() -> Column:
    payload = F.col("payload")
    document = F.col("document")
    root = json.root_variant(document)
    return (
        F.when(
            document.isNotNull(),
            F.coalesce(_unwrap_singleton(root), root).try_cast("string"),
        )
        .when(~payload.contains('"'), F.translate(payload, "'", '"'))
        .otherwise(
            F.concat(F.regexp_extract(payload, _COMPLETE_FIELDS_PATTERN, 0), F.lit("}"))
        )
    )


def _unwrap_singleton(value: Column) -> Column:
    """Return the only value of a single-element array or object, or null otherwise."""
    items = F.coalesce(
        value.try_cast("array<variant>"),
        F.map_values(value.try_cast("map<string, variant>")),
    )
    return F.when(F.size(items) == 1, F.get(items, 0))


def _extract_field(name: str) -> Column:
    """Look up a field case-insensitively and unwrap its value. Return null if it is missing."""
    matches = F.filter("members", lambda entry: entry["key"].rlike(rf"(?i)\A{name}\z"))
    value = F.try_element_at(matches, F.lit(-1))["value"]
    return F.coalesce(_unwrap_singleton(value), value)


def _variant_to_string(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def run_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover typed events from the raw events rejected by the normalise job."""
    raw = logs.read(spark, data_dir, logs.RAW_EVENTS)
    return repair_events(
        EVENT_FEED.rejected(EVENT_FEED.decode(raw)), build_channel_number_lookup(raw)
    )
