"""Decode viewing events from their framed Avro wire format."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.decoding import decode_avro
from viewtally.schemas import EVENT_SCHEMA_ID
from viewtally.sources import logs


def decode_events(messages: DataFrame, schema_id: int = EVENT_SCHEMA_ID) -> DataFrame:
    """Decode a batch or streaming DataFrame into typed events with a `status` column."""
    return decode_avro(messages, schema_id, ["group_id", "mac"]).drop("payload")


def run_avro_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro feed, flagging messages that cannot be decoded."""
    return decode_events(logs.read(spark, data_dir, logs.AVRO_EVENTS)).drop(
        "arrived_at"
    )
