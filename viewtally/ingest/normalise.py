"""Normalise the raw JSON feeds into typed records and quarantine records that cannot be decoded."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally import schemas
from viewtally.operators.decoding import decode_json, json_error_reason
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset, create_output_dataset
from viewtally.sources.tables import conform_to_schema
from viewtally.streaming.runner import RunConfig, create_run_config


class UndecodableRecordError(ValueError):
    """Raised in strict mode for the first record of a batch that cannot be decoded."""


@dataclass(frozen=True)
class Feed:
    """A JSON feed definition. `members` maps required fields, in validation order, to output columns."""

    name: str
    members: Mapping[str, str]
    typed_schema: str

    def decode(self, raw: DataFrame) -> DataFrame:
        """Add a column per required field and a rejection `reason`, which is null for valid rows."""
        return decode_json(raw, list(self.members)).select(
            *raw.columns,
            *[
                F.col(field)["text"].alias(column)
                for field, column in self.members.items()
            ],
            json_error_reason(list(self.members)).alias("reason"),
        )

    def accepted(self, decoded: DataFrame) -> DataFrame:
        """Return valid rows as typed records. Events are keyed by device; client records keep the incoming key."""
        valid = decoded.filter(F.col("reason").isNull())
        if self.typed_schema == schemas.EVENTS:
            return conform_to_schema(
                valid.withColumn("record_key", F.col("mac")), self.typed_schema
            )
        return conform_to_schema(
            valid.withColumn("client", F.struct(*self.members.values())),
            self.typed_schema,
        )

    def rejected(self, decoded: DataFrame) -> DataFrame:
        """Return invalid rows as quarantine records, with everything needed to repair and replay them."""
        invalid = decoded.filter(F.col("reason").isNotNull())
        return conform_to_schema(
            invalid.withColumn("source", F.lit(self.name)), schemas.QUARANTINE
        )


EVENT_FEED = Feed(
    logs.RAW_EVENTS, {"groupId": "group_id", "mac": "mac"}, schemas.EVENTS
)
CLIENT_FEED = Feed(
    logs.RAW_CLIENTS, {"clientId": "client_id", "mac": "mac"}, schemas.CLIENTS
)


def start_normalise(
    feed: Feed,
    raw: DataFrame,
    output: Dataset,
    quarantine: Dataset | None,
    config: RunConfig,
) -> StreamingQuery:
    """Start a query that decodes `raw` once, writing valid records to `output` and invalid ones to `quarantine`.

    If `quarantine` is None, the job runs in strict mode: an invalid record fails the query before
    any of its micro-batch is written.
    """
    for sink in filter(None, [output, quarantine]):
        sink.create(raw.sparkSession)

    def write_batch(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            if quarantine is None:
                _raise_if_rejected(feed.rejected(batch))
            else:
                quarantine.append(feed.rejected(batch), label)
            output.append(feed.accepted(batch), label)
        finally:
            batch.unpersist()

    # Only rejected rows need their payload, so null it out for valid rows before the batch is cached.
    decoded = feed.decode(raw).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return config.each_batch(decoded, write_batch)


def _raise_if_rejected(rejected: DataFrame) -> None:
    row = (
        rejected.select("source", *schemas.RECORD_ID, "reason")
        .orderBy(*schemas.RECORD_ID)
        .first()
    )
    if row:
        raise UndecodableRecordError(
            f"{row.source}, partition {row.log_partition}, offset {row.log_offset}: {row.reason}"
        )


def _normalise(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    output = create_output_dataset(spark, f"{feed.name}-typed", feed.typed_schema)
    quarantine = create_output_dataset(
        spark, f"{feed.name}-quarantine", schemas.QUARANTINE
    )
    raw = logs.dataset(data_dir, feed.name).in_portions(spark).read_stream(spark)
    start_normalise(
        feed, raw, output, quarantine, create_run_config(spark, feed.name)
    ).awaitTermination()
    return output.read(spark)


def run_event_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw viewing events into typed events keyed by device."""
    return _normalise(spark, data_dir, EVENT_FEED).drop("arrived_at")


def run_client_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw client records into typed records, preserving the incoming key."""
    return _normalise(spark, data_dir, CLIENT_FEED).select(
        *schemas.RECORD_ID, "event_ts", "record_key", "client.*"
    )


def run_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every undecodable record from both raw feeds, with its rejection reason."""
    rejected_events, rejected_clients = (
        feed.rejected(feed.decode(logs.read(spark, data_dir, feed.name)))
        for feed in (EVENT_FEED, CLIENT_FEED)
    )
    quarantine = create_output_dataset(spark, "quarantine", schemas.QUARANTINE)
    quarantine.append(rejected_events.unionByName(rejected_clients))
    return quarantine.read(spark).select(
        "source", *schemas.RECORD_ID, "reason", "payload"
    )
