"""Enrich each viewing event with its device's client, either current or as of the event time.

By default, the event's `mac` is joined to the client record's key; callers can choose another lookup key.
The default join ignores the event's own record key and the MAC address inside the client record.
"""

import string
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally import schemas
from viewtally.clients.table import (
    client_table,
    keyed,
    start_client_upserts,
    open_client_table,
)
from viewtally.functions.time import MINUTE_MS
from viewtally.operators.as_of import as_of_join
from viewtally.operators.dedup import LOG_ORDER
from viewtally.operators.lookup import Lookup
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset, create_output_dataset
from viewtally.sources.framed import AvroDataset, hex_encode_messages
from viewtally.sources.tables import KeyedTable
from viewtally.streaming.replay import replay_unordered
from viewtally.streaming.runner import RunConfig

Columns = Sequence[Column | str]


def load_clients(client_log: DataFrame, compacted: bool = False) -> Lookup:
    return Lookup(
        client_table(client_log, compacted).withColumnRenamed("mac", "lookup_key"),
        ["lookup_key"],
    )


def enrich(
    events: DataFrame,
    clients: Lookup,
    key: Column | str = "mac",
    columns: Columns | None = None,
) -> DataFrame:
    """Inner-join batch or streaming events to `clients` on `key`, dropping events with a null record key.

    `columns` selects the output from the event's columns, `lookup_key` and `client`.
    """
    key = F.col(key) if isinstance(key, str) else key
    joined = clients.join(
        filter_joinable_events(events, key).withColumn("lookup_key", key.cast("string"))
    )
    return joined.select(*(columns or default_output_columns()))


def filter_joinable_events(events: DataFrame, key: Column | str) -> DataFrame:
    return events.filter(F.isnotnull("record_key") & F.isnotnull(key))


def default_output_columns() -> list[Column | str]:
    """Return the enriched event columns: record ID, timestamps, record key, both MAC addresses and client ID."""
    aliases = {
        "clientmac": "client.mac",
        "iptvmac": "mac",
        "clientid": "client.client_id",
    }
    envelope_cols = [*schemas.RECORD_ID, "event_ts", "arrived_at", "record_key"]
    return [
        *envelope_cols,
        *[F.col(source).alias(name) for name, source in aliases.items()],
    ]


def start_enrich(
    events: DataFrame,
    client_log: DataFrame,
    table: KeyedTable,
    output: Dataset,
    run_config: RunConfig,
    refresh_ms: int = MINUTE_MS,
    key: Column | str = "mac",
    columns: Columns | None = None,
) -> StreamingQuery:
    """Start a streaming query that enriches `events` from the stored client `table`.

    New records from the `client_log` stream are upserted into the table before the first event, and again
    every `refresh_ms`. The table is reloaded only if it has changed.
    """
    upsert_config = replace(
        run_config, checkpoint=f"{run_config.checkpoint}-clients", interval=None
    )
    clients, version, refreshed_at = None, None, 0.0

    def refresh_clients() -> None:
        nonlocal clients, version, refreshed_at
        start_client_upserts(client_log, table, upsert_config).awaitTermination()
        if clients is None or table.version() != version:
            clients, version = (
                load_clients(table.read(), compacted=True),
                table.version(),
            )
        refreshed_at = time.monotonic()

    def enrich_batch(batch: DataFrame) -> DataFrame:
        if (time.monotonic() - refreshed_at) * 1000 >= refresh_ms:
            refresh_clients()
        return enrich(batch, clients, key, columns)

    refresh_clients()
    return run_config.append(events, output, enrich_batch)


def union_logs(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Union the event and client logs, adding an `is_event` flag to distinguish them."""
    clients = keyed(client_log).withColumn("is_event", F.lit(False))
    return events.withColumn("is_event", F.lit(True)).unionByName(
        clients, allowMissingColumns=True
    )


def join_client_as_of_event(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Join each event record to its client as of `event_ts`, with status 'matched', 'deleted' or 'unknown'."""
    record = F.struct(
        "event_ts",
        *LOG_ORDER,
        F.col("client").isNull().alias("deleted"),
        "client.client_id",
    )
    client_records = keyed(client_log).select(
        F.col("record_key").alias("mac"), "event_ts", record.alias("record")
    )
    device_events = events.filter(F.col("mac").isNotNull()).select(
        *schemas.RECORD_ID, "event_ts", "mac"
    )
    status = (
        F.when(F.col("record").isNull(), "unknown")
        .when(F.col("record.deleted"), "deleted")
        .otherwise("matched")
    )
    joined = as_of_join(
        device_events, client_records, "mac", "event_ts", "record", distinct=True
    )
    return joined.select(
        *device_events.columns, status.alias("status"), "record.client_id"
    )


def run_event_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the viewing event stream from the fully loaded client table."""
    output = create_output_dataset(spark, "enriched-events", schemas.ENRICHED_EVENTS)
    table = open_client_table(spark, new_shared_path(spark, "client-table"))
    client_log = (
        logs.dataset(data_dir, logs.CLIENTS).in_portions(spark).read_stream(spark)
    )
    events = logs.dataset(data_dir, logs.EVENTS).without("group_id")
    replay_unordered(
        spark,
        events,
        lambda stream, run_config: start_enrich(
            stream, client_log, table, output, run_config
        ),
    )
    return output.read(spark).drop("arrived_at")


def run_enriched_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched events as framed Avro messages and return them hex-encoded."""
    messages = create_output_dataset(spark, "enriched-messages", schemas.AVRO_LOG)
    enriched = enrich(
        logs.events(spark, data_dir), load_clients(logs.clients(spark, data_dir))
    )
    AvroDataset(messages, schemas.ENRICHED_EVENTS, schemas.ENRICHED_SCHEMA_ID).append(
        enriched
    )
    return hex_encode_messages(messages.read(spark))


def run_enrich_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events by normalised MAC address: lowercased, spaces removed and hyphens replaced with colons."""
    normalised_mac = F.translate(
        "mac", f"{string.ascii_uppercase}- ", f"{string.ascii_lowercase}:"
    )
    mac_matches = F.col("client.mac").eqNullSafe(F.col("mac")).alias("mac_agrees")
    event_cols = [
        *schemas.RECORD_ID,
        "event_ts",
        "mac",
        "lookup_key",
        F.col("group_id").alias("channel"),
    ]
    clients = load_clients(logs.clients(spark, data_dir))
    return enrich(
        logs.events(spark, data_dir),
        clients,
        normalised_mac,
        [*event_cols, "client.client_id", mac_matches],
    )


def run_enrich_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each historical event to its device's client as of the event time."""
    return join_client_as_of_event(
        logs.events(spark, data_dir), logs.clients(spark, data_dir)
    )
