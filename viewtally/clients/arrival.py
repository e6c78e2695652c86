"""Enrich events with client records using a stream-stream as-of join on arrival time.

Both streams are ordered by arrival time, but either may lag and batch boundaries are arbitrary. Each event
or client record is therefore buffered until the other stream has passed its arrival time. Only then is a
client record upserted into the client table, which holds all the historical state that later events need.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally import schemas
from viewtally.clients.enrich import (
    union_logs,
    filter_joinable_events,
    default_output_columns,
)
from viewtally.clients.table import keyed, open_client_table
from viewtally.functions.time import HOUR_MS
from viewtally.operators.as_of import as_of_join
from viewtally.operators.dedup import LOG_ORDER
from viewtally.session import checkpoint, new_shared_path
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset, create_output_dataset
from viewtally.sources.framed import AvroDataset, message_hex
from viewtally.sources.tables import SnapshotTable, conform_to_schema
from viewtally.streaming.replay import replay
from viewtally.streaming.runner import RunConfig

# Extra time to buffer client records, to allow for out-of-order events.
MAX_OUT_OF_ORDER_MS = HOUR_MS

_PENDING_SCHEMA = f"{schemas.CLIENTS}, mac string, is_event boolean"
_MIN_TIMESTAMP_US = -(2**62)


@dataclass(frozen=True)
class _StreamProgress:
    """The last processed batch, each stream's latest arrival time in microseconds, and a flush-in-progress flag."""

    label: str = ""
    events: int = _MIN_TIMESTAMP_US
    clients: int = _MIN_TIMESTAMP_US
    flushing: bool = False


def enrich_at_arrival(events: DataFrame, client_log: DataFrame) -> DataFrame:
    """Enrich each event with the latest client record as of the event's arrival time."""
    record = F.struct(*LOG_ORDER, "client").alias("record")
    client_records = keyed(client_log).select(
        F.col("record_key").alias("mac"), "arrived_at", record
    )
    joined = as_of_join(
        filter_joinable_events(events, "mac"),
        client_records,
        "mac",
        "arrived_at",
        "record",
    )
    return (
        joined.withColumn("client", F.col("record.client"))
        .filter(F.isnotnull("client"))
        .select(default_output_columns())
    )


class ArrivalEnrichment:
    """Maintains a client `table` and a row buffer under `location`, and appends enriched events to `output`.

    Events stay buffered while the client stream is idle. If `max_lag_ms` is set, they are emitted once the
    event stream has advanced that far past them, so client records that lag by more are not applied to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output: Dataset,
        max_lag_ms: int | None = None,
    ):
        self.table = open_client_table(spark, f"{location}/clients")
        self._waiting = SnapshotTable(spark, f"{location}/waiting", _PENDING_SCHEMA)
        self._output = output
        self._max_lag_ms = max_lag_ms
        output.create(spark)

    def start(
        self, events: DataFrame, client_log: DataFrame, run_config: RunConfig
    ) -> StreamingQuery:
        return run_config.each_batch(
            conform_to_schema(
                union_logs(filter_joinable_events(events, "mac"), client_log),
                _PENDING_SCHEMA,
            ),
            self._add,
        )

    def flush(self) -> None:
        """Enrich and emit the buffered events. Call this between runs, once the client stream is fully consumed."""
        progress = self._position()
        is_event = F.col("is_event")
        if not progress.flushing:
            if self._waiting.read().filter(is_event).isEmpty():
                return
            # Persist the flag first, so that a failed flush is completed before any batch can emit these events.
            self._waiting.replace(
                self._waiting.read(), asdict(replace(progress, flushing=True))
            )
        pending = self._waiting.read()
        self._publish(
            pending.filter(is_event),
            pending.filter(~is_event),
            f"{progress.label}-flush",
        )
        self._waiting.replace(
            pending.filter(~is_event), asdict(replace(progress, flushing=False))
        )

    def _position(self) -> _StreamProgress:
        return _StreamProgress(**self._waiting.note())

    def _add(self, batch: DataFrame, label: str) -> None:
        if self._position().flushing:
            self.flush()
        if (prev_progress := self._position()).label != label:
            try:
                self._advance(batch.persist(), prev_progress, label)
            finally:
                batch.unpersist()

    def _advance(
        self, batch: DataFrame, prev_progress: _StreamProgress, label: str
    ) -> None:
        """Process one micro-batch. Every step before the final state commit is idempotent."""
        is_event = F.col("is_event")
        arrival_us = F.unix_micros("arrived_at")
        max_arrivals = dict(batch.groupBy(is_event).agg(F.max(arrival_us)).collect())
        max_event_us = max_arrivals.get(True, _MIN_TIMESTAMP_US)
        max_client_us = max_arrivals.get(False, _MIN_TIMESTAMP_US)
        progress = _StreamProgress(
            label,
            max(prev_progress.events, max_event_us),
            max(prev_progress.clients, max_client_us),
        )

        pending = self._waiting.read().union(batch)
        # Every step reuses the few client records, so checkpoint them to avoid rescanning the events.
        client_updates = checkpoint(pending.filter(~is_event))
        is_due = self._is_due(arrival_us, progress)
        self._publish(pending.filter(is_event & is_due), client_updates, label)
        # Both streams had reached these records before this batch, so no event sees future state, even on a retry.
        is_finalised = arrival_us <= min(
            prev_progress.clients, prev_progress.events - MAX_OUT_OF_ORDER_MS * 1000
        )
        self.table.upsert(client_updates.filter(is_finalised))
        self._waiting.replace(
            pending.filter(is_event & ~is_due).union(
                client_updates.filter(~is_finalised)
            ),
            asdict(progress),
        )

    def _is_due(self, arrival_us: Column, progress: _StreamProgress) -> Column:
        if self._max_lag_ms is None:
            return arrival_us < progress.clients
        return arrival_us < max(
            progress.clients, progress.events - self._max_lag_ms * 1000
        )

    def _publish(
        self, events: DataFrame, client_updates: DataFrame, label: str
    ) -> None:
        # Checkpoint because the table is merged on read and the join scans it more than once.
        stored_records = checkpoint(
            self.table.read().select("record_key", *LOG_ORDER, "client")
        )
        finalised_records = stored_records.withColumn(
            "arrived_at", F.timestamp_micros(F.lit(_MIN_TIMESTAMP_US))
        )
        client_records = finalised_records.union(
            client_updates.select(finalised_records.columns)
        )
        self._output.append(enrich_at_arrival(events, client_records), label)


def run_enrich_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event and client streams, enriching each event with the client known at its arrival time."""
    output = create_output_dataset(spark, "enriched-events", schemas.ENRICHED_EVENTS)
    job = ArrivalEnrichment(spark, new_shared_path(spark, "known-clients"), output)
    replay(logs.events(spark, data_dir), job.start, [logs.clients(spark, data_dir)])
    job.flush()
    return output.read(spark).drop("event_ts", "arrived_at")


def run_avro_to_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich framed Avro events as of arrival time, write them as framed Avro and return them hex-encoded."""
    source = AvroDataset(
        logs.dataset(data_dir, logs.AVRO_EVENTS),
        schemas.EVENTS,
        schemas.EVENT_SCHEMA_ID,
        True,
    )
    messages = create_output_dataset(spark, "enriched-messages", schemas.AVRO_LOG)
    output = AvroDataset(messages, schemas.ENRICHED_EVENTS, schemas.ENRICHED_SCHEMA_ID)
    job = ArrivalEnrichment(spark, new_shared_path(spark, "known-clients"), output)

    def start_query(
        avro_events: DataFrame, client_log: DataFrame, run_config: RunConfig
    ) -> StreamingQuery:
        return job.start(source.decode(avro_events), client_log, run_config)

    replay(source.messages.read(spark), start_query, [logs.clients(spark, data_dir)])
    job.flush()
    return messages.read(spark).select(
        *schemas.RECORD_ID, "event_ts", "record_key", message_hex()
    )
