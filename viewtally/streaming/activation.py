"""Track whether a device sends an event soon after it is assigned to a client.

Either side of the join can arrive arbitrarily late, so a watermarked stream-stream join would
drop matches. Instead, both sides are persisted, and each micro-batch is joined against only the
days that could contain a match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.clients.enrich import union_logs
from viewtally.functions.time import DAY_MS, shift_time, utc_day
from viewtally.operators.as_of import as_of_join
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.schemas import RECORD_ID
from viewtally.session import checkpoint, new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import (
    DAY_COLUMN,
    DayPartitionedTable,
    KeyedTable,
    get_scan_bounds,
)
from viewtally.streaming.replay import replay
from viewtally.streaming.runner import RunConfig

ACTIVATIONS = (
    "log_partition int, log_offset bigint, record_key string, client_id string, "
    "assigned_ts timestamp, first_event_ts timestamp"
)
DEVICE_EVENTS = "mac string, event_ts timestamp"

_ASSIGNMENT_COLUMNS = [*RECORD_ID, "record_key", "client_id", "assigned_ts"]
_ONE_DAY = timedelta(days=1)


def first_events(assignments: DataFrame, device_events: DataFrame) -> DataFrame:
    """Add `first_event_ts` to each assignment: the device's first event in the next 24 hours, or null.

    Each event is matched only to the device's latest assignment as of that event, so events reduce to one
    per assignment before any shuffle. An unmatched assignment is backfilled from a later assignment.
    """
    assignment_keys = ["record_key", "assigned_ts"]
    deadline = shift_time("assigned_ts", DAY_MS)
    assignment_times = assignments.select(
        *assignment_keys, F.col("assigned_ts").alias("event_ts")
    )
    keyed_events = device_events.withColumnRenamed("mac", "record_key")
    # An event past the latest assignment's deadline is also past the deadlines of earlier assignments.
    matched = as_of_join(
        keyed_events, assignment_times, "record_key", "event_ts", "assigned_ts"
    ).filter(F.col("event_ts") < deadline)
    earliest_events = checkpoint(
        matched.groupBy(*assignment_keys).agg(F.min("event_ts").alias("seen_ts"))
    )

    def add_first_event_ts(df: DataFrame, order: OrderSpec) -> DataFrame:
        backfilled = order.fold(
            df, {"next_ts": (F.min, F.col("seen_ts"))}, descending=True
        )
        first_event_ts = F.when(F.col("next_ts") < deadline, F.col("next_ts")).alias(
            "first_event_ts"
        )
        return backfilled.filter(F.isnull("seen_ts")).select(
            *assignments.columns, first_event_ts
        )

    # Nulls sort first, so each event directly follows the assignments it matched.
    combined = assignments.unionByName(earliest_events, allowMissingColumns=True)
    return apply_in_order(
        combined,
        ["record_key"],
        ["assigned_ts", "seen_ts", *RECORD_ID],
        add_first_event_ts,
    )


class Activations:
    """Tracks the first event a device sends in the 24 hours after each client assignment."""

    def __init__(self, spark: SparkSession, location: str):
        self.results = KeyedTable(
            spark, f"{location}/results", ACTIVATIONS, self._earliest
        )
        self._sightings = DayPartitionedTable(
            spark, f"{location}/sightings", DEVICE_EVENTS
        )

    @staticmethod
    def _earliest(results: DataFrame) -> DataFrame:
        return results.groupBy(*_ASSIGNMENT_COLUMNS).agg(
            F.min("first_event_ts").alias("first_event_ts")
        )

    def add(self, events: DataFrame, client_log: DataFrame) -> None:
        """Incrementally join new assignments to all events, and stored assignments to new events."""
        device_events = events.filter(F.col("mac").isNotNull()).select(
            "mac", "event_ts", utc_day("event_ts").alias(DAY_COLUMN)
        )
        assignment_log = client_log.filter(
            F.col("record_key").isNotNull() & F.col("client").isNotNull()
        )
        new_assignments = checkpoint(
            assignment_log.select(
                *RECORD_ID, "record_key", "client.client_id", "event_ts"
            ).toDF(*_ASSIGNMENT_COLUMNS)
        )
        stored_assignments = checkpoint(self._open_to(device_events))
        assignments = new_assignments.withColumn("is_new", F.lit(True)).union(
            stored_assignments.withColumn("is_new", F.lit(False))
        )
        activations = first_events(
            assignments, device_events.unionByName(self._seen_after(new_assignments))
        )
        # The upsert deduplicates. Stored assignments with no matching event are unchanged, so skip them.
        self.results.upsert(
            activations.filter(F.col("is_new") | F.isnotnull("first_event_ts"))
        )
        self._sightings.append(device_events)

    def start(
        self, events: DataFrame, client_log: DataFrame, run: RunConfig
    ) -> StreamingQuery:
        combined = union_logs(
            events.select("mac", "event_ts"), client_log.drop("arrived_at")
        )
        is_event = F.col("is_event")

        def process_batch(batch: DataFrame, _: str) -> None:
            try:
                self.add(batch.persist().filter(is_event), batch.filter(~is_event))
            finally:
                batch.unpersist()

        return run.each_batch(combined, process_batch)

    def _open_to(self, device_events: DataFrame) -> DataFrame:
        """Return the stored assignments whose first event could be in `device_events`."""
        days, min_ts = get_scan_bounds(device_events, "event_ts")
        is_candidate_day = utc_day("assigned_ts").isin(
            {*days, *[day - _ONE_DAY for day in days]}
        )
        # Unlike the day filter, a plain lower bound can be pushed down to skip older results.
        is_recent = F.col("assigned_ts") > shift_time(min_ts, -DAY_MS)
        may_change = F.coalesce(F.col("first_event_ts") > min_ts, F.lit(True))
        return (
            self.results.read()
            .filter(is_recent & is_candidate_day & may_change)
            .select(*_ASSIGNMENT_COLUMNS)
        )

    def _seen_after(self, assignments: DataFrame) -> DataFrame:
        """Return the stored events that could be the first event for any of `assignments`."""
        days, min_ts = get_scan_bounds(assignments, "assigned_ts")
        return self._sightings.read([*days, *[day + _ONE_DAY for day in days]]).filter(
            F.col("event_ts") >= min_ts
        )


def run_activation_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event and client logs together and return each assignment's first event."""
    activations = Activations(spark, new_shared_path(spark, "activations"))
    events = logs.events(spark, data_dir).select("event_ts", "arrived_at", "mac")
    replay(events, activations.start, [logs.clients(spark, data_dir)])
    return activations.results.read()
