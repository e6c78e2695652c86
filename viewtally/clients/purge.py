"""Purge deleted devices' events from the stored event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.clients.table import latest_records
from viewtally.functions.time import utc_day
from viewtally.operators.lookup import Lookup
from viewtally.session import checkpoint, new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import DAY_COLUMN, DayPartitionedTable


def store_events(events: DataFrame, location: str) -> DayPartitionedTable:
    """Write `events` to the event table at `location`, overwriting the matching day partitions."""
    table = DayPartitionedTable(events.sparkSession, location, schemas.EVENTS)
    table.replace_days(events.withColumn(DAY_COLUMN, utc_day("event_ts")))
    return table


def purge_deleted_devices(
    table: DayPartitionedTable, client_log: DataFrame
) -> DataFrame:
    """Rewrite the partitions containing deleted devices' events, and return kept and removed counts per day.

    Partitions are overwritten one at a time, so a rerun after an interruption processes only the remaining ones.
    Purged rows are then no longer visible to readers. Old files written by this `table` instance are deleted;
    those from earlier runs are hidden, but stay on disk until the paths in `table.superseded()` are removed.
    """
    tombstones = latest_records(client_log).filter(F.col("client").isNull())
    deleted_devices = Lookup(
        tombstones.select(
            F.col("record_key").alias("mac"), F.col("record_key").alias("deleted_mac")
        ),
        ["mac"],
    )
    event_counts = (
        deleted_devices.join(table.read(), "left")
        .groupBy(DAY_COLUMN, "deleted_mac")
        .count()
    )
    is_deleted = F.col("deleted_mac").isNotNull()
    report = checkpoint(
        event_counts.groupBy(DAY_COLUMN).agg(
            F.sum(F.when(is_deleted, 0).otherwise(F.col("count"))).alias("rows_kept"),
            F.sum(F.when(is_deleted, F.col("count")).otherwise(0)).alias(
                "rows_removed"
            ),
            F.count("deleted_mac").alias("devices_removed"),
        )
    )
    affected_days = [row[DAY_COLUMN] for row in report.collect() if row.rows_removed]
    if affected_days:
        table.replace_days(
            deleted_devices.join(table.read(affected_days), "left_anti"),
            emptied=affected_days,
        )
    table.retire()
    return report


def run_deleted_device_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events partitioned by day, then purge those from devices deleted in the client log."""
    table = store_events(
        logs.events(spark, data_dir), new_shared_path(spark, "event-table")
    )
    return purge_deleted_devices(table, logs.clients(spark, data_dir))
