"""Long-term archive of viewing events, keyed by channel and partitioned by event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.functions.time import utc_day
from viewtally.operators.lookup import Lookup
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import DAY_COLUMN, DayPartitionedTable, get_scan_bounds


def rekey_by_channel(events: DataFrame) -> DataFrame:
    return events.withColumn("record_key", F.col("group_id"))


def open_archive(spark: SparkSession, location: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, location, schemas.EVENTS)


def archive_events(archive: DayPartitionedTable, events: DataFrame) -> None:
    """Idempotently append records not yet in the archive, so loads can overlap or be retried after a failure.

    The archive scan reads only record ids, and is pruned to the day partitions in this load and to
    rows at or after its earliest arrival time.
    """
    days, first_arrival = get_scan_bounds(events, "event_ts", since="arrived_at")
    if not days:
        return
    existing_records = archive.read(days).filter(F.col("arrived_at") >= first_arrival)
    existing_ids = Lookup(
        existing_records.select(*schemas.RECORD_ID), schemas.RECORD_ID
    )
    new_records = existing_ids.join(events.drop("record_key"), "left_anti").distinct()
    archive.append(
        rekey_by_channel(new_records).withColumn(DAY_COLUMN, utc_day("event_ts"))
    )


def summarise_archive(archive: DayPartitionedTable) -> DataFrame:
    """Return the record count and event time range per day and channel."""
    return (
        archive.read()
        .groupBy(DAY_COLUMN, "record_key")
        .agg(
            F.count("*").alias("n_records"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def run_event_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log in two loads split by arrival time, and return a summary of the archive."""
    events = logs.events(spark, data_dir)
    arrival_micros = F.unix_micros("arrived_at")
    archive = open_archive(spark, new_shared_path(spark, "event-archive"))
    cutoff = F.timestamp_micros(
        F.lit(events.select(F.avg(arrival_micros).cast("bigint")).first()[0] or 0)
    )
    for load_filter in (F.col("arrived_at") <= cutoff, F.col("arrived_at") > cutoff):
        archive_events(archive, events.filter(load_filter))
    return summarise_archive(archive)
