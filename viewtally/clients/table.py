"""The client table, which holds the current client record for each device.

The current record is the one with the highest offset, regardless of timestamps. A null `client` is a tombstone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally import schemas
from viewtally.operators.dedup import LOG_ORDER, latest_per_key
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import KeyedTable
from viewtally.streaming.replay import replay_unordered
from viewtally.streaming.runner import RunConfig

# The client log has far fewer rows than the event log, but covers a much longer time range.
SPANS_PER_BATCH = 30


def keyed(client_log: DataFrame) -> DataFrame:
    return client_log.filter(F.col("record_key").isNotNull())


def latest_records(client_log: DataFrame) -> DataFrame:
    """Return the latest record for each key, including tombstones."""
    return latest_per_key(keyed(client_log), ["record_key"], LOG_ORDER)


def client_table(client_log: DataFrame, compacted: bool = False) -> DataFrame:
    """Return `mac` and `client` for each device with a current client record.

    A `compacted` log (see `open_client_table`) already has only the latest record per key, so it skips the shuffle.
    """
    latest = (
        client_log
        if compacted
        else latest_records(client_log.select("record_key", *LOG_ORDER, "client"))
    )
    return latest.filter(F.col("client").isNotNull()).select(
        F.col("record_key").alias("mac"), "client"
    )


def device_client_mapping(client_log: DataFrame) -> DataFrame:
    """Return (`mac`, `client_id`) for each device with a known client."""
    return (
        client_table(client_log)
        .select("mac", "client.client_id")
        .filter(F.col("client_id").isNotNull())
    )


def open_client_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the compacted client log. Tombstones are retained so out-of-order records cannot undo a deletion."""
    return KeyedTable(spark, location, schemas.CLIENTS, latest_records)


def start_client_upserts(
    client_log: DataFrame, table: KeyedTable, run_config: RunConfig
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch of `client_log` into `table`."""
    return run_config.each_batch(client_log, lambda batch, _: table.upsert(batch))


def run_client_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the client log into a stored table of the latest client per device."""
    table = open_client_table(spark, new_shared_path(spark, "client-table"))
    client_log = logs.dataset(data_dir, logs.CLIENTS)
    replay_unordered(
        spark,
        client_log,
        lambda stream, run_config: start_client_upserts(stream, table, run_config),
        SPANS_PER_BATCH,
    )
    return (
        table.read()
        .filter(F.col("client").isNotNull())
        .select("record_key", "client.*", *schemas.RECORD_ID)
    )
