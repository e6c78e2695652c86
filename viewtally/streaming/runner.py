"""Start streaming queries with consistent state store, trigger and restart behaviour."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally.session import (
    WRITE_DEFAULTS,
    is_local,
    new_shared_path,
    get_parallelism,
    unless_set,
)
from viewtally.sources.datasets import Dataset

STATE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
STREAM_DEFAULTS = {
    **WRITE_DEFAULTS,
    # Keep state off-heap in RocksDB and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Also merge session windows before the shuffle to limit skew from high-volume devices.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger settings for a streaming job.

    With an `interval` such as "10 seconds", the job runs indefinitely. Without one, it processes all
    available data and stops. In both cases it resumes from `checkpoint` on restart.

    A checkpoint's partition count is fixed at creation, so it must be set explicitly on a cluster.
    A `one_off` run is never resumed, so it can default to one partition per available core.
    """

    checkpoint: str
    interval: str | None = None
    one_off: bool = False

    def append(
        self,
        df: DataFrame,
        output: Dataset,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Append each micro-batch of `df` to `output` exactly once, after an optional stateless `transform`."""
        output.create(df.sparkSession)

        def write_batch(batch: DataFrame, label: str) -> None:
            if not output.append(transform(batch) if transform else batch, label):
                # The output was committed before a failure, but the state may not have been. Run the batch to rebuild it.
                batch.write.format("noop").mode("append").save()

        return self.each_batch(df, write_batch, mode)

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler(batch, label)` for each micro-batch. The label is stable across retries."""
        spark = df.sparkSession
        if (
            not (self.one_off or is_local(spark))
            and spark.conf.get(STATE_PARTITIONS_CONF_KEY, None) is None
        ):
            raise ValueError(
                f"set {STATE_PARTITIONS_CONF_KEY}: a stream keeps its first number of partitions for good"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(
                batch,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}",
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with unless_set(
            spark,
            {**STREAM_DEFAULTS, STATE_PARTITIONS_CONF_KEY: str(get_parallelism(spark))},
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()


def create_run_config(
    spark: SparkSession, purpose: str, interval: str | None = None
) -> RunConfig:
    """Create a one-off run config with a new checkpoint location on shared storage."""
    return RunConfig(
        new_shared_path(spark, f"{purpose}-progress"), interval, one_off=True
    )
