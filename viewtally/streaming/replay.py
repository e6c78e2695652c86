"""Replay stored logs through a streaming job in micro-batches to reprocess historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.time import DAY_MS, period_index
from viewtally.session import WRITE_DEFAULTS, Scratch, unless_set
from viewtally.sources.datasets import FileDataset, get_max_batch_bytes
from viewtally.sources.files import Folder
from viewtally.streaming.runner import create_run_config

SPAN_CONF_KEY = "spark.viewtally.replay.spanMs"
DEFAULT_SPAN_MS = 2 * DAY_MS

# Takes one streaming DataFrame per log, followed by a `RunConfig`.
StartJob = Callable[..., StreamingQuery]


def replay(
    log: DataFrame,
    start_job: StartJob,
    secondary_logs: Sequence[DataFrame] = (),
    spans: int = 1,
) -> None:
    """Stream `log` and any `secondary_logs` through a job in their original arrival order.

    Each batch covers `spans` arrival-time intervals, each two days long unless overridden by `SPAN_CONF_KEY`.
    Batch contents are therefore independent of the rest of the log and of the cluster. Intervals with no rows
    in `log` do not get their own batch. Stored files are unordered, so each log is first rewritten,
    partitioned by batch, in a single pass with no shuffle.
    """
    spark = log.sparkSession
    logs = [log, *secondary_logs]
    span_index = period_index(
        "arrived_at", spans * int(spark.conf.get(SPAN_CONF_KEY, str(DEFAULT_SPAN_MS)))
    )
    with Scratch(spark, "replay") as scratch:
        log_dirs = [scratch.folder() for _ in logs]
        input_dir = scratch.folder()
        slice_ids = _write_slices(log, span_index, log_dirs[0]) or [0]
        next_slice_id = F.coalesce(
            F.get(
                F.filter(F.lit(slice_ids), lambda slice_id: slice_id >= span_index), 0
            ),
            F.lit(slice_ids[-1]),
        )
        for secondary_log, log_dir in zip(secondary_logs, log_dirs[1:], strict=True):
            _write_slices(secondary_log, next_slice_id, log_dir)

        input_dir.create()
        sources = [
            FileDataset(f"{input_dir.path}/*/{log_index}", df.schema.toDDL())
            for log_index, df in enumerate(logs)
        ]
        query = start_job(
            *[source.read_stream(spark) for source in sources],
            create_run_config(spark, "replay", "0 seconds"),
        )
        try:
            for slice_id in slice_ids:
                staging_dir = scratch.folder()
                staging_dir.create()
                for log_index, log_dir in enumerate(log_dirs):
                    if (slice_dir := log_dir.child(f"slice={slice_id}")).exists():
                        slice_dir.move_to(staging_dir.child(str(log_index)))
                staging_dir.move_to(input_dir.child(str(slice_id)))
                query.processAllAvailable()
        finally:
            query.stop()


def replay_unordered(
    spark: SparkSession, log: FileDataset, start_job: StartJob, spans: int = 2
) -> None:
    """Stream `log` through a job whose result does not depend on input order.

    A log larger than the maximum batch size is read in place in size-limited batches, avoiding a copy.
    In either case, no batch exceeds that size.
    """
    if Folder(spark, log.location).size() > get_max_batch_bytes(spark):
        start_job(
            log.in_portions(spark).read_stream(spark),
            create_run_config(spark, "replay"),
        ).awaitTermination()
    else:
        replay(log.read(spark), start_job, spans=spans)


def _write_slices(log: DataFrame, slice_id: Column, output_dir: Folder) -> list[int]:
    with unless_set(log.sparkSession, WRITE_DEFAULTS):
        log.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
            output_dir.path
        )
    return sorted(
        int(name.removeprefix("slice="))
        for name in output_dir.names()
        if name.startswith("slice=")
    )
