"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.files import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

WRITE_DEFAULTS = {
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task that writes to a few partitions keep a file open for each, avoiding a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}
SESSION_DEFAULTS = {
    **WRITE_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_DIR_CONF_KEY} to a folder on storage that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="viewtally-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/viewtally/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager for temporary tables, stored in a directory created on entry and deleted on exit.

    Iterative jobs use it to truncate lineage. Writing a table also resets the optimiser's size
    estimates, which a checkpoint would preserve and every join would then multiply.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = Folder(spark, new_shared_path(spark, prefix))

    def __enter__(self) -> "Scratch":
        self._folder.create()
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove_if_created()

    def folder(self) -> Folder:
        """Return a unique path under the scratch directory."""
        return self._folder.child(uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        location = self.folder().path
        df.write.parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions if explicitly set, otherwise the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
