"""Run NumPy code inside Spark tasks, on slices of bounded size."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import viewtally
from viewtally.session import new_shared_path
from viewtally.sources.files import Folder

# Small enough that a slice's working arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

_ARCHIVE = "viewtally-code.zip"


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already configured.

    Executors and Python workers retain the peak memory used by their largest batch. The batch size is
    read at execution time, so the setting must remain on the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, whether or not it is installed there."""
    context = spark.sparkContext
    root = Path(viewtally.__file__).parent
    if not root.is_dir() or any(name.endswith(_ARCHIVE) for name in context.listFiles):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    target = Folder(spark, new_shared_path(spark, "code")).child(_ARCHIVE)
    target.write_file(content.getvalue())
    context.addPyFile(target.path)


def release_memory() -> None:
    """Release freed memory to the operating system. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slices_by_bytes(
    values: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string array into consecutive slices of at most `max_bytes`; a longer string gets its own slice."""
    return slices_by_weight(pc.binary_length(values).to_numpy(), max_bytes)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative,
                    cumulative[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    spark: SparkSession,
    texts: Column,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
) -> Column:
    """Apply `func` to slices of `texts` in an Arrow UDF, returning one value per text. Texts must be non-null."""
    prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                cast_result([]),
                *(cast_result(func(batch[chunk])) for chunk in slices_by_bytes(batch)),
            ]
        )

    return F.arrow_udf(process_batch, spark_type)(texts)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `key` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
