"""Append-only datasets that serve as batch or streaming sources and as job sinks."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from viewtally.session import new_shared_path
from viewtally.sources.files import Folder
from viewtally.sources.tables import conform_to_schema, staging

MAX_BATCH_BYTES_CONF_KEY = "spark.viewtally.stream.portionBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 1024**3
# Text formats would otherwise truncate timestamps to milliseconds.
WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class Dataset(ABC):
    schema: str

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents as a batch DataFrame."""

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future rows as a streaming DataFrame."""

    @abstractmethod
    def in_portions(self, spark: SparkSession) -> "Dataset":
        """Return a rate-limited version of the dataset that streams a backlog in bounded micro-batches.

        The batches are not ordered by event time, so this is unsuitable for jobs that need ordered input.
        """

    @abstractmethod
    def append(self, df: DataFrame, idempotency_key: str | None = None) -> bool:
        """Append `df` unless `idempotency_key` has already been used. Return whether a write occurred."""

    def create(self, spark: SparkSession) -> None:
        """Initialise an output dataset so that it can be read before the first append."""

    def append_new(
        self, df: DataFrame, keys: list[str], existing_filter: Column
    ) -> None:
        """Append only the rows whose keys are not already in the dataset, making reruns idempotent.

        Only the existing rows that match `existing_filter` are compared.
        """
        spark = df.sparkSession
        self.create(spark)
        existing_keys = self.read(spark).filter(existing_filter).select(*keys)
        self.append(
            df if existing_keys.isEmpty() else df.join(existing_keys, keys, "left_anti")
        )


@dataclass(frozen=True)
class FileDataset(Dataset):
    """A dataset backed by a file or directory in any Spark file format.

    Each append is committed atomically as one subdirectory, which gives streams
    exactly-once output.
    """

    location: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, self.location)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        location = self.location
        if Folder(spark, location).is_file():
            # A file stream requires a directory or a glob, so use a glob that matches only this file.
            parent, separator, name = location.rpartition("/")
            location = f"{parent}{separator}{{{name}}}"
        return self._load(spark.readStream, location)

    def in_portions(self, spark: SparkSession) -> "FileDataset":
        if "maxFilesPerTrigger" in self.options:
            return self
        return replace(
            self,
            options={
                "maxBytesPerTrigger": str(get_max_batch_bytes(spark)),
                **self.options,
            },
        )

    def without(self, *columns: str) -> "FileDataset":
        """Return a dataset over the same files with `columns` dropped from the read schema."""
        remaining_fields = [
            column
            for column in StructType.fromDDL(self.schema)
            if column.name not in columns
        ]
        return replace(self, schema=StructType(remaining_fields).toDDL())

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> bool:
        folder = Folder(df.sparkSession, self.location)
        target = folder.child(f"load-{idempotency_key or uuid.uuid4().hex}")
        if target.exists():
            return False
        with staging(folder) as staged:
            conform_to_schema(df, self.schema).write.save(
                staged.path, self.format, **{**WRITE_OPTIONS, **self.options}
            )
            staged.move_to(target)
        return True

    def create(self, spark: SparkSession) -> None:
        Folder(spark, self.location).create()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, location: str
    ) -> DataFrame:
        options = {"recursiveFileLookup": "true", **self.options}
        return (
            reader.format(self.format)
            .schema(self.schema)
            .options(**options)
            .load(location)
        )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch when processing a backlog."""
    return int(spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, str(DEFAULT_MAX_BATCH_BYTES)))


def create_output_dataset(spark: SparkSession, prefix: str, schema: str) -> FileDataset:
    """Create an empty dataset in the shared directory, for runs that do not specify an output."""
    output = FileDataset(new_shared_path(spark, prefix), schema)
    output.create(spark)
    return output
