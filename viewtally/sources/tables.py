"""Mutable Parquet tables, updated by snapshot overwrite, keyed upsert or daily partition.

Writes go to a hidden staging directory and are committed with an atomic rename. A table instance
deletes the parts it wrote once they are superseded. Superseded parts from earlier runs are only
hidden; `superseded` lists those awaiting cleanup. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally.functions.time import utc_day
from viewtally.session import WRITE_DEFAULTS, unless_set
from viewtally.sources.files import Folder
from viewtally.sources.parts import PartStore

DAY_COLUMN = "event_day"
COMPACTION_THRESHOLD = 16

_METADATA_FILE = "_note.json"

MergeFunction = Callable[[DataFrame], DataFrame]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


@contextmanager
def staging(table: Folder) -> Iterator[Folder]:
    """Yield a temporary staging location inside `table` that is hidden from readers."""
    staging_dir = table.child(f"_staging-{uuid.uuid4().hex}")
    staging_dir.create()
    try:
        with unless_set(table.spark, WRITE_DEFAULTS):
            yield staging_dir.child("rows")
    finally:
        staging_dir.remove_if_created()


def get_scan_bounds(
    df: DataFrame, time_col: str, since: str | None = None
) -> tuple[list[date], Column]:
    """Return the distinct UTC days of `time_col` and the minimum of `since` (default: `time_col`) for scan pruning.

    Only one row per calendar day is collected to the driver.
    """
    min_micros_by_day = dict(
        df.groupBy(utc_day(time_col))
        .agg(F.min(F.unix_micros(since or time_col)))
        .collect()
    )
    return sorted(min_micros_by_day), F.timestamp_micros(
        F.lit(min(min_micros_by_day.values(), default=0))
    )


class SnapshotTable:
    """A table overwritten in full. Readers get the latest snapshot; the previous one is kept until the next write."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, location)
        self._parts = PartStore(self._folder)

    def read(self) -> DataFrame:
        return self._read(self._parts.live())

    def replace(self, df: DataFrame, metadata: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with `df`, storing optional `metadata` in the same commit."""
        self._commit(df, self._parts.live(), metadata)

    def note(self) -> dict[str, Any]:
        metadata_files = [
            part.child(_METADATA_FILE) for part in self._parts.live()[-1:]
        ]
        return (
            json.loads(metadata_files[0].read_file())
            if metadata_files and metadata_files[0].exists()
            else {}
        )

    def superseded(self) -> list[str]:
        return [part.path for part in self._parts.superseded()]

    def _read(self, parts: Sequence[Folder]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[part.path for part in parts]
        )

    def _commit(
        self,
        df: DataFrame,
        old_parts: Sequence[Folder] = (),
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        with staging(self._folder) as staged:
            conform_to_schema(df, self.schema).write.parquet(staged.path)
            if metadata:
                staged.child(_METADATA_FILE).write_file(json.dumps(metadata).encode())
            if old_parts:
                self._parts.retire()
            self._parts.add(staged, old_parts)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key. Upsert cost is proportional to the size of the change.

    `merge_fn` reduces rows with the table's schema to one per key. It must be order-independent and
    unaffected by duplicates, like a maximum or set union, so that replayed upserts are idempotent.
    Readers merge at most `compact_after` parts. Above that threshold, small recent parts are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge_fn: MergeFunction,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, location, schema)
        self._merge = merge_fn
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        live_parts = self._parts.live()
        return (
            self._merge(self._read(live_parts))
            if len(live_parts) > 1
            else self._read(live_parts)
        )

    def upsert(self, df: DataFrame) -> None:
        self._commit(self._merge(conform_to_schema(df, self.schema)))
        if parts := self._parts.worth_merging(self._compact_after):
            self._commit(self._merge(self._read(parts)), parts)

    def version(self) -> str | None:
        """Return a version identifier that changes with every commit."""
        return next((part.name for part in reversed(self._parts.live())), None)


class DayPartitionedTable:
    """A table partitioned by `event_day` that supports appends and partition overwrites.

    Writes do not shuffle: each input partition produces one file per day it contains. Commits are
    atomic per day, so an interrupted write leaves each day either fully updated or unchanged.
    Each day has at most `compact_after` parts; the optional `merge_fn` combines rows during compaction.
    Any Parquet reader sees exactly the table's current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.schema = f"{schema}, {DAY_COLUMN} date"
        self._folder = Folder(spark, location)
        self._merge = merge_fn
        self._compact_after = compact_after
        self._days: dict[date, PartStore] = {}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for `days`. Files in pruned partitions are not listed."""
        stored_days = _list_partition_days(self._folder)
        selected_days = (
            stored_days if days is None else sorted(set(stored_days) & set(days))
        )
        return self._read(
            [part for day in selected_days for part in self._parts(day).live()]
        )

    def append(self, df: DataFrame) -> None:
        days = self._write(df, lambda day: [])
        to_compact = {
            day: parts
            for day in days
            if (parts := self._parts(day).worth_merging(self._compact_after))
        }
        if to_compact:
            combined = self._read(
                [part for parts in to_compact.values() for part in parts]
            )
            self._write(
                self._merge(combined) if self._merge else combined, to_compact.get
            )

    def replace_days(self, df: DataFrame, emptied: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any other days listed in `emptied`."""
        self._write(df, lambda day: self._parts(day).live(), emptied)

    def retire(self) -> None:
        """Clean up after an interrupted write by hiding all superseded parts from readers."""
        for day in _list_partition_days(self._folder):
            self._parts(day).retire()

    def superseded(self) -> list[str]:
        return [
            part.path
            for day in _list_partition_days(self._folder)
            for part in self._parts(day).superseded()
        ]

    def _read(self, parts: Sequence[Folder]) -> DataFrame:
        options = {"basePath": self._folder.path} if parts else {}
        reader = self.spark.read.schema(self.schema).options(**options)
        return conform_to_schema(
            reader.parquet(*[part.path for part in parts]), self.schema
        )

    def _write(
        self,
        df: DataFrame,
        get_old_parts: Callable[[date], list[Folder]],
        extra_days: Iterable[date] = (),
    ) -> list[date]:
        with staging(self._folder) as staged:
            conform_to_schema(df, self.schema).write.partitionBy(DAY_COLUMN).parquet(
                staged.path
            )
            for day in extra_days:
                staged.child(f"{DAY_COLUMN}={day}").create()
            days = _list_partition_days(staged)
            for day in days:
                old_parts = get_old_parts(day)
                self._parts(day).add(staged.child(f"{DAY_COLUMN}={day}"), old_parts)
                if old_parts:
                    self._parts(day).retire()
        return days

    def _parts(self, day: date) -> PartStore:
        if day not in self._days:
            self._days[day] = PartStore(self._folder.child(f"{DAY_COLUMN}={day}"))
        return self._days[day]


def _list_partition_days(folder: Folder) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(f"{DAY_COLUMN}="))
        for name in folder.names()
        if name.startswith(DAY_COLUMN)
    ]
