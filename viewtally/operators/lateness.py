"""Event-time windows over a stored log, with the same late-record semantics as a streaming consumer.

A partition's stream time is the maximum `event_ts` seen in it so far. A record is late if, when
it is read, stream time has already reached the end of its window plus the grace period.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.time import (
    MINUTE_MS,
    SECOND_MS,
    floor_time,
    period_index,
    shift_time,
)
from viewtally.operators.lookup import Lookup

WINDOWS_PER_ROW = 60


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows with an inclusive start and an exclusive end."""

    size_ms: int = MINUTE_MS
    grace_ms: int = 5 * SECOND_MS

    def __post_init__(self):
        if self.size_ms <= 0:
            raise ValueError(f"the window size must be positive, not {self.size_ms} ms")
        if self.grace_ms < 0:
            raise ValueError(
                f"the grace period must not be negative, not {self.grace_ms} ms"
            )

    def start(self, timestamp: Column | str) -> Column:
        return floor_time(timestamp, self.size_ms)

    def end(self, start: Column | str) -> Column:
        return shift_time(start, self.size_ms)

    def deadline(self, start: Column | str) -> Column:
        """Return the stream time at which the window closes."""
        return shift_time(start, self.size_ms + self.grace_ms)


class PartitionProgress(NamedTuple):
    """A partition's highest offset and its stream time in microseconds."""

    offset: int
    stream_time: int


class WindowClosingOffsets:
    """Lookup table of the offset that closed each window, per partition and grace period.

    A record is late if and only if its offset exceeds the closing offset, so detecting lateness needs an
    aggregation and a lookup instead of a sort of the log. The table does not grow with traffic: at about
    nine bytes per window, a week of data for a thousand partitions can still be broadcast.
    """

    def __init__(
        self, events: DataFrame, size_ms: int, grace_periods_ms: Sequence[int]
    ):
        self._size_ms = size_ms
        self._columns = [_closed_at_name(grace_ms) for grace_ms in grace_periods_ms]
        earliest_close = closed_at(min(grace_periods_ms))
        windows = _closing_offsets(events, size_ms, grace_periods_ms).withColumns(
            _row_and_slot(F.col("window"))
        )
        packed_offsets = (
            windows.filter(earliest_close.isNull() | (F.col("last") > earliest_close))
            .groupBy("log_partition", "_row")
            .agg(
                F.max("latest").alias("_latest"),
                F.max("last").alias("_last"),
                *[_collect_by_slot(name).alias(name) for name in self._columns],
            )
        )
        self._lookup = Lookup(
            packed_offsets,
            ["log_partition", "_row"],
            log_end=F.unix_micros(F.max("_latest")),
        )

    def attach(self, events: DataFrame) -> DataFrame:
        """Add `window_start` and the columns required by `closed_at` and `is_late`."""
        indexed_events = events.withColumns(
            _row_and_slot(period_index("event_ts", self._size_ms))
        )
        return self._lookup.join(indexed_events, "left").select(
            *events.columns,
            floor_time("event_ts", self._size_ms).alias("window_start"),
            *[F.get(name, "_slot").alias(name) for name in self._columns],
        )

    def log_end(self) -> Column:
        """Return the maximum `event_ts` across all partitions."""
        return F.timestamp_micros(F.lit(self._lookup.figures["log_end"]))

    def positions(self) -> dict[int, PartitionProgress]:
        """Return the progress of each log partition."""
        partitions = self._lookup.table.groupBy("log_partition").agg(
            F.max("_last"), F.unix_micros(F.max("_latest"))
        )
        return {
            partition: PartitionProgress(*values)
            for partition, *values in partitions.collect()
        }


def closed_at(grace_ms: int) -> Column:
    """Return the offset that closed a row's window; it may be null if the window has no late records."""
    return F.col(_closed_at_name(grace_ms))


def is_late(grace_ms: int) -> Column:
    return F.coalesce(F.col("log_offset") > closed_at(grace_ms), F.lit(False))


def with_lateness(
    events: DataFrame,
    windowing: Windowing,
    closing_offsets: WindowClosingOffsets | None = None,
) -> DataFrame:
    """Add `window_start`, `late` and `closed` (whether any partition has reached the window's deadline).

    If `events` is a subset of a log, pass the `closing_offsets` of the full log.
    """
    closing_offsets = closing_offsets or WindowClosingOffsets(
        events, windowing.size_ms, [windowing.grace_ms]
    )
    return closing_offsets.attach(events).select(
        *events.columns,
        "window_start",
        is_late(windowing.grace_ms).alias("late"),
        (windowing.deadline("window_start") <= closing_offsets.log_end()).alias(
            "closed"
        ),
    )


def _closing_offsets(
    events: DataFrame, size_ms: int, grace_periods_ms: Sequence[int]
) -> DataFrame:
    """Compute the `latest` time, `last` offset and each grace period's closing offset per partition and `window`."""
    micros_into_window = F.pmod(F.unix_micros("event_ts"), F.lit(size_ms * 1000))
    offset = F.col("log_offset")
    remainders = {grace_ms % size_ms for grace_ms in grace_periods_ms}
    windows = events.groupBy(
        "log_partition", period_index("event_ts", size_ms).alias("window")
    ).agg(
        F.max("event_ts").alias("latest"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        *[
            F.min(F.when(micros_into_window >= remainder * 1000, offset)).alias(
                f"first_{remainder}"
            )
            for remainder in remainders
        ],
    )
    newest_first = Window.partitionBy("log_partition").orderBy(F.desc("window"))

    def min_offset_ahead(column: str, windows_ahead: int) -> Column:
        return F.min(column).over(
            newest_first.rangeBetween(Window.unboundedPreceding, -windows_ahead)
        )

    def find_closing_offset(grace_ms: int) -> Column:
        # The deadline falls inside a later window: include that window from the deadline on, and all windows after it.
        full_windows, remainder = divmod(grace_ms, size_ms)
        return F.least(
            min_offset_ahead(f"first_{remainder}", full_windows + 1),
            min_offset_ahead("first", full_windows + 2),
        )

    return windows.withColumns(
        {
            _closed_at_name(grace_ms): find_closing_offset(grace_ms)
            for grace_ms in grace_periods_ms
        }
    )


def _closed_at_name(grace_ms: int) -> str:
    return f"closed_at_{grace_ms}"


def _row_and_slot(window_index: Column) -> dict[str, Column]:
    slot = F.pmod(window_index, F.lit(WINDOWS_PER_ROW))
    return {"_row": window_index - slot, "_slot": slot.cast("int")}


def _collect_by_slot(name: str) -> Column:
    """Aggregate the per-window values into an array indexed by slot."""
    values = F.map_from_entries(F.collect_list(F.struct("_slot", name)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(WINDOWS_PER_ROW - 1)), lambda slot: values[slot]
    )
