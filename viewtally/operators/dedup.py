"""Deduplicate rows by key. These operators use aggregations, so duplicates are combined before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.functions.time import MINUTE_MS
from viewtally.operators.lateness import Windowing
from viewtally.operators.skew import split_hot_keys
from viewtally.schemas import RECORD_ID

ARRIVAL_ORDER = ("arrived_at", *RECORD_ID)
EVENT_ORDER = ("event_ts", *RECORD_ID)
LOG_ORDER = ("log_offset", "log_partition")


def records(log: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct records of a log, with the record id and `columns`."""
    return log.select(*RECORD_ID, *columns).distinct()


def collapse_hot_duplicates(log: DataFrame) -> DataFrame:
    """Collapse each heavily duplicated record into one row, with its row count in `copies`.

    Other rows, including duplicates, get `copies` = 1 and are not shuffled. This prevents skew in a shuffle by offset.
    """
    return split_hot_keys(
        log,
        RECORD_ID,
        usual=lambda df: df.withColumn("copies", F.lit(1).cast("bigint")),
        hot=lambda df: df.groupBy(*log.columns).agg(F.count("*").alias("copies")),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return _one_per_key(df, keys, order_by, F.max)


def first_per_window(
    events: DataFrame, id_cols: Sequence[Column | str], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return the first row to arrive for each id and event-time window.

    Composite ids are compared column by column, with null-safe equality.
    """
    derived_keys = {
        f"_id{i}": column
        for i, column in enumerate(id_cols)
        if not isinstance(column, str)
    }
    derived_keys["_window"] = Windowing(window_ms).start("event_ts")
    keys = [*[column for column in id_cols if isinstance(column, str)], *derived_keys]
    return _one_per_key(
        events.withColumns(derived_keys), keys, ARRIVAL_ORDER, F.min
    ).select(*events.columns)


def first_per_window_unless_null(
    events: DataFrame, event_id: Column | str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Deduplicate like `first_per_window`, but keep all rows with a null id."""
    deduped = first_per_window(
        events.filter(F.isnotnull(event_id)), [event_id], window_ms
    )
    return deduped.unionByName(events.filter(F.isnull(event_id)))


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    struct_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    deduped = df.groupBy(*hash_prefixed_keys(*keys)).agg(
        agg_func(F.struct(*struct_cols)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*df.columns)
