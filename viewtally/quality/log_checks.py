"""Log health checks: duplicates, offset gaps, out-of-order timestamps and arrival delays."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.time import HOUR_MS, floor_time, millis_between
from viewtally.operators.dedup import collapse_hot_duplicates
from viewtally.operators.ordered import offset_block
from viewtally.schemas import RECORD_ID
from viewtally.sources import logs

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def log_health(named_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicates, offset gaps and out-of-order timestamps per log and partition.

    Rows are aggregated by offset block and then by partition, so no task reads a whole log partition.
    """
    tagged_logs = [
        log.select(F.lit(name).alias("source"), *RECORD_ID, "event_ts")
        for name, log in named_logs.items()
    ]
    partition_keys = ["source", "log_partition"]
    combined = collapse_hot_duplicates(reduce(DataFrame.union, tagged_logs)).withColumn(
        "block", offset_block()
    )
    segments = combined.repartition("block", *partition_keys).select(
        "block",
        *partition_keys,
        F.col("copies").alias("n_rows"),
        F.lit(1).alias("n_records"),
        *[F.lit(0).alias(name) for name in ("n_gaps", "n_backwards")],
        *[F.col("log_offset").alias(name) for name in ("first_offset", "last_offset")],
        *[F.col("event_ts").alias(name) for name in ("first_ts", "last_ts")],
    )
    n_missing = (
        F.col("last_offset") - F.col("first_offset") - (F.col("n_records") - 1)
    ).alias("missing_offsets")
    return _merge_segments(
        _merge_segments(segments, ["block", *partition_keys]), partition_keys
    ).select(
        *partition_keys,
        "n_rows",
        "n_records",
        "first_offset",
        "last_offset",
        "n_gaps",
        n_missing,
        "n_backwards",
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge log segments by `keys`, checking their boundaries for duplicates, gaps and out-of-order timestamps."""
    offset_window = Window.partitionBy(keys).orderBy("first_offset")
    first_offset = F.col("first_offset")
    prev_offset = F.col("offset_before")
    prev_ts = F.col("time_before")
    lag_columns = {"offset_before": "last_offset", "time_before": "last_ts"}
    return (
        segments.withColumns(
            {
                name: F.lag(column).over(offset_window)
                for name, column in lag_columns.items()
            }
        )
        .groupBy(keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_records") - F.count_if(first_offset == prev_offset)).alias(
                "n_records"
            ),
            (F.sum("n_gaps") + F.count_if(first_offset > prev_offset + 1)).alias(
                "n_gaps"
            ),
            (F.sum("n_backwards") + F.count_if(F.col("first_ts") < prev_ts)).alias(
                "n_backwards"
            ),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_ts", "first_offset").alias("first_ts"),
            F.max_by("last_ts", "last_offset").alias("last_ts"),
        )
    )


def arrival_delays(log: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum arrival delay per hour of arrival."""
    delay = millis_between("event_ts", "arrived_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return log.groupBy(floor_time("arrived_at", HOUR_MS).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.max(delay).alias("max_ms"),
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
        ],
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of all five logs."""
    return log_health({name: logs.read(spark, data_dir, name) for name in logs.LOGS})


def run_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival delay quantiles for viewing events."""
    return arrival_delays(logs.events(spark, data_dir))
