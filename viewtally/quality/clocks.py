"""Measure the offset between each device's clock and its record timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.time import MINUTE_MS, floor_div, period_index
from viewtally.operators.decoding import decode_json
from viewtally.operators.dedup import records
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import checkpoint
from viewtally.sources import logs

_EPOCH_MILLISECONDS = r"\A-?[0-9]{1,15}\z"


def clock_offsets(raw_events: DataFrame) -> DataFrame:
    """Compute clock offset statistics per `mac` over the records with a parseable device timestamp `ts`.

    Also counts the records whose `ts` falls in a different minute than their event time.
    A fast clock has a positive offset. The median is exact; for an even count it is the lower middle value.
    """
    is_valid = (F.col("mac.type") == "string") & (F.col("ts.type") == "string")
    decoded = decode_json(raw_events, ["mac", "ts"]).filter(
        is_valid & F.col("ts.text").rlike(_EPOCH_MILLISECONDS)
    )
    device_time_ms = F.col("ts.text").try_cast("bigint")
    offset_columns = {
        "mac": F.col("mac.text"),
        "offset_ms": device_time_ms - F.unix_millis("event_ts"),
        "other_window": floor_div(device_time_ms, MINUTE_MS)
        != period_index("event_ts", MINUTE_MS),
    }
    offset_counts = checkpoint(
        records(decoded.withColumns(offset_columns), *offset_columns)
        .groupBy("mac", "offset_ms")
        .agg(
            F.count("*").alias("count"),
            F.count_if("other_window").alias("other_window"),
        )
    )
    device_stats = aggregate_for_skew_join(
        offset_counts,
        ["mac"],
        n_records=F.sum("count"),
        min_offset_ms=F.min("offset_ms"),
        max_offset_ms=F.max("offset_ms"),
        n_other_window=F.sum("other_window"),
    )

    def add_preceding_count(df: DataFrame, order: OrderSpec) -> DataFrame:
        return order.fold(df, {"smaller": (F.sum, F.col("count"))})

    preceding_count = F.zeroifnull("smaller")
    median_rank = F.col("n_records") / 2
    return (
        apply_in_order(offset_counts, ["mac"], ["offset_ms"], add_preceding_count)
        .join(device_stats, "mac")
        .filter(
            (preceding_count < median_rank)
            & (median_rank <= preceding_count + F.col("count"))
        )
        .withColumnRenamed("offset_ms", "median_offset_ms")
        .select(
            "mac",
            "n_records",
            "min_offset_ms",
            "median_offset_ms",
            "max_offset_ms",
            "n_other_window",
        )
    )


def run_box_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's clock offset relative to its record timestamps."""
    return clock_offsets(logs.read(spark, data_dir, logs.RAW_EVENTS))
