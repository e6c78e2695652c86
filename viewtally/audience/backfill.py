"""Backfill published audience counts to include late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.audience.counts import MINUTE_WINDOWING, with_window_status
from viewtally.operators.lateness import Windowing
from viewtally.operators.viewing import explode_minutes, build_masks
from viewtally.session import Scratch, checkpoint, new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import KeyedTable

WINDOW_KEYS = ["channel", "window_start"]


def audience_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the audience table, keyed by channel and window.

    Additional events can only increase a count, so upserts keep the maximum for each key.
    """

    def get_max_audience(df: DataFrame) -> DataFrame:
        return df.groupBy(*WINDOW_KEYS).agg(F.max("audience").alias("audience"))

    return KeyedTable(spark, location, schemas.MINUTE_AUDIENCE, get_max_audience)


def recount(events: DataFrame, windowing: Windowing = MINUTE_WINDOWING) -> DataFrame:
    """Count devices per channel and closed window, both excluding (`on_time`) and including (`in_all`) late events."""
    closed_window_events = with_window_status(events, windowing).filter("closed")
    masks_df = build_masks(
        closed_window_events, window_ms=windowing.size_ms, in_time=~F.col("late")
    )
    return (
        explode_minutes(masks_df, windowing.size_ms)
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count_if(F.bit_get("in_time", "minute") == 1).alias("on_time"),
            F.count("*").alias("in_all"),
        )
    )


def merge_corrections(
    published_table: KeyedTable, recounted_df: DataFrame
) -> DataFrame:
    """Upsert recomputed counts that exceed the published counts, and return the windows that changed."""
    comparison_df = recounted_df.join(
        published_table.read(), WINDOW_KEYS, "left"
    ).select(
        *WINDOW_KEYS,
        F.zeroifnull("audience").alias("published"),
        F.col("in_all").alias("corrected")
    )
    corrections_df = checkpoint(
        comparison_df.filter(F.col("corrected") > F.col("published"))
    )
    if not corrections_df.isEmpty():
        published_table.upsert(
            corrections_df.withColumnRenamed("corrected", "audience")
        )
    return corrections_df


def run_audience_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-time audience counts to a table, then upsert corrections for late events."""
    published_table = audience_table(
        spark, new_shared_path(spark, "published-audience")
    )
    with Scratch(spark, "recount") as scratch:
        counts_df = scratch.store(recount(logs.events(spark, data_dir)))
        published_table.replace(
            counts_df.filter(F.col("on_time") > 0).withColumnRenamed(
                "on_time", "audience"
            )
        )
        return merge_corrections(published_table, counts_df)
