"""Channel audience counts: distinct devices per window, excluding late events.

These functions operate on a stored log, where offsets determine exactly which records were late. Events
without a channel are ignored and do not advance stream time. A null MAC address counts as one device.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.functions.text import format_audience_message, parse_audience_message
from viewtally.operators.lateness import WindowClosingOffsets, Windowing, with_lateness
from viewtally.operators.viewing import count_by_minute, build_masks, channel_events
from viewtally.sources import logs
from viewtally.sources.datasets import Dataset

MINUTE_WINDOWING = Windowing()


def with_window_status(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Filter to events with a `channel` and add `window_start` and the `late` and `closed` flags."""
    return with_lateness(channel_events(events), windowing)


def count_devices(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Count distinct devices per `channel` and `window_start` as `audience`.

    Events are deduplicated per device first, which spreads a popular channel across all tasks to avoid skew.
    """
    return count_by_minute(
        build_masks(events, window_ms=windowing.size_ms),
        "channel",
        window_ms=windowing.size_ms,
    )


def running_audience(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Return audience counts for all windows, including those that are still open."""
    return count_devices(
        with_window_status(events, windowing).filter(~F.col("late")), windowing
    )


def final_audience(
    events: DataFrame,
    windowing: Windowing = MINUTE_WINDOWING,
    closing_offsets: WindowClosingOffsets | None = None,
) -> DataFrame:
    """Return audience counts for closed windows, which later events cannot change."""
    flagged_events = with_lateness(channel_events(events), windowing, closing_offsets)
    counts = count_devices(
        flagged_events.filter(F.col("closed") & ~F.col("late")), windowing
    )
    return counts.select(
        "channel",
        "window_start",
        windowing.end("window_start").alias("window_end"),
        "audience",
    )


def event_counts(
    events: DataFrame, windowing: Windowing = MINUTE_WINDOWING
) -> DataFrame:
    """Count on-time and late rows per channel and window, including duplicates."""
    return (
        with_window_status(events, windowing)
        .groupBy("channel", "window_start")
        .agg(
            F.count_if(~F.col("late")).alias("n_on_time"),
            F.count_if("late").alias("n_late"),
            F.bool_and("closed").alias("closed"),
        )
    )


def as_messages(audience: DataFrame) -> DataFrame:
    """Format final audience counts as text messages keyed by channel."""
    message = format_audience_message(
        *map(F.col, ["channel", "window_start", "window_end", "audience"])
    )
    return audience.select(
        F.col("channel").alias("record_key"), message.alias("message"), "window_start"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the `message` column into typed audience fields; all fields are null for an invalid message."""
    fields = parse_audience_message(F.col("message"))
    return messages.select(*[value.alias(name) for name, value in fields.items()])


def as_records(audience: DataFrame) -> DataFrame:
    """Format final audience counts as records with window bounds as epoch-millisecond strings."""
    bounds = [
        F.unix_millis(bound).cast("string").alias(bound)
        for bound in ("window_start", "window_end")
    ]
    return audience.select("channel", "audience", *bounds)


def format_for_output(audience: DataFrame, output: Dataset) -> DataFrame:
    """Format final audience counts as messages or records to match `output`; pass through for other schemas."""
    formatters = {
        schemas.AUDIENCE_MESSAGES: as_messages,
        schemas.AUDIENCE_RECORDS: as_records,
    }
    return (
        formatters[output.schema](audience) if output.schema in formatters else audience
    )


def run_window_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per channel and minute."""
    return event_counts(logs.events(spark, data_dir))
