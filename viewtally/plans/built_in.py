"""Built-in jobs, each bound to its datasets, tables and settings."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.audience import backfill, publishing
from viewtally.audience.sketches import ReachSketchStore
from viewtally.clients import enrich, purge, table
from viewtally.clients.arrival import ArrivalEnrichment
from viewtally.functions.time import MINUTE_MS
from viewtally.ingest import archive, normalise
from viewtally.operators.lateness import Windowing
from viewtally.plans.config import ConfigError
from viewtally.plans.context import Job, JobContext
from viewtally.sources.tables import KeyedTable
from viewtally.streaming import windows
from viewtally.streaming.activation import Activations
from viewtally.streaming.live_tables import CurrentChannels, LiveAudience


def _start_normalise(
    job: JobContext, feed: normalise.Feed, entity: str
) -> StreamingQuery:
    policy = job.settings["onBadRecord"]
    if policy not in ("quarantine", "stop"):
        raise ConfigError(
            f"{job.name}: onBadRecord is 'quarantine' or 'stop', not '{policy}'"
        )
    quarantine = job.dataset(f"rejected_{entity}") if policy == "quarantine" else None
    return normalise.start_normalise(
        feed, job.portions(f"raw_{entity}"), job.dataset(entity), quarantine, job.run
    )


def _windowing(job: JobContext) -> Windowing:
    return Windowing(job.number("windowSizeMs"), job.number("windowGracePeriodMs"))


def _audience_table(job: JobContext) -> KeyedTable:
    """Open the counts table that the audience job writes and the backfill corrects."""
    return backfill.audience_table(job.spark, job.config.table("published_audience"))


def normalise_events(job: JobContext) -> StreamingQuery:
    """raw_events -> events, rejected_events"""
    return _start_normalise(job, normalise.EVENT_FEED, "events")


def normalise_clients(job: JobContext) -> StreamingQuery:
    """raw_clients -> clients, rejected_clients"""
    return _start_normalise(job, normalise.CLIENT_FEED, "clients")


def enrich_events(job: JobContext) -> StreamingQuery:
    """events, clients -> enriched_events"""
    events = job.portions("events")
    client_log = job.portions("clients")
    output = job.dataset("enriched_events")
    clients = table.open_client_table(job.spark, f"{job.run.checkpoint}-table")
    return enrich.start_enrich(
        events, client_log, clients, output, job.run, job.number("clientRefreshMs")
    )


def enrich_events_at_arrival(job: JobContext) -> StreamingQuery | None:
    """events, clients -> enriched_events, table known_clients"""
    max_lag_ms = (
        None
        if job.settings["maxClientLagMs"] == "unlimited"
        else job.number("maxClientLagMs")
    )
    known_clients_path = job.config.table("known_clients")
    output = job.dataset("enriched_events")
    enrichment = ArrivalEnrichment(job.spark, known_clients_path, output, max_lag_ms)
    query = enrichment.start(job.stream("events"), job.stream("clients"), job.run)
    if job.run.interval:
        return query
    query.awaitTermination()
    enrichment.flush()
    return None


def count_audience(job: JobContext) -> None:
    """events -> audience, and table published_audience if there is one"""
    windowing = _windowing(job)
    published = (
        _audience_table(job) if "published_audience" in job.config.tables else None
    )
    publishing.publish_audience(
        job.read("events"), job.dataset("audience"), windowing, job.progress, published
    )


def count_audience_continuously(job: JobContext) -> StreamingQuery:
    """events -> audience"""
    windowing = _windowing(job)
    return windows.start_final_audience(
        job.stream("events"), job.dataset("audience"), job.run, windowing
    )


def backfill_audience(job: JobContext) -> None:
    """events -> table published_audience"""
    backfill.merge_corrections(
        _audience_table(job), backfill.recount(job.read("events"), _windowing(job))
    )


def slide_audience(job: JobContext) -> StreamingQuery:
    """events -> sliding_audience"""
    size = job.number("windowSizeMs")
    slide = job.number("windowSlideMs")
    return windows.start_sliding_audience(
        job.stream("events"), job.dataset("sliding_audience"), job.run, size, slide
    )


def thin_events(job: JobContext) -> StreamingQuery:
    """events -> first_events"""
    output = job.dataset("first_events")
    return windows.start_first_events(
        job.stream("events"), output, job.run, job.number("windowSizeMs")
    )


def drop_resent_events(job: JobContext) -> StreamingQuery:
    """raw_events -> unique_events"""
    event_id = F.expr(job.settings["id"])
    window_ms = job.number("windowSizeMs")
    return windows.start_dedup(
        job.stream("raw_events"),
        job.dataset("unique_events"),
        job.run,
        event_id,
        window_ms,
    )


def publish_visits(job: JobContext) -> StreamingQuery:
    """events -> visits"""
    gap_ms = job.number("visitGapMs")
    final_after_ms = job.number("finalAfterMs")
    return windows.start_visits(
        job.stream("events"), job.dataset("visits"), job.run, gap_ms, final_after_ms
    )


def keep_client_table(job: JobContext) -> StreamingQuery:
    """clients -> table client_table"""
    client_table = table.open_client_table(job.spark, job.config.table("client_table"))
    return table.start_client_upserts(job.portions("clients"), client_table, job.run)


def keep_live_audience(job: JobContext) -> StreamingQuery:
    """events -> table live_audience"""
    return LiveAudience(job.spark, job.config.table("live_audience")).start(
        job.portions("events"), job.run
    )


def keep_current_channels(job: JobContext) -> StreamingQuery:
    """events -> table current_channels"""
    return CurrentChannels(job.spark, job.config.table("current_channels")).start(
        job.portions("events"), job.run
    )


def keep_activations(job: JobContext) -> StreamingQuery:
    """events, clients -> table activations"""
    activations = Activations(job.spark, job.config.table("activations"))
    return activations.start(job.portions("events"), job.portions("clients"), job.run)


def keep_reach_summaries(job: JobContext) -> StreamingQuery:
    """events -> table reach_summaries"""
    sketch_store = ReachSketchStore(job.spark, job.config.table("reach_summaries"))
    return job.run.each_batch(
        job.portions("events"), lambda batch, _: sketch_store.add(batch)
    )


def archive_events(job: JobContext) -> StreamingQuery:
    """events -> table event_archive"""
    archive_table = archive.open_archive(job.spark, job.config.table("event_archive"))
    return job.run.each_batch(
        job.portions("events"),
        lambda batch, _: archive.archive_events(archive_table, batch),
    )


def purge_deleted_devices(job: JobContext) -> None:
    """clients -> table event_archive"""
    purge.purge_deleted_devices(
        archive.open_archive(job.spark, job.config.table("event_archive")),
        job.read("clients"),
    )


_NORMALISE_DEFAULTS = {"onBadRecord": "quarantine"}
_WINDOW_DEFAULTS = {
    "windowSizeMs": Windowing.size_ms,
    "windowGracePeriodMs": Windowing.grace_ms,
}
_SLIDING_DEFAULTS = {
    "windowSizeMs": windows.SLIDING_WINDOW_MS,
    "windowSlideMs": MINUTE_MS,
}
_VISIT_DEFAULTS = {
    "visitGapMs": windows.VISIT_GAP_MS,
    "finalAfterMs": windows.VISIT_FINAL_AFTER_MS,
}

JOBS = {
    "event_normalise": Job(normalise_events, _NORMALISE_DEFAULTS),
    "client_normalise": Job(normalise_clients, _NORMALISE_DEFAULTS),
    "event_enrich": Job(enrich_events, {"clientRefreshMs": MINUTE_MS}),
    "enrich_at_arrival": Job(enrich_events_at_arrival, {"maxClientLagMs": "unlimited"}),
    "audience_count": Job(count_audience, _WINDOW_DEFAULTS),
    "audience_count_stream": Job(count_audience_continuously, _WINDOW_DEFAULTS),
    "audience_backfill": Job(backfill_audience, _WINDOW_DEFAULTS),
    "sliding_audience_stream": Job(slide_audience, _SLIDING_DEFAULTS),
    "dedup_window_stream": Job(thin_events, {"windowSizeMs": MINUTE_MS}),
    "dedup_id_stream": Job(
        drop_resent_events, {"id": "payload", "windowSizeMs": MINUTE_MS}
    ),
    "channel_visits_stream": Job(publish_visits, _VISIT_DEFAULTS),
    "client_table_upsert": Job(keep_client_table),
    "audience_upsert_stream": Job(keep_live_audience),
    "current_channel_stream": Job(keep_current_channels),
    "activation_join_stream": Job(keep_activations),
    "reach_sketch_rollup": Job(keep_reach_summaries),
    "event_archive_write": Job(archive_events),
    "deleted_device_purge": Job(purge_deleted_devices),
}
