"""Tests for streaming jobs across restarts, failures and micro-batch boundaries."""

import shutil
from operator import itemgetter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    at,
    client,
    deletion,
    deliver,
    make_event,
    create_df,
    measured,
    execute_sql,
    raw,
    rows,
    same,
    write_tables,
)
from viewtally import schemas
from viewtally.catalogue import load_sql_spec
from viewtally.clients.arrival import ArrivalEnrichment, run_enrich_at_arrival
from viewtally.clients.enrich import enrich, union_logs, load_clients, start_enrich
from viewtally.clients.table import start_client_upserts, open_client_table
from viewtally.ingest.normalise import EVENT_FEED, start_normalise
from viewtally.operators.skew import HOT_KEY_ROWS_SETTING
from viewtally.sources import logs
from viewtally.sources.datasets import MAX_BATCH_BYTES_CONF_KEY, FileDataset
from viewtally.sources.tables import SnapshotTable
from viewtally.streaming import windows
from viewtally.streaming.activation import Activations, run_activation_join_stream
from viewtally.streaming.live_tables import CurrentChannels, LiveAudience
from viewtally.streaming.replay import SPAN_CONF_KEY, replay, replay_unordered
from viewtally.streaming.runner import RunConfig

VALID_PAYLOAD = '{"groupId":"news","mac":"m1"}'
DAY_SECONDS = 86_400


class JobHarness:
    """Manages the inputs, outputs and checkpoint of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.run = RunConfig(str(base_dir / "checkpoint"))

    def dataset(self, name, schema):
        return FileDataset(str(self.folder / name), schema)

    def stream(self, records, name="events", schema=schemas.EVENTS):
        """Append `records` to the named dataset and return a streaming DataFrame that reads it."""
        deliver(self.folder / name, records, schema)
        return self.dataset(name, schema).read_stream(self.spark)

    def clients(self, records):
        return self.stream(records, "clients", schemas.CLIENTS)

    def forget_commits_from(self, batch_id):
        """Simulate a crash after batch `batch_id` writes its output but before it commits to the checkpoint."""
        for load_dir in self.folder.glob("*/load-*"):
            if int(load_dir.name.rpartition("-")[2]) > batch_id:
                shutil.rmtree(load_dir)
        for log_name, first_batch_id in (
            ("commits", batch_id),
            ("offsets", batch_id + 1),
        ):
            for path in (self.folder / "checkpoint" / log_name).iterdir():
                if int(path.name.strip(".").partition(".")[0]) >= first_batch_id:
                    path.unlink()


@pytest.fixture
def site(spark, tmp_path):
    return JobHarness(spark, tmp_path)


@pytest.fixture
def counted_state(configure):
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})


def await_query(query):
    query.awaitTermination()
    return query


def count_state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_normalise_resumes_without_data_loss_or_duplication(spark, site):
    output = site.dataset("typed", schemas.EVENTS)
    quarantine = site.dataset("rejected", schemas.QUARANTINE)

    def run_job(*records):
        await_query(
            start_normalise(
                EVENT_FEED,
                site.stream(list(records), "raw", schemas.JSON_LOG),
                output,
                quarantine,
                site.run,
            )
        )

    run_job(raw(0, VALID_PAYLOAD), raw(0, VALID_PAYLOAD), raw(1, "{"))
    site.forget_commits_from(0)
    run_job(raw(2, VALID_PAYLOAD), raw(3, "{}"))
    assert rows(output.read(spark), "log_offset") == [(0,), (0,), (2,)]
    assert rows(quarantine.read(spark), "log_offset", "reason", "payload") == [
        (1, "malformed", "{"),
        (3, "missing:groupId", "{}"),
    ]


def test_new_checkpoint_does_not_skip_batches_written_by_previous_query(spark, site):
    output = site.dataset("typed", schemas.EVENTS)
    stream = site.stream([raw(0, VALID_PAYLOAD)], "raw", schemas.JSON_LOG)
    for checkpoint_name in ("first", "second"):
        await_query(
            start_normalise(
                EVENT_FEED,
                stream,
                output,
                None,
                RunConfig(str(site.folder / checkpoint_name)),
            )
        )
    assert output.read(spark).count() == 2


def test_strict_mode_fails_on_invalid_record(spark, site):
    output = site.dataset("typed", schemas.EVENTS)
    await_query(
        start_normalise(
            EVENT_FEED,
            site.stream([raw(0, VALID_PAYLOAD)], "raw", schemas.JSON_LOG),
            output,
            None,
            site.run,
        )
    )
    stream = site.stream(
        [raw(1, VALID_PAYLOAD), raw(2, '{"groupId":"news"}')], "raw", schemas.JSON_LOG
    )
    with pytest.raises(Exception, match="offset 2: missing:mac"):
        await_query(start_normalise(EVENT_FEED, stream, output, None, site.run))
    assert rows(output.read(spark), "log_offset") == [(0,)]


def test_running_enrichment_picks_up_client_changes(spark, site):
    output = site.dataset("enriched", schemas.ENRICHED_EVENTS)
    table = open_client_table(spark, str(site.folder / "table"))
    clients = site.clients([client(0, "m", "C1")])
    events = site.stream(
        [
            make_event(0, 0, None, "m", key="any"),
            make_event(1, 0, "c", "m", key=None),
            make_event(2, 0, "c", "other"),
        ]
    )
    query = start_enrich(
        events,
        clients,
        table,
        output,
        RunConfig(site.run.checkpoint, "50 milliseconds"),
        refresh_ms=0,
    )
    try:
        for offset, change in [(3, client(1, "m", "C2")), (4, deletion(2, "m"))]:
            query.processAllAvailable()
            site.clients([change])
            site.stream([make_event(offset, 0, "c", "m")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(output.read(spark), "log_offset", "record_key", "clientid") == [
        (0, "any", "C1"),
        (3, "m", "C2"),
    ]


def test_enrichment_resumes_backlog_without_rereading_client_records(
    spark, site, configure
):
    configure({MAX_BATCH_BYTES_CONF_KEY: "1"})
    output = site.dataset("enriched", "log_offset bigint, id string")
    table = open_client_table(spark, f"{site.folder}/t")
    clients = site.clients([client(0, "m", "C1")])
    for offset in range(3):
        site.stream([make_event(offset, 0, "c", "M")])
    events = (
        site.dataset("events", schemas.EVENTS).in_portions(spark).read_stream(spark)
    )
    enrich_options = {
        "key": F.lower("record_key"),
        "columns": ["log_offset", F.col("client.client_id").alias("id")],
    }

    assert (
        len(
            await_query(
                start_enrich(events, clients, table, output, site.run, **enrich_options)
            ).recentProgress
        )
        == 3
    )
    site.forget_commits_from(1)
    (site.folder / "clients" / "0.parquet").write_bytes(
        b"deliberately corrupted for the test"
    )
    await_query(
        start_enrich(events, clients, table, output, site.run, **enrich_options)
    )
    assert rows(output.read(spark)) == [(offset, "C1") for offset in range(3)]


def test_enrichment_finds_latest_client_records_in_one_shuffle(spark, site):
    output = site.dataset("enriched", schemas.ENRICHED_EVENTS)
    table = open_client_table(spark, str(site.folder / "table"))
    clients = site.clients(
        [client(device, str(device), "C1") for device in range(1_000)]
    )
    with measured(spark) as metrics:
        await_query(
            start_enrich(
                site.stream([make_event(0, 0, "c", "7")]),
                clients,
                table,
                output,
                site.run,
            )
        )
    assert rows(output.read(spark), "iptvmac", "clientid") == [("7", "C1")]
    assert metrics.rows_shuffled < 1_100


def test_duplicate_and_incomplete_client_records_do_not_fan_out_events(spark, site):
    output = site.dataset("enriched", schemas.ENRICHED_EVENTS)
    table = open_client_table(spark, str(site.folder / "table"))
    empty_client = {**client(3, "", None), "client": {"client_id": None, "mac": None}}
    initial_clients = [
        client(0, "m", "C0"),
        client(1, "m", "C1"),
        client(2, "gone", "C2"),
        empty_client,
        client(4, None, "C4"),
    ]

    def run_job(offset, changes):
        events = [
            make_event(offset, 0, "c", mac, key="any")
            for mac in ("m", "m", "gone", "", None)
        ]
        await_query(
            start_enrich(
                site.stream(events), site.clients(changes), table, output, site.run
            )
        )
        return rows(
            output.read(spark).filter(F.col("log_offset") == offset),
            "iptvmac",
            "clientid",
        )

    assert same(
        run_job(0, initial_clients * 2),
        [("m", "C1"), ("m", "C1"), ("gone", "C2"), ("", None)],
    )
    changes = [*initial_clients, client(5, "m", "C5"), deletion(6, "gone")]
    assert same(run_job(1, changes), [("m", "C5"), ("m", "C5"), ("", None)])


def test_enrich_supports_streaming_dataframes(spark, site):
    output = site.dataset("enriched", "lookup_key string")
    clients = load_clients(create_df(spark, [client(0, "c", "C1")], schemas.CLIENTS))
    events = site.stream([make_event(0, 0, "c", "m"), make_event(1, 0, "d", "m")])
    await_query(
        site.run.append(enrich(events, clients, "group_id", ["lookup_key"]), output)
    )
    assert rows(output.read(spark)) == [("c",)]


class ArrivalEnrichmentHarness:
    """Runs the arrival-time enrichment job, restarting it for each batch of input."""

    def __init__(self, site, **options):
        self.site = site
        self.options = options
        self.output = site.dataset("enriched", schemas.ENRICHED_EVENTS)

    def job(self):
        return ArrivalEnrichment(
            self.site.spark,
            str(self.site.folder / "known"),
            self.output,
            **self.options,
        )

    def deliver(self, events=(), clients=()):
        await_query(
            self.job().start(
                self.site.stream(list(events)),
                self.site.clients(list(clients)),
                self.site.run,
            )
        )

    def enriched(self):
        return rows(self.output.read(self.site.spark), "log_offset", "clientid")


def test_reprocessed_batch_is_enriched_as_of_arrival_time(site):
    harness = ArrivalEnrichmentHarness(site)
    # The client stream runs ahead of the event stream.
    clients = [client(0, "m", "C1", 10), client(1, "m", "C2", 30)]
    harness.deliver([make_event(0, 5, "c", "m"), make_event(1, 10, "c", "m")], clients)
    site.forget_commits_from(0)
    harness.deliver(
        [
            make_event(2, 20, "c", "m"),
            make_event(3, 35, "c", "m"),
            make_event(4, 40, "c", "m"),
        ],
        [deletion(2, "m", 40)],
    )
    harness.job().flush()
    assert harness.enriched() == [(1, "C1"), (2, "C1"), (3, "C2")]


def test_running_arrival_enrichment_waits_for_tied_and_lagging_client_records(site):
    harness = ArrivalEnrichmentHarness(site)
    events = site.stream(
        [
            make_event(0, 10, "c", "m"),
            make_event(1, DAY_SECONDS, "c", "m"),
            make_event(2, 3 * DAY_SECONDS, "c", "m"),
        ]
    )
    job = harness.job()
    query = job.start(
        events,
        site.clients([client(0, "m", "C1", 10)]),
        RunConfig(site.run.checkpoint, "50 milliseconds"),
    )
    try:
        for change in (
            client(1, "m", "C2", 10),
            client(2, "m", "C3", 20),
            deletion(3, "m", 2 * DAY_SECONDS),
        ):
            query.processAllAvailable()
            site.clients([change])
        query.processAllAvailable()
    finally:
        query.stop()
    harness.deliver(clients=[client(4, "other", "C4", 4 * DAY_SECONDS)])
    assert harness.enriched() == [(0, "C2"), (1, "C3")]
    assert rows(job.table.read(), "log_offset", "client") == [(3, None)]


def test_flush_failure_after_output_write_does_not_duplicate_events(site, monkeypatch):
    harness = ArrivalEnrichmentHarness(site)
    original_replace = SnapshotTable.replace
    harness.deliver([make_event(0, 20, "c", "m")], [client(0, "m", "C1", 10)])

    def fail_on_final_replace(table, df, note):
        if not note["flushing"]:
            raise OSError("interrupted")
        original_replace(table, df, note)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(SnapshotTable, "replace", fail_on_final_replace)
        harness.job().flush()
    harness.deliver(clients=[client(1, "m", "C2", 30)])
    assert harness.enriched() == [(0, "C1")]


def test_events_are_emitted_after_max_lag_when_client_stream_is_idle(site):
    harness = ArrivalEnrichmentHarness(site, max_lag_ms=60_000)
    harness.deliver(
        [make_event(0, 20, "c", "m"), make_event(1, 100, "c", "m")],
        [client(0, "m", "C1", 10)],
    )
    assert harness.enriched() == [(0, "C1")]


def test_arrival_enrichment_reads_stored_clients_once_per_batch(spark, site):
    harness = ArrivalEnrichmentHarness(site)
    num_devices = 1_000
    for start_offset in (0, num_devices):
        stored_clients = [
            client(start_offset + device, str(device), "C1")
            for device in range(num_devices)
        ]
        harness.job().table.upsert(create_df(spark, stored_clients, schemas.CLIENTS))
    harness.deliver(
        clients=[
            client(2 * num_devices + device, str(device), "C2", 10)
            for device in range(num_devices)
        ]
    )
    with measured(spark) as metrics:
        harness.deliver(
            [make_event(0, 5, "c", "7"), make_event(1, 15, "c", "7")],
            [deletion(3 * num_devices, "7", 20)],
        )
    assert harness.enriched() == [(0, "C1"), (1, "C2")]
    assert metrics.rows_read < 3 * num_devices + 100


def test_arrival_enrichment_keeps_duplicates_and_empty_clients_and_drops_null_keys(
    site,
):
    harness = ArrivalEnrichmentHarness(site)
    empty_client = {**client(1, "", None), "client": {"client_id": None, "mac": None}}
    events = [
        make_event(0, 10, None, "m"),
        make_event(1, 10, "c", ""),
        make_event(2, 10, "c", None, key="m"),
    ]
    harness.deliver()
    harness.deliver(
        events * 2, [client(0, "m", "C1"), empty_client, client(2, None, "C2")] * 2
    )
    harness.deliver(
        [make_event(3, 30, "c", "m", key=None), make_event(4, 30, "c", "")],
        [deletion(3, "", 20)],
    )
    harness.job().flush()
    assert harness.enriched() == [(0, "C1"), (0, "C1"), (1, None), (1, None)]


def test_stale_record_does_not_restore_deleted_device(spark, site):
    table = open_client_table(spark, str(site.folder / "table"))
    for batch in (
        [deletion(5, "a"), deletion(6, "b"), client(7, None, "C0")],
        [client(4, "a", "C1"), client(8, "b", "C2")],
    ):
        await_query(start_client_upserts(site.clients(batch), table, site.run))
    assert rows(table.read(), "record_key", "client.client_id") == [
        ("a", None),
        ("b", "C2"),
    ]


def test_open_windows_survive_restart_and_closed_windows_are_evicted(
    spark, site, counted_state
):
    output = site.dataset("audience", schemas.AUDIENCE_WINDOWS)

    def run_job(*records):
        return await_query(
            windows.start_final_audience(site.stream(list(records)), output, site.run)
        )

    run_job(
        make_event(0, 10, "news", "a"),
        make_event(1, 64.999, "news", "a"),
        make_event(2, 900, None, "a"),
    )
    assert rows(output.read(spark)) == []
    run_job(
        make_event(3, 20, "news", "a"),
        make_event(4, 30, "news", None),
        make_event(5, 65, "news", "b"),
    )
    site.forget_commits_from(3)
    query = run_job(
        make_event(6, 40, "news", "too late"), make_event(7, 125, "film", "a")
    )
    assert rows(output.read(spark)) == [
        ("news", at(0), at(60), 2),
        ("news", at(60), at(120), 2),
    ]
    assert count_state_rows(query) == 1


def test_streaming_audience_is_bounded_by_on_time_and_total_counts(spark, data_dir):
    violations_sql = """
        WITH judged AS (
            SELECT group_id AS channel, mac, date_trunc('minute', event_ts) AS window_start,
                   window_start + INTERVAL 65 SECOND > max(event_ts) OVER (ORDER BY arrived_at) AS safe,
                   window_start + INTERVAL 65 SECOND <= max(event_ts) OVER () AS closed
            FROM tv_events WHERE group_id IS NOT NULL),
        bounds AS (
            SELECT channel, window_start, count(DISTINCT (mac, 0)) FILTER (safe) AS low,
                   count(DISTINCT (mac, 0)) AS high
            FROM judged WHERE closed GROUP BY ALL)
        SELECT * FROM bounds FULL JOIN result USING (channel, window_start)
        QUALIFY high IS NULL OR coalesce(audience, 0) NOT BETWEEN low AND high
             OR count(*) OVER (PARTITION BY channel, window_start) > 1"""
    assert (
        execute_sql(
            data_dir,
            violations_sql,
            result=windows.run_audience_count_stream(spark, data_dir),
        )
        == []
    )


def test_first_events_are_emitted_immediately_and_duplicates_are_dropped(
    spark, site, counted_state
):
    output = site.dataset("first", schemas.FIRST_EVENTS)

    def run_job(*records):
        return await_query(
            windows.start_first_events(site.stream(list(records)), output, site.run)
        )

    run_job(make_event(0, 59, "news", "a"), make_event(1, 59, None, None))
    assert output.read(spark).count() == 2
    site.forget_commits_from(0)
    run_job(
        make_event(2, 1, "news", "a", arrived=61),
        make_event(3, 2, None, None, arrived=61),
        make_event(4, 60, "news", "a"),
    )
    query = run_job(
        make_event(5, 3_000, "news", "a"), make_event(6, 3, "film", "a", arrived=3_000)
    )
    assert rows(output.read(spark), "log_offset") == [(0,), (1,), (4,), (5,)]
    assert count_state_rows(query) == 1


def test_dedup_drops_duplicates_by_custom_id_and_keeps_no_state_for_null_ids(
    spark, site, counted_state
):
    output = site.dataset("unique", schemas.EVENTS)

    def run_job(*records):
        return await_query(
            windows.start_dedup(
                site.stream(list(records)), output, site.run, F.upper("mac"), 120_000
            )
        )

    first_batch = [
        make_event(1, 100, "c", "A", arrived=1),
        make_event(0, 1, "c", "a", arrived=2),
        *[make_event(2, 3, "c", None)] * 2,
    ]
    assert count_state_rows(run_job(*first_batch)) == 1
    site.forget_commits_from(0)
    run_job(make_event(3, 119, "c", "a"), make_event(4, 120, "c", "a"))
    query = run_job(
        make_event(5, 5, "c", "a", arrived=3_000), make_event(6, 3_000, "c", "a")
    )
    assert rows(output.read(spark), "log_offset") == [
        (1,),
        (2,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert count_state_rows(query) == 1
    with pytest.raises(ValueError, match="must be positive"):
        windows.start_dedup(site.stream([]), output, site.run, "mac", 0)


def test_sliding_windows_survive_restart_and_closed_windows_are_evicted(
    spark, site, counted_state
):
    output = site.dataset("sliding", schemas.AUDIENCE_WINDOWS)

    def run_job(*records):
        return await_query(
            windows.start_sliding_audience(site.stream(list(records)), output, site.run)
        )

    assert count_state_rows(run_job(make_event(0, 10, "news", "a"))) == 5
    run_job(
        make_event(1, 70, "news", "a"),
        make_event(2, 80, "news", "b"),
        make_event(3, 720, "film", "a"),
    )
    assert same(
        rows(output.read(spark), "window_end", "audience"), [(at(60), 1), (at(120), 2)]
    )
    site.forget_commits_from(3)
    query = run_job(make_event(4, 9_000, "film", "a"))
    expected = [(at(60), 1), *[(at(end), 2) for end in range(120, 361, 60)]]
    assert same(
        rows(output.read(spark).filter("channel = 'news'"), "window_end", "audience"),
        expected,
    )
    assert count_state_rows(query) == 5


def test_visits_are_finalised_with_microsecond_precision(spark, site):
    output = site.dataset("visits", schemas.VISITS)
    events = [
        make_event(offset, end, "news", str(end))
        for offset, end in enumerate([0.0005, 0.0007, 0.000_701, 1_800.0007])
    ]
    await_query(windows.start_visits(site.stream(events), output, site.run))
    assert rows(output.read(spark), "visit_end") == [(at(0.0005),), (at(0.0007),)]


def test_late_event_merges_two_visits_across_restart(spark, site, counted_state):
    output = site.dataset("visits", schemas.VISITS)
    batches = [
        [make_event(0, 0, "news", "a"), make_event(1, 1_200, "news", "a", arrived=900)],
        [
            make_event(2, 600, "news", "a", arrived=900),
            make_event(3, 1_800.001, "news", "a"),
        ],
        [make_event(4, 3_000, "film", "b")],
    ]
    for batch in batches:
        query = await_query(windows.start_visits(site.stream(batch), output, site.run))
    assert rows(output.read(spark)) == [("a", "news", at(0), at(1_200))]
    assert count_state_rows(query) == 2


def test_live_audience_counts_each_device_once_regardless_of_lateness(spark, site):
    audience = LiveAudience(spark, str(site.folder / "live"))
    await_query(
        audience.start(
            site.stream(
                [
                    make_event(0, 10, "news", "a"),
                    make_event(1, 3 * DAY_SECONDS, "news", "a"),
                ]
            ),
            site.run,
        )
    )
    assert rows(audience.counts.read()) == [
        ("news", at(0), 1),
        ("news", at(3 * DAY_SECONDS), 1),
    ]
    site.forget_commits_from(0)
    await_query(
        audience.start(
            site.stream(
                [make_event(2, 20, "news", "a"), make_event(3, 30, "news", None)]
            ),
            site.run,
        )
    )
    assert rows(audience.counts.read()) == [
        ("news", at(0), 2),
        ("news", at(3 * DAY_SECONDS), 1),
    ]


def test_stale_event_does_not_overwrite_current_channel(spark, site):
    channels = CurrentChannels(spark, str(site.folder / "current"))
    for batch in (
        [make_event(0, 700, None, "a"), make_event(1, 100, "news", "b")],
        [make_event(2, 50, "film", "a")],
    ):
        await_query(channels.start(site.stream(batch), site.run))
    assert rows(channels.read()) == [
        ("a", None, at(50), at(700), True),
        ("b", "news", at(100), at(100), False),
    ]


def test_activations_match_regardless_of_which_stream_is_read_first(spark, site):
    activations = Activations(spark, str(site.folder / "activations"))

    def run_job(events, clients):
        await_query(
            activations.start(site.stream(events), site.clients(clients), site.run)
        )

    run_job(
        [make_event(0, DAY_SECONDS + 5, "c", "early"), make_event(1, 500, "c", "late")],
        [client(0, "late", "C1", 100), client(1, "slow", "C2", 0)],
    )
    site.forget_commits_from(0)
    run_job(
        [
            make_event(2, 100, "c", "late"),
            make_event(3, 99, "c", "late"),
            make_event(4, DAY_SECONDS, "c", "slow"),
        ],
        [client(2, "early", "C3", 10)],
    )
    assert same(
        rows(activations.results.read(), "record_key", "first_event_ts"),
        [("late", at(100)), ("slow", None), ("early", at(DAY_SECONDS + 5))],
    )


def test_activations_shuffle_assignments_twice_and_do_not_rewrite_unchanged_results(
    spark, tmp_path
):
    activations = Activations(spark, str(tmp_path))
    num_devices = 1_000

    def add_with_metrics(events=(), clients=()):
        with measured(spark) as metrics:
            activations.add(
                create_df(spark, list(events)),
                create_df(spark, list(clients), schemas.CLIENTS),
            )
        return metrics

    assert (
        add_with_metrics(
            clients=[client(device, str(device), "C1") for device in range(num_devices)]
        ).rows_shuffled
        < 2 * num_devices + 100
    )
    add_with_metrics([make_event(0, DAY_SECONDS - 0.000_001, "c", "7")])
    written_df = spark.read.parquet(str(tmp_path / "results"))
    assert written_df.count() == num_devices + 1
    assert add_with_metrics([make_event(1, 2 * DAY_SECONDS, "c", "8")]).rows_read < 100
    activated_df = activations.results.read().filter("first_event_ts IS NOT NULL")
    assert rows(activated_df, "record_key", "first_event_ts") == [
        ("7", at(DAY_SECONDS - 0.000_001))
    ]


@pytest.mark.parametrize("hot_rows", ["1", "1000000"])
def test_activations_handle_tied_duplicate_and_incomplete_records(
    spark, tmp_path, configure, hot_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_rows})
    tied_clients = [client(offset, "m", None, 100) for offset in range(30)]
    other_clients = [
        client(30, "m", "C1", 100 - DAY_SECONDS),
        client(31, "m", "C1", 50),
        client(32, "m", "C1", 200),
    ]
    edge_cases = [client(33, "", "C2"), client(34, None, "C3"), deletion(35, "m", 100)]
    events = [
        make_event(0, 100, "c", "m"),
        make_event(1, 200 + DAY_SECONDS, "c", "m"),
        make_event(2, 5, None, ""),
        make_event(3, 5, "c", None),
    ]
    activations = Activations(spark, str(tmp_path))
    activations.add(
        create_df(spark, events * 2),
        create_df(
            spark, [*tied_clients, *other_clients, *edge_cases] * 2, schemas.CLIENTS
        ),
    )
    expected = [
        *[(offset, at(100)) for offset in range(30)],
        (30, None),
        (31, at(100)),
        (32, None),
        (33, at(5)),
    ]
    assert same(
        rows(activations.results.read(), "log_offset", "first_event_ts"), expected
    )


def test_activations_are_independent_of_batch_boundaries(spark, site, odd_dir):
    tables = odd_tables.generate_tables(seed=1)
    activations = Activations(spark, str(site.folder / "activations"))
    for batch_index in range(3):
        events = site.stream(tables[logs.EVENTS][batch_index::3])
        clients = site.clients(tables[logs.CLIENTS][batch_index::3])
        await_query(activations.start(events, clients, site.run))
    assert_matches_sql(
        activations.results.read(), load_sql_spec(run_activation_join_stream), odd_dir
    )


def test_arrival_enrichment_is_independent_of_batch_boundaries(spark, site, odd_dir):
    tables = odd_tables.generate_tables(seed=1)
    harness = ArrivalEnrichmentHarness(site)
    events, clients = (
        sorted(tables[name], key=itemgetter("arrived_at"))
        for name in (logs.EVENTS, logs.CLIENTS)
    )
    # The event stream starts far ahead, then the client stream overtakes it.
    harness.deliver(events[:1_200], clients[:15])
    harness.deliver(events[1_200:1_500], clients[15:-10])
    harness.deliver(events[1_500:], clients[-10:])
    harness.job().flush()
    result_df = harness.output.read(spark).drop("event_ts", "arrived_at")
    assert_matches_sql(result_df, load_sql_spec(run_enrich_at_arrival), odd_dir)


def batch_recorder(batches):
    def record_offsets(batch_df, _):
        batches.append(sorted(offset for (offset,) in rows(batch_df, "log_offset")))

    return lambda stream, run_config: run_config.each_batch(stream, record_offsets)


def test_replay_batches_by_fixed_arrival_intervals_despite_outliers(spark, configure):
    configure({SPAN_CONF_KEY: "1000"})
    events = [
        make_event(offset, 0, "c", "m", arrived=-(offset // 2)) for offset in range(12)
    ]
    batches = []
    replay(
        create_df(
            spark, [*events, make_event(12, 0, "c", "m", arrived=-365 * DAY_SECONDS)]
        ),
        batch_recorder(batches),
    )
    assert batches == [[12], *([offset, offset + 1] for offset in range(10, -1, -2))]
    assert spark.streams.active == []


def test_replay_aligns_secondary_log_with_primary_batches(spark, configure):
    configure({SPAN_CONF_KEY: "10000"})
    events = create_df(
        spark,
        [
            make_event(offset, seconds, "c", "m")
            for offset, seconds in enumerate([5, 35, 45])
        ],
    )
    changes = [
        client(offset, "m", "C1", seconds)
        for offset, seconds in enumerate([-DAY_SECONDS, 9, 20, DAY_SECONDS], 10)
    ]
    clients = create_df(spark, changes, schemas.CLIENTS)
    batches = []
    replay(
        events,
        lambda left, right, run_config: batch_recorder(batches)(
            union_logs(left, right), run_config
        ),
        [clients],
    )
    # The two sources poll for new files sequentially, so one replay interval may span two micro-batches.
    offsets = [offset for batch in batches for offset in batch]
    assert len(batches) >= 3 and [
        set(offsets[:3]),
        set(offsets[3:5]),
        set(offsets[5:]),
    ] == [{0, 10, 11}, {1, 12}, {2, 13}]


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_replay_with_short_intervals_drops_late_record_at_any_parallelism(
    spark, tmp_path, configure, partitions
):
    configure({SPAN_CONF_KEY: "5000", "spark.sql.shuffle.partitions": partitions})
    events = [
        make_event(0, 30, "news", "a"),
        make_event(1, 65, "news", "b"),
        make_event(2, 40, "news", "b", arrived=70),
    ]
    result_df = windows.run_audience_count_stream(
        spark, write_tables(tmp_path, {logs.EVENTS: events})
    )
    assert rows(result_df) == [("news", at(0), at(60), 1)]


def test_log_exceeding_max_batch_bytes_is_replayed_in_place(spark, site, configure):
    configure({MAX_BATCH_BYTES_CONF_KEY: "1"})
    batches = []
    for offset in range(4):
        site.stream([make_event(offset, 0, "c", "m")])
    replay_unordered(
        spark, site.dataset("events", schemas.EVENTS), batch_recorder(batches)
    )
    # All events share an arrival time, so batching by time would have produced a single batch.
    assert sorted(batches) == [[0], [1], [2], [3]]


def test_streaming_on_cluster_requires_explicit_shuffle_partitions(site):
    session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf={})
    with pytest.raises(ValueError, match="set spark.sql.shuffle.partitions"):
        site.run.each_batch(SimpleNamespace(sparkSession=session), print)
