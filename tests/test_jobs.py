"""Test launching jobs by name, from a config and from the CLI."""

from pathlib import Path

import pytest

from tests.support import at, client, deletion, deliver, make_event, raw, rows
from viewtally import schemas
from viewtally.__main__ import main
from viewtally.audience.backfill import audience_table
from viewtally.audience.sketches import ReachSketchStore
from viewtally.catalogue import discover_reports
from viewtally.clients.table import open_client_table
from viewtally.ingest.archive import open_archive
from viewtally.plans import chains
from viewtally.plans.built_in import JOBS
from viewtally.plans.config import DEFAULT_SCHEMAS, Config, ConfigError
from viewtally.plans.context import Job
from viewtally.plans.jobs import complete_jobs, start_job
from viewtally.sources.kafka import KafkaDataset
from viewtally.streaming.activation import Activations
from viewtally.streaming.live_tables import CurrentChannels, LiveAudience

# Maps each table name to a function that reads the table from its location.
TABLES = {
    "activations": lambda spark, location: Activations(spark, location).results.read(),
    "client_table": lambda spark, location: open_client_table(spark, location).read(),
    "published_audience": lambda spark, location: audience_table(
        spark, location
    ).read(),
    "current_channels": lambda spark, location: CurrentChannels(spark, location).read(),
    "event_archive": lambda spark, location: open_archive(spark, location).read(),
    "live_audience": lambda spark, location: LiveAudience(
        spark, location
    ).counts.read(),
    "reach_summaries": lambda spark, location: ReachSketchStore(
        spark, location
    ).rolling_reach(),
}


def copy_events(job):
    return job.run.append(
        job.stream("events").filter(job.settings["only"]), job.dataset("copy")
    )


COPY_EVENTS = Job(copy_events, {"only": "true"})


def make_config(base_dir, **options):
    datasets = {name: {"location": str(base_dir / name)} for name in DEFAULT_SCHEMAS}
    datasets["copy"] = {
        "location": str(base_dir / "copy"),
        "schema": schemas.EVENTS,
        "format": "json",
    }
    tables = {name: str(base_dir / name) for name in [*TABLES, "known_clients"]}
    return Config(
        datasets, tables=tables, checkpoints=str(base_dir / "checkpoints"), **options
    )


def make_raw_event(offset, seconds, mac):
    return raw(offset, f'{{"groupId":"news","mac":"{mac}"}}', seconds)


def test_audience_and_enrichment_pipelines_resume_from_checkpoints(spark, tmp_path):
    config = make_config(tmp_path)
    deliver(
        tmp_path / "raw_clients",
        [raw(0, '{"clientId":"C1","mac":"x"}', key="a"), raw(1, None, key="a")],
        schemas.JSON_LOG,
    )
    batches = [
        [make_raw_event(0, 10, "a"), make_raw_event(1, 70, "b"), raw(2, "{", 900)],
        [make_raw_event(3, 80, "a"), make_raw_event(4, 130, "b")],
        [],
    ]
    for batch, expected_count in zip(batches, [1, 2, 2], strict=True):
        deliver(tmp_path / "raw_events", batch, schemas.JSON_LOG)
        assert chains.raw_to_audience(spark, config).count() == expected_count
        assert chains.raw_to_enriched(spark, config).count() == expected_count
    assert [
        config.dataset(name).read(spark).count()
        for name in ("rejected_events", "rejected_clients")
    ] == [1, 1]


@pytest.mark.parametrize("name", ["audience_count", "audience_count_stream"])
def test_settings_override_defaults_per_key(spark, tmp_path, name):
    deliver(
        tmp_path / "events",
        [
            make_event(0, 10, "news", "a"),
            make_event(1, 100, "news", "b"),
            make_event(2, 125, "news", "a"),
        ],
    )
    config = make_config(
        tmp_path,
        jobs={name: {"windowSizeMs": "120000"}, "event_enrich": {"clientRefreshMs": 0}},
    )
    complete_jobs(spark, [name], config)
    assert rows(config.dataset("audience").read(spark)) == [
        (
            "news",
            "Audience for channel: newsfrom 1740960000000 To 1740960120000is : 2",
            at(0),
        )
    ]


@pytest.mark.parametrize(
    ("names", "output", "size"),
    [
        (["enrich_at_arrival"], "enriched_events", 2),
        (["sliding_audience_stream"], "sliding_audience", 5),
        (["dedup_window_stream"], "first_events", 2),
        (["channel_visits_stream"], "visits", 1),
        (["audience_backfill"], "published_audience", 1),
        (["client_table_upsert"], "client_table", 2),
        (["audience_upsert_stream"], "live_audience", 2),
        (["current_channel_stream"], "current_channels", 2),
        (["activation_join_stream"], "activations", 1),
        (["reach_sketch_rollup"], "reach_summaries", 2),
        (["event_archive_write", "deleted_device_purge"], "event_archive", 2),
    ],
)
def test_built_in_jobs_are_idempotent(spark, tmp_path, names, output, size):
    deliver(
        tmp_path / "events",
        [
            make_event(0, 10, "news", "a"),
            make_event(1, 20, "news", "a"),
            make_event(2, 9_000, "film", "b"),
        ],
    )
    deliver(
        tmp_path / "clients", [client(0, "a", "C1"), deletion(1, "b")], schemas.CLIENTS
    )
    config = make_config(tmp_path)
    for name in names * 2:
        complete_jobs(spark, [name], config)
    output_df = (
        TABLES[output](spark, config.table(output))
        if output in TABLES
        else config.dataset(output).read(spark)
    )
    assert output_df.count() == size


def test_backfill_corrects_published_audience(spark, tmp_path):
    deliver(
        tmp_path / "events",
        [
            make_event(0, 10, "news", "a"),
            make_event(1, 70, "news", "a"),
            make_event(2, 20, "news", "late"),
        ],
    )
    config = make_config(tmp_path)
    for name, expected_audience in [
        ("audience_count", 1),
        ("audience_backfill", 2),
        ("audience_count", 2),
    ]:
        complete_jobs(spark, [name], config)
        assert rows(
            audience_table(spark, config.table("published_audience")).read()
        ) == [("news", at(0), expected_audience)]


def test_deduplication_key_is_configurable(spark, tmp_path):
    deliver(
        tmp_path / "raw_events",
        [raw(0, "a"), raw(1, "A"), raw(2, "b")],
        schemas.JSON_LOG,
    )
    config = make_config(tmp_path, jobs={"dedup_id_stream": {"id": "lower(payload)"}})
    complete_jobs(spark, ["dedup_id_stream"], config)
    assert rows(config.dataset("unique_events").read(spark), "log_offset") == [
        (0,),
        (2,),
    ]


@pytest.mark.parametrize("name", ["copy_events", f"{__name__}:COPY_EVENTS"])
def test_custom_job_runs_by_name_or_import_path(spark, tmp_path, name):
    deliver(
        tmp_path / "events",
        [make_event(0, 0, "news", "a"), make_event(1, 0, "film", "a")],
    )
    config = make_config(tmp_path, jobs={name: {"only": "group_id = 'film'"}})
    complete_jobs(spark, [name], config, {**JOBS, "copy_events": COPY_EVENTS})
    assert rows(config.dataset("copy").read(spark), "log_offset") == [(1,)]


def test_job_failure_stops_other_jobs(spark, tmp_path):
    deliver(tmp_path / "raw_events", [raw(0, "{")], schemas.JSON_LOG)
    deliver(tmp_path / "raw_clients", [], schemas.JSON_LOG)
    config = make_config(
        tmp_path, jobs={"event_normalise": {"onBadRecord": "stop"}}, interval="1 second"
    )
    with pytest.raises(Exception, match="malformed"):
        complete_jobs(spark, ["client_normalise", "event_normalise"], config)
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("name", "settings", "message"),
    [
        (
            "nothing",
            {},
            "unknown job 'nothing'; the known ones are: .*audience_count, ",
        ),
        ("no.such:module", {}, "unknown job"),
        ("os:getcwd", {}, "is not a Job"),
        ("audience_count", {"windowSizeMs": "0"}, "must be positive"),
        ("audience_count", {"windowGracePeriodMs": "-1"}, "must not be negative"),
        ("audience_count", {"windowSizeMs": "1m"}, "whole number"),
        (
            "audience_count",
            {"windowSize": "1"},
            "no setting windowSize; it has: windowGracePeriodMs, windowSizeMs",
        ),
        ("event_normalise", {"onBadRecord": "skip"}, "'quarantine' or 'stop'"),
    ],
)
def test_rejects_invalid_job_or_setting(spark, tmp_path, name, settings, message):
    with pytest.raises(ValueError, match=message):
        start_job(spark, name, make_config(tmp_path, jobs={name: settings}))


def test_rejects_settings_for_unknown_job(spark, tmp_path):
    with pytest.raises(ConfigError, match="unknown job 'audience_cout'"):
        start_job(
            spark,
            "audience_count",
            make_config(tmp_path, jobs={"audience_cout": {"windowSizeMs": "1"}}),
        )


def test_rejects_invalid_dataset_or_table():
    with pytest.raises(
        ConfigError,
        match="unknown dataset 'other'; the known ones are: audience, events",
    ):
        Config({"events": {"location": "a"}, "audience": {"location": "b"}}).dataset(
            "other"
        )
    with pytest.raises(ConfigError, match="'events' has no location"):
        Config({"events": {"format": "json"}})
    with pytest.raises(ConfigError, match="'other' needs a schema"):
        Config({"other": {"location": "a"}})
    with pytest.raises(ValueError, match="needs a schemaId"):
        Config({"events": {"location": "topic", "format": "kafka"}})
    with pytest.raises(ValueError, match="no Avro record"):
        Config({"audience": {"location": "a", "schemaId": 1}})
    with pytest.raises(ConfigError, match="unknown dataset property 'fromat'"):
        Config({"events": {"location": "a", "fromat": "json"}})
    with pytest.raises(
        ConfigError, match="unknown table 'live_audience'; the known ones are: none"
    ):
        Config({}).table("live_audience")


def test_example_configs_are_valid():
    examples_dir = Path(__file__).parents[1] / "examples"
    file_config, kafka_config = (
        Config.from_file(str(examples_dir / name))
        for name in ("files.toml", "kafka.toml")
    )
    assert (
        file_config.datasets.keys()
        == kafka_config.datasets.keys()
        == DEFAULT_SCHEMAS.keys()
    )
    assert isinstance(kafka_config.dataset("events").messages, KafkaDataset)
    assert file_config.tables.keys() == {*TABLES, "known_clients"}
    for config in (file_config, kafka_config):
        assert all(
            settings.keys() <= JOBS[name].defaults.keys()
            for name, settings in config.jobs.items()
        )


def test_readme_lists_all_jobs_and_reports():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*JOBS, *discover_reports()] if f"`{name}`" not in readme
    ] == []


def test_cli_commands(spark, tmp_path, sample_dir, capsys, monkeypatch):
    monkeypatch.setattr("viewtally.__main__.create_session", lambda *_: spark)
    main(["list"])
    assert "top_channels" in capsys.readouterr().out

    main(
        [
            "report",
            "device_retention",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "retention"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "retention")).count() > 0

    main(["report", "audience_forecast", "--data", sample_dir, "--day", "2025-03-05"])
    assert "2025-03-05" in capsys.readouterr().out

    config_path = tmp_path / "config.toml"
    config_path.write_text(
        f'[datasets]\nevents.location = "{sample_dir}/tv_events.parquet"\naudience.location = "{tmp_path}/audience"\n'
    )
    main(["job", "audience_count", "--config", str(config_path)])
    assert (
        Config.from_file(str(config_path)).dataset("audience").read(spark).count() > 0
    )

    with pytest.raises(SystemExit):
        main(["job", "nothing", "--config", str(config_path)])
    assert "unknown job" in capsys.readouterr().err
