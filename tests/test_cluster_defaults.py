"""Tests that streaming reports run on a cluster with no state partition count configured."""

import pytest

from tests.support import (
    assert_matches_sql,
    avro_message,
    client,
    make_event,
    raw,
    rows,
    write_tables,
)
from viewtally.catalogue import discover_reports, load_sql_spec
from viewtally.schemas import EVENT_SCHEMA_ID
from viewtally.sources import logs
from viewtally.streaming import runner

EXPECTED_ROW_COUNTS = {
    "activation_join_stream": 1,
    "audience_count_stream": 1,
    "audience_upsert_stream": 2,
    "avro_to_enriched": 2,
    "channel_visits_stream": 1,
    "client_normalise": 1,
    "client_table_upsert": 1,
    "current_channel_stream": 1,
    "dedup_id_stream": 2,
    "dedup_window_stream": 2,
    "enrich_at_arrival": 2,
    "event_enrich": 2,
    "event_normalise": 2,
    "raw_to_audience": 1,
    "raw_to_avro": 2,
    "raw_to_enriched": 2,
    "sliding_audience_stream": 5,
}


@pytest.fixture
def one_box_dir(spark, tmp_path):
    """Write synthetic tables for one device that is assigned to a client, then sends two events over a day apart."""
    offsets_and_times = list(enumerate([30, 90_000]))
    message = avro_message(EVENT_SCHEMA_ID, "news", "m1")
    tables = {
        logs.EVENTS: [
            make_event(offset, seconds, "news", "m1")
            for offset, seconds in offsets_and_times
        ],
        logs.RAW_EVENTS: [
            raw(offset, '{"groupId":"news","mac":"m1"}', seconds)
            for offset, seconds in offsets_and_times
        ],
        logs.AVRO_EVENTS: [
            raw(offset, message, seconds, "m1") for offset, seconds in offsets_and_times
        ],
        logs.CLIENTS: [client(0, "m1", "c1")],
        logs.RAW_CLIENTS: [raw(0, '{"clientId":"c1","mac":"m1"}', key="m1")],
    }
    return write_tables(tmp_path, tables)


@pytest.fixture
def untuned_cluster(spark, configure, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    # Set the key through `configure` first so that its original value is restored on teardown.
    configure({runner.STATE_PARTITIONS_CONF_KEY: "1"})
    spark.conf.unset(runner.STATE_PARTITIONS_CONF_KEY)


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_report_runs_without_configured_state_partitions(
    spark, untuned_cluster, one_box_dir, name
):
    report = discover_reports()[name]
    result = report(spark, one_box_dir)
    assert len(rows(result)) == EXPECTED_ROW_COUNTS[name]
    if sql := load_sql_spec(report):
        assert_matches_sql(result, sql, one_box_dir)
    assert spark.conf.get(runner.STATE_PARTITIONS_CONF_KEY, None) is None
