"""Test reports against their SQL specifications and check their physical plans."""

import re

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, physical_plan, write_tables
from viewtally.catalogue import discover_reports, load_sql_spec
from viewtally.sources import logs

REPORTS = discover_reports()
REPORTS_WITH_SQL_SPEC = [
    name for name, report in REPORTS.items() if load_sql_spec(report)
]

# Reports that switch execution strategy for a hot key or a table that is too large to broadcast.
ADAPTIVE_REPORTS = [
    "activation_join_stream",
    "audience_lookup",
    "audience_members",
    "audience_structured",
    "box_clock_offsets",
    "channel_switches",
    "client_history",
    "deleted_device_purge",
    "enrich_as_of_event",
    "enrich_at_arrival",
    "enrich_by_key",
    "event_enrich",
    "grace_tuning",
    "late_events",
    "minute_attribution",
    "unmatched_devices",
    "viewing_sessions",
]


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write the edge-case tables with duplicates of one late record making up a third of the events."""
    tables = odd_tables.generate_tables(seed=2)
    events = tables[logs.EVENTS]
    valid_events = [row for row in events if row["group_id"] and row["mac"]]
    events += [
        max(valid_events, key=lambda row: row["arrived_at"] - row["event_ts"])
    ] * (len(events) // 2)
    return write_tables(tmp_path_factory.mktemp("flooded"), tables)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL_SPEC)
def test_report_matches_sql_spec(spark, data_dir, name):
    result_df = REPORTS[name](spark, data_dir)
    assert_matches_sql(result_df, load_sql_spec(REPORTS[name]), data_dir)

    plan = physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("approx_audience", "event_ts group_id mac", 1),
        ("audience_rollup", "event_ts group_id mac", 3),
        ("audience_share", "event_ts group_id mac", 3),
        ("minute_attribution", "log_partition log_offset event_ts group_id mac", 2),
        ("viewing_sessions", "log_partition log_offset event_ts group_id mac", 1),
    ],
)
def test_report_scans_once_with_column_pruning_and_filter_pushdown(
    spark, odd_dir, name, columns, shuffles
):
    plan = physical_plan(REPORTS[name](spark, odd_dir))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert re.search(r"PushedFilters: .*IsNotNull\(mac\)", plan)
    assert plan.count(") Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["channel_switches", "late_events", "log_health", "viewing_sessions"]
)
def test_report_matches_sql_spec_with_heavily_duplicated_record(
    spark, flooded_dir, small_keys_are_hot, name
):
    assert_matches_sql(
        REPORTS[name](spark, flooded_dir), load_sql_spec(REPORTS[name]), flooded_dir
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_dir, name):
    # The comparison of grace periods always has one row per candidate.
    assert REPORTS[name](spark, empty_dir).count() == (
        6 if name == "grace_tuning" else 0
    )
