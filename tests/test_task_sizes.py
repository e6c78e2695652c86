"""Tests that larger inputs increase task count rather than task size, even with few shuffle partitions configured."""

import pytest
from pyspark.sql import functions as F

from tests.support import MONDAY, client, deletion, create_df, measured, rows
from viewtally import schemas
from viewtally.audience.attention import attributed_audience
from viewtally.behaviour.sessions import viewing_sessions
from viewtally.behaviour.switches import switch_graph
from viewtally.clients.enrich import join_client_as_of_event
from viewtally.operators.communities import communities
from viewtally.operators.lookup import BROADCAST_LIMIT_SETTING
from viewtally.operators.skew import TASK_ROWS_SETTING

ROWS, TASK_ROWS, BOXES = 20_000, 1_000, 1_000
SHARED_ROWS = ROWS // 10


@pytest.fixture
def events(spark, configure, small_keys_are_hot):
    """Generate synthetic events at 100 per second, with 10% skewed to the MAC address `shared`."""
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}
    )
    row_id = F.col("id")
    return spark.range(ROWS).select(
        F.lit(0).alias("log_partition"),
        row_id.alias("log_offset"),
        F.timestamp_millis(F.unix_millis(F.lit(MONDAY)) + row_id * 10).alias(
            "event_ts"
        ),
        (row_id % 3).cast("string").alias("group_id"),
        F.when(row_id % 10 == 0, "shared")
        .otherwise((row_id % BOXES).cast("string"))
        .alias("mac"),
    )


@pytest.fixture
def in_small_tasks(spark, configure):
    """Return a helper that collects a report and asserts that every task fetches fewer rows than the hot key has."""

    def collect_and_check_task_size(build_report):
        configure({TASK_ROWS_SETTING: str(TASK_ROWS)})
        with measured(spark) as metrics:
            result = rows(build_report())
        assert metrics.most_rows_fetched < SHARED_ROWS
        return result

    return collect_and_check_task_size


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_as_of_join_returns_one_row_per_distinct_event(
    spark, configure, no_broadcasts, events, in_small_tasks, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    changes = [client(0, "shared", "a", 50), client(1, "1", "b"), deletion(2, "1", 100)]
    input_df = events.union(events.filter("log_offset < 100"))
    clients = create_df(spark, changes, schemas.CLIENTS)

    def get_expected_match(offset):
        if offset % BOXES == 1:
            return ("matched", "b") if offset < 10_000 else ("deleted", None)
        return (
            ("matched", "a")
            if offset % 10 == 0 and offset >= 5_000
            else ("unknown", None)
        )

    actual = in_small_tasks(
        lambda: join_client_as_of_event(input_df, clients).select(
            "log_offset", "status", "client_id"
        )
    )
    assert sorted(actual) == [
        (offset, *get_expected_match(offset)) for offset in range(ROWS)
    ]


def test_minute_attribution_is_independent_of_task_size(events, in_small_tasks):
    expected = rows(attributed_audience(events))
    assert expected and in_small_tasks(lambda: attributed_audience(events)) == expected


def test_sessionisation_is_independent_of_task_size(events, in_small_tasks):
    expected = rows(viewing_sessions(events))
    assert expected and in_small_tasks(lambda: viewing_sessions(events)) == expected


def test_community_weights_include_every_channel_switch(events, in_small_tasks):
    actual = in_small_tasks(lambda: communities(switch_graph(events)))
    # Every event after a device's first is a switch, which adds weight to both the source and target channels.
    assert sum(weight for _, weight, _ in actual) == 2 * (
        ROWS - events.select("mac").distinct().count()
    )
