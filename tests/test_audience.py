"""Tests for windowing, late events and deduplication, using logs small enough to verify by hand."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    EPOCH,
    MONDAY,
    at,
    deliver,
    make_event,
    create_df,
    measured,
    rows,
    same,
    write_tables,
)
from viewtally import schemas
from viewtally.audience import backfill, counts, late, ledger, members, requests
from viewtally.audience.publishing import publish_audience
from viewtally.operators.dedup import first_per_window, first_per_window_unless_null
from viewtally.operators.lateness import Windowing
from viewtally.sources import logs
from viewtally.sources.datasets import FileDataset

# (second, channel, device) in log order.
EVENING_EVENTS = [
    (10, "news", "a"),
    (20, "news", "a"),
    (64, "news", "a"),
    (59, "news", "b"),  # within the grace period
    (65, "film", "b"),  # closes the first window
    (30, "news", "c"),  # late
    (31, "news", "a"),  # late, but already counted
    (45, "film", "d"),  # late, and the only event in its window
    (90, "news", None),
    (91, "news", None),
    (92, "news", "null"),
    (500, None, "a"),  # null channel, so it does not advance stream time
    (100, "film", "c"),
    (125, "news", "a"),  # closes the second window; its own window stays open
]


def create_event_log(spark, event_specs):
    return create_df(
        spark, [make_event(offset, *spec) for offset, spec in enumerate(event_specs)]
    )


def collect_audiences(audience_df):
    return rows(audience_df, "channel", "window_start", "audience")


def test_closed_windows_count_on_time_devices(spark):
    expected = [("news", at(0), 2), ("news", at(60), 3), ("film", at(60), 2)]
    assert same(
        collect_audiences(
            counts.final_audience(create_event_log(spark, EVENING_EVENTS))
        ),
        expected,
    )
    assert same(
        collect_audiences(
            counts.running_audience(create_event_log(spark, EVENING_EVENTS))
        ),
        [*expected, ("news", at(120), 1)],
    )


def test_late_events_report_time_since_window_close(spark):
    assert rows(
        late.late_events(create_event_log(spark, EVENING_EVENTS)),
        "log_offset",
        "stream_time",
        "missed_by_ms",
    ) == [(offset, at(65), 0) for offset in (5, 6, 7)]


def test_early_closure_from_clock_skew_counts_only_on_time_arrivals(spark):
    events = [
        make_event(0, 100, "news", "fast clock", arrived=10),
        *[make_event(1, 20, "news", "a")] * 2,
        make_event(2, 30, "film", "b"),
        make_event(3, 40, "film", "slow network", arrived=65),
        make_event(4, 45, "film", "other partition", partition=1),
    ]
    assert rows(late.find_early_closures(create_df(spark, events))) == [
        (0, 0, at(100), "fast clock", 90_000, 2, 2)
    ]


def test_reconciliation_accounts_for_every_row(spark):
    [hourly_counts] = (
        ledger.reconcile_event_counts(create_event_log(spark, EVENING_EVENTS))
        .drop("hour_start")
        .collect()
    )
    assert hourly_counts.asDict() == {
        "n_rows": 14,
        "no_channel": 1,
        "late": 3,
        "still_open": 1,
        "repeats": 2,
        "counted": 7,
    }


def test_audience_message_format(spark):
    epoch_offset_seconds = (EPOCH - MONDAY).total_seconds()
    events_df = create_event_log(
        spark,
        [
            (epoch_offset_seconds + 70, "channel1", "a"),
            (epoch_offset_seconds + 200, "channel1", "a"),
        ],
    )
    assert rows(
        counts.as_messages(counts.final_audience(events_df)), "record_key", "message"
    ) == [("channel1", "Audience for channel: channel1from 60000 To 120000is : 1")]


def test_stream_time_is_tracked_per_partition(spark):
    events_df = create_df(
        spark,
        [
            make_event(0, 300, "news", "a", partition=0),
            make_event(1, 10, "news", "b", partition=1),
        ],
    )
    assert collect_audiences(counts.final_audience(events_df)) == [("news", at(0), 1)]


def test_events_are_not_deduplicated_across_window_boundary(spark):
    events_df = create_event_log(
        spark, [(60, "news", "a"), (58, "news", "a"), (200, "film", "a")]
    )
    assert same(
        collect_audiences(counts.final_audience(events_df)),
        [("news", at(0), 1), ("news", at(60), 1)],
    )
    assert first_per_window(events_df, ["group_id", "mac"]).count() == 3


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    assert (
        first_per_window(
            create_event_log(spark, [(1, "a", "bc"), (2, "ab", "c")]),
            ["group_id", "mac"],
        ).count()
        == 2
    )


def test_deduplication_accepts_custom_key_and_window_size(spark):
    events_df = create_event_log(
        spark,
        [
            (1, "a", "m"),
            (70, "b", "M"),
            (130, "a", "m"),
            (2, "a", None),
            (3, "a", None),
        ],
    )
    assert rows(
        first_per_window_unless_null(events_df, F.lower("mac"), 120_000), "log_offset"
    ) == [(0,), (2,), (3,), (4,)]


def test_deduplication_is_idempotent(spark, odd_dir):
    deduplicated_df = first_per_window(logs.events(spark, odd_dir), ["group_id", "mac"])
    assert rows(first_per_window(deduplicated_df, ["group_id", "mac"])) == rows(
        deduplicated_df
    )


@pytest.mark.parametrize("size", [0, -1])
def test_window_size_must_be_positive(spark, size):
    events_df = create_event_log(spark, [])
    for build in (
        Windowing,
        lambda window_ms: first_per_window(events_df, ["mac"], window_ms),
        lambda window_ms: first_per_window_unless_null(
            events_df, F.col("mac"), window_ms
        ),
    ):
        with pytest.raises(ValueError, match="must be positive"):
            build(size)


@pytest.mark.parametrize(
    ("size", "grace"), [(60, 0), (60, 60), (60, 135), (7, 5), (1, 30)]
)
def test_late_flag_matches_sequential_reference(spark, size, grace):
    rng = random.Random(size + grace)
    events = [
        make_event(
            offset,
            offset * 3 - rng.choice([0, 0, 0, 4, 50, 200]),
            "c",
            "m",
            partition=rng.randrange(2),
        )
        for offset in range(400)
    ]
    stream_time_by_partition, expected = {}, []
    for event in events:
        event_seconds = (event["event_ts"] - EPOCH).total_seconds()
        partition = event["log_partition"]
        expected.append(
            (
                event["log_offset"],
                (event_seconds // size + 1) * size + grace
                <= stream_time_by_partition.get(partition, 0),
            )
        )
        stream_time_by_partition[partition] = max(
            event_seconds, stream_time_by_partition.get(partition, 0)
        )
    rng.shuffle(events)
    status_df = counts.with_window_status(
        create_df(spark, events), Windowing(size * 1000, grace * 1000)
    )
    assert same(rows(status_df, "log_offset", "late"), expected)


def test_reordering_events_within_grace_period_preserves_audience(spark):
    rng = random.Random(2)
    ordered_specs = [
        (second, rng.choice("ab"), rng.choice("mnopq")) for second in range(0, 600, 2)
    ]
    reordered_specs = sorted(
        ordered_specs, key=lambda spec: spec[0] + rng.uniform(0, 5)
    )
    assert rows(
        counts.final_audience(create_event_log(spark, reordered_specs))
    ) == rows(counts.final_audience(create_event_log(spark, ordered_specs)))


@pytest.mark.parametrize("keeps_progress", [False, True])
@pytest.mark.parametrize(
    "schema", [schemas.AUDIENCE_MESSAGES, schemas.AUDIENCE_RECORDS]
)
def test_rerun_publishes_only_newly_closed_windows(
    spark, tmp_path, schema, keeps_progress
):
    output = FileDataset(str(tmp_path / "audience"), schema)
    progress_path = str(tmp_path / "progress")
    for num_events, expected_count in [
        (5, 1),
        (len(EVENING_EVENTS), 3),
        (len(EVENING_EVENTS), 3),
    ]:
        publish_audience(
            create_event_log(spark, EVENING_EVENTS[:num_events]),
            output,
            progress=progress_path if keeps_progress else None,
        )
        assert output.read(spark).count() == expected_count


def test_rerun_skips_published_history_but_reads_lagging_and_new_partitions(
    spark, tmp_path
):
    event_log = FileDataset(str(tmp_path / "events"), schemas.EVENTS)
    output = FileDataset(str(tmp_path / "audience"), schemas.AUDIENCE_WINDOWS)

    def publish_and_verify(*events):
        deliver(tmp_path / "events", list(events))
        with measured(spark) as metrics:
            publish_audience(
                event_log.read(spark), output, progress=str(tmp_path / "progress")
            )
        assert rows(output.read(spark)) == rows(
            counts.final_audience(event_log.read(spark))
        )
        return metrics.rows_read

    deliver(
        tmp_path / "events",
        [make_event(offset, offset, "news", "a") for offset in range(6_000)],
    )
    assert (
        publish_and_verify(
            make_event(6_000, 9_000, "news", "a"),
            make_event(0, 10, "film", "a", partition=1),
        )
        > 6_000
    )
    assert (
        publish_and_verify(
            make_event(6_001, 20, "late", "a"),
            make_event(6_002, 9_010, "news", "b"),
            make_event(6_003, 9_900, "c", "a"),
        )
        < 500
    )
    publish_and_verify(make_event(1, 30, "lagging", "a", partition=1))
    publish_and_verify(make_event(0, -500, "new", "a", partition=2))


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (late.run_late_events, 2),
        (requests.run_audience_lookup, 2),
        (requests.run_slot_ratings, 1),
    ],
)
def test_report_stays_within_scan_and_shuffle_limits(spark, tmp_path, report, scans):
    num_events = 100_000
    events = [
        make_event(
            offset, offset / 10 - 100 * (offset % 50 == 0), "news", str(offset % 7)
        )
        for offset in range(num_events)
    ]
    request = {
        "request_id": 1,
        "group_id": "news",
        "from_ts": at(0),
        "to_ts": at(9_000),
    }
    data_dir = write_tables(
        tmp_path, {logs.EVENTS: events, logs.AUDIENCE_REQUESTS: [request]}
    )
    with measured(spark) as metrics:
        assert rows(report(spark, data_dir))
    assert (
        num_events <= metrics.rows_read < (scans + 0.2) * num_events
        and metrics.rows_shuffled < num_events / 10
    )


def test_skewed_window_members_are_complete_and_sorted(spark, small_keys_are_hot):
    macs = ["", "a|b", "～", "\U0001f4fa", *map(str, range(500))]
    event_specs = [(30, "final", mac) for mac in macs * 2] + [
        (60 * minute, "news", "m") for minute in range(3)
    ]
    expected = [("final", at(0), len(macs), "|".join(sorted(macs)))]
    expected += [("news", at(60 * minute), 1, "m") for minute in range(3)]
    assert same(
        rows(members.window_members(create_event_log(spark, event_specs))), expected
    )


def test_backfill_upserts_counts_idempotently(spark, tmp_path):
    events_df = create_event_log(spark, EVENING_EVENTS)
    table = backfill.audience_table(spark, str(tmp_path))
    table.replace(counts.final_audience(events_df))
    recounted_df = backfill.recount(events_df)
    assert same(
        rows(backfill.merge_corrections(table, recounted_df)),
        [("news", at(0), 2, 3), ("film", at(0), 0, 1)],
    )
    files_before_rerun = sorted(tmp_path.rglob("*"))

    assert rows(backfill.merge_corrections(table, recounted_df)) == []
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    assert same(
        collect_audiences(table.read()),
        [
            ("news", at(0), 3),
            ("film", at(0), 1),
            ("news", at(60), 3),
            ("film", at(60), 2),
        ],
    )
