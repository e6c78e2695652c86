"""Evaluate the models on held-out days against naive baselines."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import at, make_event, create_df, execute_sql, raw, rows, same
from viewtally import schemas
from viewtally.models import clusters, forecast, lapse, lookalikes, suggestions
from viewtally.operators.viewing import before
from viewtally.quality.abnormal import (
    abnormal_devices,
    run_abnormal_devices,
    run_trusted_audience,
    drop_flagged_devices,
)
from viewtally.sources import logs

DAY_SECONDS = 86_400


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    sql = """WITH hours AS (SELECT channel, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT mac) AS devices
                            FROM viewing GROUP BY ALL)
             SELECT sum((forecast - coalesce(today.devices, 0)) ** 2)
                  / sum((coalesce(yesterday.devices, 0) - coalesce(today.devices, 0)) ** 2)
             FROM result LEFT JOIN hours today USING (channel, hour_start)
             LEFT JOIN hours yesterday ON yesterday.channel = result.channel
                                      AND yesterday.hour_start = result.hour_start - INTERVAL 1 DAY
             WHERE hour(result.hour_start) <= 20"""
    assert (
        execute_sql(
            sample_dir, sql, result=forecast.run_audience_forecast(spark, sample_dir)
        )[0][0]
        <= 0.8
    )


def test_forecast_covers_every_known_channel_and_hour(spark, data_dir):
    result = rows(forecast.run_audience_forecast(spark, data_dir))
    channels = execute_sql(
        data_dir, "SELECT DISTINCT channel FROM viewing WHERE event_ts < '2025-03-10'"
    )
    assert same(
        [row[:2] for row in result],
        [
            (channel, at(7 * DAY_SECONDS + 3_600 * hour))
            for (channel,) in channels
            for hour in range(24)
        ],
    )
    assert all(0 <= row[2] < 1e6 for row in result)


def test_forecast_downweights_spikes_and_stale_history(spark):
    events = [
        make_event(0, day * DAY_SECONDS, "sport", str(device_id))
        for day in range(7)
        for device_id in range(400 if day == 2 else 20)
    ]
    result = rows(
        forecast.forecast_audience(
            create_df(
                spark, [*events, make_event(0, -30 * DAY_SECONDS, "closed", "m")]
            ),
            forecast.FORECAST_DAY,
        )
    )
    assert len(result) == 48
    assert [(channel, hour, value) for channel, hour, value in result if value] == [
        ("sport", at(7 * DAY_SECONDS), pytest.approx(22, abs=2))
    ]


def test_next_channel_beats_most_frequent_target_baseline(spark, sample_dir):
    sql = """WITH steps AS (SELECT mac, event_ts, channel AS to_channel,
                                   lag(channel) OVER w AS from_channel, lag(event_ts) OVER w AS since
                            FROM viewing WINDOW w AS (PARTITION BY mac ORDER BY event_ts, log_partition, log_offset)),
                  moves AS (FROM steps WHERE from_channel <> to_channel AND event_ts <= since + INTERVAL 10 MINUTE),
                  held_out AS (FROM moves SEMI JOIN result USING (mac, from_channel) WHERE since >= '2025-03-09'),
                  targets AS (SELECT to_channel, count(*) AS n FROM moves WHERE event_ts < '2025-03-09' GROUP BY ALL),
                  baseline AS (FROM (SELECT DISTINCT from_channel FROM held_out)
                               JOIN targets ON from_channel <> to_channel
                               QUALIFY row_number() OVER (PARTITION BY from_channel ORDER BY n DESC, to_channel) <= 3)
             SELECT (SELECT count(*) FROM held_out JOIN result USING (mac, from_channel, to_channel))
                  / (SELECT count(*) FROM held_out JOIN baseline USING (from_channel, to_channel))"""
    assert (
        execute_sql(
            sample_dir, sql, result=suggestions.run_next_channel(spark, sample_dir)
        )[0][0]
        >= 1.5
    )


def test_next_channel_ranks_three_other_known_channels(spark, data_dir):
    result = rows(suggestions.run_next_channel(spark, data_dir))
    watched = execute_sql(
        data_dir,
        "SELECT DISTINCT mac, channel FROM viewing WHERE event_ts < '2025-03-09'",
    )
    assert same(
        [row[:3] for row in result],
        [(*pair, rank) for pair in watched for rank in (1, 2, 3)],
    )
    assert len(
        {(mac, source, target) for mac, source, _, target in result if source != target}
    ) == len(result)
    assert {row[3] for row in result} <= {channel for _, channel in watched}


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sql = """WITH shown AS (SELECT DISTINCT mac, channel FROM viewing WHERE event_ts < '2025-03-08'),
                  later AS (SELECT DISTINCT mac, channel FROM viewing WHERE event_ts >= '2025-03-08'),
                  baseline AS (FROM (SELECT DISTINCT mac FROM shown)
                               CROSS JOIN (SELECT channel, count(*) AS n FROM shown GROUP BY ALL)
                               ANTI JOIN shown USING (mac, channel)
                               QUALIFY row_number() OVER (PARTITION BY mac ORDER BY n DESC, channel) <= 5)
             SELECT (SELECT count(*) FROM result JOIN later USING (mac, channel))
                  / (SELECT count(*) FROM baseline JOIN later USING (mac, channel))"""
    assert (
        execute_sql(
            sample_dir,
            sql,
            result=suggestions.run_channel_recommendations(spark, sample_dir),
        )[0][0]
        >= 1.1
    )


def test_recommendations_return_up_to_five_unwatched_channels(spark, data_dir):
    result = rows(suggestions.run_channel_recommendations(spark, data_dir))
    watched = set(
        execute_sql(
            data_dir,
            "SELECT DISTINCT mac, channel FROM viewing WHERE event_ts < '2025-03-08'",
        )
    )
    channels = {channel for _, channel in watched}
    unwatched = {
        mac: {channel for channel in channels if (mac, channel) not in watched}
        for mac in {mac for mac, _ in watched}
    }
    assert same(
        [row[:2] for row in result],
        [
            (mac, i + 1)
            for mac, candidates in unwatched.items()
            for i in range(min(5, len(candidates)))
        ],
    )
    assert len(
        {(mac, channel) for mac, _, channel in result if channel in unwatched[mac]}
    ) == len(result)


def test_suggestions_with_too_few_channels(spark):
    events_df = create_df(
        spark, [make_event(0, 0, "a", "m"), make_event(1, 9_000, "b", "n")]
    )
    assert rows(suggestions.next_channels(events_df)) == [
        ("m", "a", 1, "b"),
        ("n", "b", 1, "a"),
    ]
    assert rows(suggestions.recommendations(events_df)) == [
        ("m", 1, "b"),
        ("n", 1, "a"),
    ]


def test_lapse_risk_ranks_lapsed_devices_higher(spark, sample_dir):
    sql = """SELECT risk, mac NOT IN (SELECT mac FROM tv_events WHERE event_ts >= '2025-03-08' AND mac IS NOT NULL)
             FROM result FULL JOIN (SELECT mac, max(event_ts) AS last_seen FROM tv_events
                                    WHERE event_ts < '2025-03-08' AND mac IS NOT NULL GROUP BY mac)
             USING (mac, last_seen)"""
    risk, lapsed = np.array(
        execute_sql(sample_dir, sql, result=lapse.run_lapse_risk(spark, sample_dir)),
        float,
    ).T
    assert ((risk >= 0) & (risk <= 1)).all()
    assert (
        np.sign(risk[lapsed == 1][:, None] - risk[lapsed == 0]).mean() + 1
    ) / 2 >= 0.7


def test_lookalike_scores_rank_new_members_higher(spark, sample_dir):
    # Only the larger sample has enough new segment members to measure AUC.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    sql = """WITH members AS (SELECT DISTINCT segment, unnest(string_split(members, '|')) AS mac FROM device_sets)
             SELECT list(score) FILTER (members.mac IS NOT NULL), list(score) FILTER (members.mac IS NULL)
             FROM result LEFT JOIN members USING (segment, mac) GROUP BY segment"""
    segment_scores = execute_sql(
        data_dir, sql, result=lookalikes.run_segment_lookalikes(spark, data_dir)
    )
    concordance = [
        np.sign(np.subtract.outer(positives, negatives)).mean(axis=1)
        for positives, negatives in segment_scores
        if positives
    ]
    assert (np.concatenate(concordance).mean() + 1) / 2 >= 0.65


def test_lookalike_scores_cover_new_devices_without_label_leakage(spark):
    existing_device_events = [
        make_event(0, 0, "cartoons", "child"),
        make_event(1, 0, "football", "fan"),
        make_event(2, 2 * DAY_SECONDS, "cartoons", "child"),
    ]
    events_df = create_df(
        spark,
        [
            *existing_device_events,
            make_event(3, DAY_SECONDS, "cartoons", "new"),
            make_event(4, DAY_SECONDS + 5, "unheard of", "odd"),
        ],
    )
    sets_df = spark.createDataFrame(
        [(1, "kids", "child"), (2, "sport", "fan|fan"), (3, None, "fan")],
        schemas.DEVICE_SETS,
    )
    scores = rows(
        lookalikes.lookalike_scores(events_df, sets_df, at(DAY_SECONDS)),
        "segment",
        "mac",
        F.round("score", 3),
    )
    assert scores == [
        ("kids", "new", 0.667),
        ("kids", "odd", 0.5),
        ("sport", "new", 0.333),
        ("sport", "odd", 0.5),
    ]
    extended_sets_df = sets_df.union(
        spark.createDataFrame(
            [(4, "sport", "new"), (5, "newcomers", "odd")], schemas.DEVICE_SETS
        )
    )
    assert (
        rows(
            lookalikes.lookalike_scores(events_df, extended_sets_df, at(DAY_SECONDS)),
            "segment",
            "mac",
            F.round("score", 3),
        )
        == scores
    )


def test_lapse_risk_without_training_history(spark):
    events_df = create_df(
        spark, [make_event(0, 0, None, "quiet"), make_event(1, 3_000, None, "recent")]
    )
    (_, inactive_risk), (_, active_risk) = rows(
        lapse.lapse_risk(events_df, at(3_600), timedelta(hours=2)), "mac", "risk"
    )
    assert 0 < active_risk < inactive_risk < 1


def test_lapse_risk_is_unchanged_after_session_observes_metrics(spark, sample_dir):
    session = spark.newSession()
    expected = rows(lapse.run_lapse_risk(session, sample_dir))
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert rows(lapse.run_lapse_risk(session, sample_dir)) == expected


@pytest.mark.parametrize(
    ("report", "cut"),
    [
        (forecast.run_audience_forecast, at(7 * DAY_SECONDS)),
        (suggestions.run_next_channel, at(6 * DAY_SECONDS)),
        (suggestions.run_channel_recommendations, at(5 * DAY_SECONDS)),
        (lapse.run_lapse_risk, at(5 * DAY_SECONDS)),
    ],
)
def test_events_after_cutoff_do_not_leak_into_models(
    spark, sample_dir, tmp_path, report, cut
):
    before(logs.events(spark, sample_dir), cut).repartition(3).write.parquet(
        logs.dataset(str(tmp_path), logs.EVENTS).location
    )
    assert rows(report(spark, str(tmp_path))) == rows(report(spark, sample_dir))


def test_clusters_converge_and_explain_profile_variance(spark, sample_dir):
    sql = """SELECT mac, channel, count(DISTINCT date_trunc('minute', event_ts)) AS minutes FROM viewing GROUP BY ALL"""
    minutes = execute_sql(sample_dir, sql)
    result = rows(clusters.run_viewer_clusters(spark, sample_dir))
    macs, channels = (sorted({row[i] for row in minutes}) for i in (0, 1))
    matrix = np.zeros((len(macs), len(channels)))
    for mac, channel, count in minutes:
        matrix[macs.index(mac), channels.index(channel)] = count
    totals = matrix.sum(axis=1)
    assert same(
        [row[:2] for row in result],
        [(mac, total) for mac, total in zip(macs, totals, strict=True) if total >= 10],
    )

    profiles = (matrix / totals[:, None])[[macs.index(row[0]) for row in result]]
    labels = np.array([row[2] for row in result])
    assert set(labels) == set(range(8))
    distances = (
        (
            profiles[:, None]
            - np.array([profiles[labels == k].mean(axis=0) for k in range(8)])
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_fewer_devices_than_clusters(spark):
    events_df = create_df(
        spark,
        [
            make_event(0, 60 * minute, "news", mac)
            for minute in range(10)
            for mac in "ab"
        ]
        + [make_event(0, 0, "news", "brief")],
    )
    assert rows(clusters.viewer_clusters(events_df)) == [("a", 10, 0), ("b", 10, 0)]


def test_injected_faults_are_flagged_with_correct_reason(spark):
    # Build a synthetic fleet of healthy devices, plus one device per fault type.
    def make_device_events(mac, interval=30, duration=3_600, num_channels=1, delay=0):
        return [
            make_event(
                0,
                second,
                f"c{second // interval % num_channels}",
                mac,
                arrived=second + delay,
            )
            for second in range(0, duration, interval)
        ]

    def make_raw_records(
        mac, channel='"news"', timestamp_ms=1_740_960_000_000, num_models=1
    ):
        return [
            raw(
                0,
                f'{{"groupId":{channel},"mac":"{mac}","shw":"model{i % num_models}","ts":"{timestamp_ms}"}}',
            )
            for i in range(40)
        ]

    def assign_offsets(records):
        return [{**row, "log_offset": offset} for offset, row in enumerate(records)]

    healthy_macs = [f"healthy{i}" for i in range(40)]
    events = sum(
        (
            make_device_events(mac, interval=25 + i)
            for i, mac in enumerate(healthy_macs)
        ),
        [],
    )
    events += (
        make_device_events("flooding", interval=3)
        + make_device_events("restless", interval=20, num_channels=9)
        + make_device_events("never_off", duration=DAY_SECONDS)
    )
    events += (
        make_device_events("delayed", delay=600)
        + make_device_events("from_future", delay=-90)
        + make_device_events("one late event", duration=1, delay=600)
    )
    raw_events = sum(map(make_raw_records, healthy_macs), [])
    raw_events += (
        make_raw_records("undecodable", channel="null")
        + make_raw_records("wrong_clock", timestamp_ms=0)
        + make_raw_records("shared_address", num_models=6)
    )

    events_df = create_df(spark, assign_offsets(events))
    scores_df = abnormal_devices(
        events_df, create_df(spark, assign_offsets(raw_events), schemas.JSON_LOG)
    )
    faults = [
        "flooding",
        "restless",
        "never_off",
        "delayed",
        "from_future",
        "undecodable",
        "wrong_clock",
        "shared_address",
    ]
    assert same(
        rows(scores_df.filter("flagged"), "mac", "signal", "reasons"),
        [(fault,) * 3 for fault in faults],
    )
    assert same(
        rows(drop_flagged_devices(events_df, scores_df).select("mac").distinct()),
        [(mac,) for mac in [*healthy_macs, "one late event"]],
    )


def test_under_five_percent_of_sample_devices_are_flagged(spark, sample_dir):
    flags = rows(run_abnormal_devices(spark, sample_dir), "mac", "flagged")
    assert len(dict(flags)) == len(flags)
    assert 0 < sum(flagged for _, flagged in flags) < len(flags) / 20


def test_trusted_audience_excludes_only_flagged_devices(spark, data_dir):
    sql = """SELECT channel, minute::DATE, count(DISTINCT mac), count(DISTINCT mac) FILTER (NOT flagged),
                    count(*), count(*) FILTER (NOT flagged)
             FROM (SELECT DISTINCT channel, mac, date_trunc('minute', event_ts) AS minute FROM viewing)
             JOIN scores USING (mac) GROUP BY ALL"""
    expected = execute_sql(data_dir, sql, scores=run_abnormal_devices(spark, data_dir))
    assert same(rows(run_trusted_audience(spark, data_dir)), expected)
