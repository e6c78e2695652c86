"""Test sketch-based estimates and sampling against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import at, execute_sql, rows
from viewtally.audience import panel, sketches
from viewtally.quality.log_checks import run_arrival_delay_quantiles
from viewtally.sources import logs


def assert_close(pairs, rel_tol):
    assert pairs and all(None not in pair for pair in pairs)
    assert [
        pair for pair in pairs if abs(pair[0] - pair[1]) > max(1, rel_tol * pair[-1])
    ] == []


def create_fleet_events(spark, device_range, day=0):
    """Create one event per device ID, for fleets too large for a sketch to count exactly."""
    return spark.range(*device_range).select(
        F.lit("news").alias("group_id"),
        F.col("id").cast("string").alias("mac"),
        F.lit(at(day * 86_400)).alias("event_ts"),
    )


def test_hourly_estimates(spark, data_dir):
    sql = """SELECT audience_estimate, exact FROM result FULL JOIN (
                 SELECT channel, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT mac) AS exact
                 FROM viewing GROUP BY ALL)
             USING (channel, hour_start)"""
    assert_close(
        execute_sql(
            data_dir, sql, result=sketches.run_approx_audience(spark, data_dir)
        ),
        0.05,
    )


def test_rolling_reach(spark, data_dir):
    sql = """SELECT reach_1d, exact_1d, reach_7d, exact_7d FROM result FULL JOIN (
                 SELECT channel, event_day, count(DISTINCT mac) FILTER (event_ts::DATE = event_day) AS exact_1d,
                        count(DISTINCT mac) AS exact_7d
                 FROM (SELECT DISTINCT channel, event_ts::DATE AS event_day FROM viewing) JOIN viewing USING (channel)
                 WHERE event_ts::DATE BETWEEN event_day - 6 AND event_day GROUP BY ALL)
             USING (channel, event_day)"""
    reach_rows = execute_sql(
        data_dir, sql, result=sketches.run_reach_sketch_rollup(spark, data_dir)
    )
    assert_close(
        [row[:2] for row in reach_rows] + [row[2:] for row in reach_rows], 0.05
    )


def test_sketch_store_updates_are_incremental_and_idempotent(spark, tmp_path):
    store = sketches.ReachSketchStore(spark, str(tmp_path))
    for device_range, day in [
        ((0, 200_000), 0),
        ((100_000, 300_000), 6),
        ((100_000, 300_000), 6),
        ((250_000, 350_000), 7),
    ]:
        store.add(create_fleet_events(spark, device_range, day))
    estimates = [
        estimate
        for row in store.rolling_reach().orderBy("event_day").collect()
        for estimate in row[2:]
    ]
    assert estimates == pytest.approx(
        [200_000, 200_000, 200_000, 300_000, 100_000, 250_000], rel=0.03
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000


def test_segment_estimates(spark, data_dir):
    sql = """WITH members AS (SELECT DISTINCT *
                              FROM (SELECT segment, unnest(string_split(members, '|')) AS mac FROM device_sets)
                              WHERE segment IS NOT NULL AND mac <> ''),
                  viewers AS (SELECT DISTINCT channel, mac FROM viewing),
                  exact AS (SELECT segment, channel, count(viewers.mac) AS shared
                            FROM members CROSS JOIN (SELECT DISTINCT channel FROM viewers)
                            LEFT JOIN viewers USING (channel, mac) GROUP BY ALL)
             SELECT reach_estimate, shared FROM result FULL JOIN exact USING (segment, channel)"""
    assert_close(
        execute_sql(
            data_dir, sql, result=sketches.run_approx_segment_reach(spark, data_dir)
        ),
        0.02,
    )


def test_segment_estimates_for_large_fleet(spark):
    sets_df = spark.range(200_000, 500_000).select(
        F.col("id").alias("set_id"),
        F.lit("kids").alias("segment"),
        F.col("id").cast("string").alias("members"),
    )
    [(estimate,)] = rows(
        sketches.estimate_segment_reach(
            create_fleet_events(spark, (0, 300_000)), sets_df
        ),
        "reach_estimate",
    )
    assert abs(estimate - 100_000) < 0.02 * 500_000


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    sql = """WITH delays AS (SELECT date_trunc('hour', arrived_at) AS hour_start,
                                    floor((epoch_us(arrived_at) - epoch_us(event_ts)) / 1000) AS delay FROM tv_events),
                  estimates AS (SELECT hour_start, n_rows, max_ms, unnest([0.5, 0.9, 0.99]) AS q,
                                       unnest([p50_ms, p90_ms, p99_ms]) AS value
                                FROM result)
             SELECT DISTINCT n_rows = count(*) AND max_ms = max(delay) AND bool_or(delay = value)
                    AND avg((delay < value)::INT) <= q + 0.002 AND avg((delay <= value)::INT) >= q - 0.002
             FROM delays FULL JOIN estimates USING (hour_start) GROUP BY hour_start, n_rows, max_ms, q"""
    assert execute_sql(
        data_dir, sql, result=run_arrival_delay_quantiles(spark, data_dir)
    ) == [(True,)]


def test_panel_includes_all_events_for_sampled_devices(spark, sample_dir):
    panel_df = panel.run_device_panel_sample(spark, sample_dir)
    sql = """SELECT mac, count(*), min(event_ts), max(event_ts)
             FROM tv_events SEMI JOIN result USING (mac) GROUP BY mac ORDER BY mac"""
    assert (
        execute_sql(sample_dir, sql, result=panel_df)
        == execute_sql(sample_dir, "FROM result ORDER BY mac", result=panel_df)
        != []
    )


def test_panel_is_deterministic_ten_percent_sample(spark, sample_dir):
    fleet_df = create_fleet_events(spark, (0, 100_000))
    sampled_df = panel.sample_panel_events(fleet_df)
    assert abs(sampled_df.count() - 10_000) < 1.5 * math.sqrt(100_000)
    assert sampled_df.exceptAll(
        panel.sample_panel_events(fleet_df.repartition(7), share=0.2)
    ).isEmpty()

    events_df = logs.events(spark, sample_dir)
    is_odd_offset = F.col("log_offset") % 2 == 1
    assert rows(panel.sample_panel_events(events_df.filter(is_odd_offset))) == rows(
        panel.sample_panel_events(events_df).filter(is_odd_offset)
    )
