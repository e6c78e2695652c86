"""Skew tests: a MAC address shared by many devices spans all channels and hours, and must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import measured, rows
from viewtally.audience.ratings import rollup
from viewtally.operators.viewing import channel_minutes
from viewtally.quality.abnormal import viewing_signals
from viewtally.quality.devices import mirrored_devices

CHANNELS, HOURS, BOXES = 10, 40 * 24, 400
SHARED_ADDRESS_ROWS = CHANNELS * HOURS


@pytest.fixture
def events(spark, configure, small_keys_are_hot):
    """Generate events where the MAC address `shared` has a third of the rows, one per channel and hour."""
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    row_id = F.col("id")
    is_shared = row_id < SHARED_ADDRESS_ROWS
    minute = F.when(is_shared, F.floor(row_id / CHANNELS) * 60).otherwise(
        F.pmod(F.xxhash64(row_id), F.lit(HOURS * 60))
    )
    event_ts = F.timestamp_seconds(minute * 60)
    mac = F.when(is_shared, "shared").otherwise((row_id % BOXES).cast("string"))
    df = spark.range(3 * SHARED_ADDRESS_ROWS).select(
        (row_id % CHANNELS).cast("string"), mac, event_ts, event_ts
    )
    return df.toDF("group_id", "mac", "event_ts", "arrived_at")


@pytest.mark.parametrize(
    "report", [rollup, channel_minutes, viewing_signals, mirrored_devices]
)
def test_shared_address_is_split_across_tasks(spark, events, report):
    with measured(spark) as metrics:
        report(events).write.format("noop").mode("overwrite").save()
    assert metrics.most_rows_fetched < SHARED_ADDRESS_ROWS / 2


def test_rollup_scans_events_once_for_all_grains(spark, events):
    with measured(spark) as metrics:
        rows(rollup(events))
    assert metrics.rows_read == 3 * SHARED_ADDRESS_ROWS


def test_detects_device_mirroring_shared_address(events):
    mirror_df = events.filter("mac = 'shared' AND group_id != '0'").withColumn(
        "mac", F.lit("mirror")
    )
    assert rows(mirrored_devices(events.union(mirror_df))) == [
        ("mirror", "shared", SHARED_ADDRESS_ROWS - HOURS, 0.9)
    ]
