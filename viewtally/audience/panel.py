"""Sample a deterministic panel of devices with all their events, for analyses that do not need the full log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import SnapshotTable

PANEL_SHARE = 0.1

_HASH_RANGE = 2**32


def sample_panel_events(
    events: DataFrame, share: float = PANEL_SHARE, panel_name: str = "panel"
) -> DataFrame:
    """Return all events for a hash-based sample of devices, with `share` as the sampling fraction.

    The hash depends only on the MAC address and the panel name, so the sample is stable across days
    and feeds, and a larger share includes all the devices of a smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not {share}")
    device_hash = F.shiftrightunsigned(F.xxhash64(F.lit(panel_name), "mac"), 32)
    return events.filter(
        F.col("mac").isNotNull() & (device_hash < int(share * _HASH_RANGE))
    )


def run_device_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events for a 10% sample of devices and list the sampled devices."""
    panel = SnapshotTable(spark, new_shared_path(spark, "panel"), schemas.EVENTS)
    panel.replace(sample_panel_events(logs.events(spark, data_dir)))
    return (
        panel.read()
        .groupBy("mac")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
