"""Client history per device (SCD Type 2) and connected components of the device-client graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.clients.table import keyed
from viewtally.operators.components import connected_components
from viewtally.operators.dedup import LOG_ORDER
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import checkpoint, new_shared_path
from viewtally.sources import logs
from viewtally.sources.tables import SnapshotTable

CLIENT_VERSIONS_SCHEMA = (
    "record_key string, version int, client_id string, mac string, "
    "valid_from timestamp, valid_to timestamp, ended_by string"
)


def client_versions(client_log: DataFrame) -> DataFrame:
    """Return one row per version of each device's client record, applying changes in log order."""
    rows = keyed(client_log).select("record_key", *LOG_ORDER, "arrived_at", "client")
    return apply_in_order(rows, ["record_key"], LOG_ORDER, _build_versions)


def _build_versions(rows: DataFrame, order: OrderSpec) -> DataFrame:
    changes = (
        order.with_previous(rows, "client")
        .filter(~F.col("client").eqNullSafe(F.col("previous.client")))
        .withColumn("present", F.col("client").isNotNull())
    )
    numbered_changes = order.fold(
        changes, {"versions_before": (F.sum, F.col("present").cast("int"))}
    )
    return (
        order.with_next(numbered_changes, "arrived_at", "present")
        .filter("present")
        .select(
            "record_key",
            (F.zeroifnull("versions_before") + 1).cast("int").alias("version"),
            "client.*",
            F.col("arrived_at").alias("valid_from"),
            F.col("next.arrived_at").alias("valid_to"),
            F.when(F.col("next.present"), "change")
            .when(~F.col("next.present"), "deletion")
            .alias("ended_by"),
        )
    )


def find_device_components(client_log: DataFrame) -> DataFrame:
    """Assign each device that ever had a client to its connected component in the device-client graph.

    Each client is represented by its smallest device key, the anchor. Most accounts form star subgraphs
    connected only by reassigned devices, so the component search runs on just those connecting edges.
    """
    device_key = F.col("record_key")
    edges = (
        client_log.select(device_key, "client.client_id")
        .filter((device_key != "") & (F.col("client_id") != ""))
        .distinct()
    )
    anchored_edges = checkpoint(
        edges.join(
            aggregate_for_skew_join(edges, ["client_id"], anchor=F.min(device_key)),
            "client_id",
        )
    )
    devices = aggregate_for_skew_join(
        anchored_edges,
        ["record_key"],
        node=F.min("anchor"),
        clients=F.count_if(F.col("anchor") == device_key),
    )
    components = connected_components(
        anchored_edges.join(devices, "record_key").select("anchor", "node")
    )
    labelled_devices = devices.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = aggregate_for_skew_join(
        labelled_devices,
        ["component"],
        n_devices=F.count("*"),
        n_clients=F.sum("clients"),
    )
    return labelled_devices.join(component_sizes, "component").select(
        "record_key", "component", "n_devices", "n_clients"
    )


def run_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each device's client history as versions with validity intervals."""
    history = SnapshotTable(
        spark, new_shared_path(spark, "client-history"), CLIENT_VERSIONS_SCHEMA
    )
    history.replace(client_versions(logs.clients(spark, data_dir)))
    return history.read()


def run_client_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices and clients into connected components to trace accounts across device swaps."""
    return find_device_components(logs.clients(spark, data_dir))
