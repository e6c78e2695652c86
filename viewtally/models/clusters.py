"""Cluster devices by their share of viewing time per channel."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from viewtally.operators.lookup import Lookup
from viewtally.operators.viewing import channel_minutes
from viewtally.session import checkpoint
from viewtally.sources import logs

CLUSTERS = 8
MIN_CHANNEL_MINUTES = 10

_INDEX_BUCKETS = 256


def viewer_clusters(
    events: DataFrame,
    n_clusters: int = CLUSTERS,
    min_minutes: int = MIN_CHANNEL_MINUTES,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on per-channel viewing shares for devices with at least `min_minutes` of viewing.

    Each profile is a sparse vector with one entry per channel watched, so the channel count bounds its size.
    Channels are indexed on the executors; only the model, one value per cluster and channel, is collected.
    """
    total_minutes = F.col("channel_minutes")
    viewing = checkpoint(
        channel_minutes(events)
        .withColumn("channel_minutes", F.sum("minutes").over(Window.partitionBy("mac")))
        .filter(total_minutes >= min_minutes)
    )
    if viewing.isEmpty():
        return viewing.select("mac", total_minutes, F.lit(0).alias("cluster"))
    channel_index = Lookup(
        _index_channels(viewing.select("channel").distinct()),
        ["channel"],
        channels=F.count("*"),
    )
    entry = F.struct(
        F.col("index").cast("int").alias("index"),
        (F.col("minutes") / total_minutes).alias("share"),
    )
    entries = F.sort_array(F.collect_list(entry))
    profiles = checkpoint(
        channel_index.join(viewing)
        .groupBy("mac", total_minutes)
        .agg(
            _sparse_vector(
                channel_index.figures["channels"], entries["index"], entries["share"]
            ).alias("features")
        )
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(profiles)
    return model.transform(profiles).select("mac", total_minutes, "cluster")


def _index_channels(channels: DataFrame) -> DataFrame:
    """Assign each `channel` a contiguous zero-based `index`: its position in a hash bucket plus the bucket's offset."""
    bucketed = channels.withColumn(
        "lane", F.pmod(F.xxhash64("channel"), F.lit(_INDEX_BUCKETS))
    )
    offset = F.sum("count").over(Window.orderBy("lane")) - F.col("count")
    offsets = bucketed.groupBy("lane").count().select("lane", offset.alias("before"))
    position = F.row_number().over(Window.partitionBy("lane").orderBy("channel")) - 1
    return bucketed.join(F.broadcast(offsets), "lane").select(
        "channel", (F.col("before") + position).alias("index")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    # A JSON round trip is the only way to build an ML vector from its fields without leaving the JVM.
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def run_viewer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into eight viewer clusters."""
    return viewer_clusters(logs.events(spark, data_dir))
