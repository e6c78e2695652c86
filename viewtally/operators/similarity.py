"""Find pairs of similar sets without comparing all pairs.

MinHash LSH with banding generates the candidates. Hot buckets, which arise for example when a popular
element dominates many sets, are not self-joined: their members go through prefix filtering on their
rarest elements instead, which misses no similar pair among them (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008).

Sets are given as distinct rows of an `owner` and an `element`, a 64-bit hash.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range, hash_prefixed_keys
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import checkpoint, get_parallelism

# Sets with Jaccard similarity s share a band with probability 1 - (1 - s^5)^48:
# 98% at 0.6, 99.98% at 0.7, and 0.05% at 0.1.
BANDS = 48
HASHES_PER_BAND = 5
# Aggregate signatures in sections, since Spark skips whole-stage codegen for wide aggregates.
BANDS_PER_SECTION = 6

# Buckets with more sets than this are hot and fall back to prefix filtering.
HOT_BUCKET_THRESHOLD = 128
ROWS_PER_LANE = 256


def minhash_signatures(elements: DataFrame) -> DataFrame:
    """Compute each `owner`'s set `size`, a `fingerprint` shared by identical sets, and its LSH `bands`.

    All three are plain aggregates, so no whole set is ever held in memory. Partition `elements` by
    owner first, or each task shuffles a partial signature for every owner in its input.
    """
    minhashes = [
        f"min(xxhash64(hash ^ {i}))" for i in range(BANDS_PER_SECTION * HASHES_PER_BAND)
    ]
    bands = [
        F.expr(f"xxhash64({', '.join(minhashes[band::BANDS_PER_SECTION])})")
        for band in range(BANDS_PER_SECTION)
    ]
    sections = (
        elements.withColumn("section", explode_range(BANDS // BANDS_PER_SECTION))
        .withColumn("hash", F.xxhash64("element", "section"))
        .groupBy("owner", "section")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor("hash").alias("check"),
            F.array(*bands).alias("bands"),
        )
    )
    return sections.groupBy("owner", "size").agg(
        F.sort_array(F.collect_list("check")).alias("fingerprint"),
        F.flatten(F.collect_list("bands")).alias("bands"),
    )


def candidate_pairs(
    signatures: DataFrame,
    elements: DataFrame,
    threshold: float,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return owner pairs `a` < `b`, with `size_a` and `size_b`, whose sets may reach the Jaccard `threshold`.

    Buckets with more than `crowd` sets are treated as hot and use prefix filtering.
    """
    banded = signatures.select(F.explode("bands").alias("bucket"), "owner", "size")
    bucket_counts = aggregate_for_skew_join(banded, ["bucket"], count=F.count("*"))
    collisions = checkpoint(
        banded.join(bucket_counts.filter(F.col("count") > 1), "bucket")
    )
    hot_owners = (
        collisions.filter(F.col("count") > crowd).select("owner", "size").distinct()
    )
    # `rest` is an upper bound on the overlap with any set whose first match is in this bucket.
    entries = collisions.filter(F.col("count") <= crowd).select(
        "bucket", "owner", "size", F.col("size").alias("rest")
    )
    if not hot_owners.isEmpty():
        entries = checkpoint(
            entries.union(
                _prefix_filter_elements(elements.join(hot_owners, "owner"), threshold)
            )
        )

    left, right = (
        entries.toDF("bucket", side, f"size_{side}", f"rest_{side}") for side in "ab"
    )
    max_overlap = F.least("rest_a", "rest_b")
    return (
        many_to_many_join(left, right, "bucket")
        .filter(
            (F.col("a") < F.col("b"))
            & (
                max_overlap / (F.col("size_a") + F.col("size_b") - max_overlap)
                >= threshold
            )
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _prefix_filter_elements(elements: DataFrame, threshold: float) -> DataFrame:
    """Return a rarest-first prefix of each set, long enough that the prefixes of similar sets must overlap."""
    rarest_first = Window.partitionBy(*hash_prefixed_keys("owner")).orderBy(
        "count", "element"
    )
    max_overlap = (F.col("size") + 1 - F.row_number().over(rarest_first)).alias("rest")
    frequencies = aggregate_for_skew_join(elements, ["element"], count=F.count("*"))
    ranked = elements.join(frequencies, "element").select(
        "element", "owner", "size", max_overlap
    )
    return ranked.filter(F.col("rest") / F.col("size") >= threshold)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted equi-join for keys that may have many rows on both sides.

    Such a key produces far more output than input, which AQE skew handling does not detect. The right
    side is salted into buckets of bounded size, and the left side is replicated for every salt value.
    """
    salt_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("_lanes")
    )
    salted = right.join(salt_counts, key).withColumn(
        "_lane", F.pmod(F.xxhash64(*right.columns), "_lanes")
    )
    replicated = left.join(salt_counts, key).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    repartitioned = replicated.drop("_lanes").repartition(
        get_parallelism(left.sparkSession), key, "_lane"
    )
    return repartitioned.join(salted.drop("_lanes"), [key, "_lane"]).drop("_lane")
