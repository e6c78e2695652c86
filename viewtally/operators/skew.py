"""Detect hot keys, which have too many rows for one task, and process them separately.

A key gets the same result whether or not it is classified as hot; only the execution plan differs.
Sampling is therefore sufficient for detection.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.session import get_parallelism

# Minimum row count for a key to be hot, regardless of its share of the data.
HOT_KEY_ROWS_SETTING = "spark.viewtally.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# A hot key fills at least a quarter of an average shuffle partition, which bounds the number of hot keys.
HOT_KEYS_PER_PARTITION = 4
# Target average number of rows per task when a log is repartitioned by key.
TASK_ROWS_SETTING = "spark.viewtally.skew.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 200

Step = Callable[[DataFrame], DataFrame]


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if no key is hot.

    This counts the rows and scans the key columns. The sample size scales with the partition count, not the row count.
    """
    return _detect_hot_keys(df, keys, df.count(), get_parallelism(df.sparkSession))


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int, num_partitions: int
) -> Column | None:
    spark = df.sparkSession
    max_hot_keys = HOT_KEYS_PER_PARTITION * num_partitions
    threshold = max(
        1,
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
        row_count / max_hot_keys,
    )
    if row_count < threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    counts = df.sample(fraction, seed=0).groupBy(key_hash).count()
    hot_hashes = [
        key
        for key, _ in counts.filter(F.col("count") >= threshold * fraction).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], usual: Step, hot: Step
) -> DataFrame:
    """Apply `hot` to rows with hot keys, if there are any, and `usual` to the rest."""
    return _split_and_apply(df, detect_hot_keys(df, keys), usual, hot)


def partition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    usual: Step,
    hot: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Like `split_hot_keys`, but repartition the input to `usual` by key, keeping task size bounded.

    Spark would size partitions by compressed bytes, a poor estimate of the memory needed to sort or group
    a log. Here the partition count grows with the row count, so the share at which a key is hot shrinks.
    `hot` receives its rows without repartitioning, plus the number of partitions the full input requires.
    """
    spark, row_count = df.sparkSession, df.count()
    min_partitions = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    num_partitions = max(min_partitions, get_parallelism(spark))

    def apply_usual(usual_df: DataFrame) -> DataFrame:
        return usual(
            usual_df.repartition(num_partitions, *keys)
            if min_partitions > 1
            else usual_df.repartition(*keys)
        )

    return _split_and_apply(
        df,
        _detect_hot_keys(df, keys, row_count, num_partitions),
        apply_usual,
        lambda hot_df: hot(hot_df, min_partitions),
    )


def _split_and_apply(
    df: DataFrame, is_hot: Column | None, usual: Step, hot: Step
) -> DataFrame:
    if is_hot is None:
        return usual(df)
    return usual(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by key for a subsequent join to data that may be skewed.

    Spark splits a skewed join only if it shuffles both sides for it. A plain aggregate is already
    partitioned by its keys, which prevents that; prefixing the grouping keys with a hash forces the shuffle.
    """
    agg_df = df.groupBy(*hash_prefixed_keys(*keys)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return agg_df.select(*keys, *aggregates)
