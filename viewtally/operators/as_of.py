"""Point-in-time (as-of) join that does not sort the log.

Only the facts are sorted. Each becomes a validity interval, and a log row joins to the interval that
contains its timestamp. A key's intervals are grouped into index nodes of 32; if a key has more than one
node, higher index levels first route the row to the right one. This avoids a per-key Cartesian product
for keys with many rows and many facts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.lookup import Lookup
from viewtally.operators.ordered import OrderSpec, apply_in_order
from viewtally.operators.skew import partition_by_key
from viewtally.session import checkpoint

NODE_BITS = 5

_MAX_TIME = 2**63 - 1


def as_of_join(
    log: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    node_bits: int = NODE_BITS,
    distinct: bool = False,
) -> DataFrame:
    """Add to each row of `log` the maximum `value_col` of its key's facts at or before its `time_col`, or null.

    With `distinct`, exact duplicate rows are removed. Deduplication runs before the lookup, in tasks of
    bounded size and with a shuffle that the lookup can reuse.
    """
    time_micros = F.unix_micros(time_col)
    join_keys = [key, "_node"]

    def build_intervals(df: DataFrame, order: OrderSpec) -> DataFrame:
        # Keep only the last fact per timestamp, which has the largest value.
        deduped = order.with_next(df, "_from").filter(
            ~F.col("_from").eqNullSafe(F.col("next._from"))
        )
        return order.fold(
            deduped,
            {"_earlier": (F.max, F.col(value_col)), "_position": (F.sum, F.lit(1))},
        ).select(
            key,
            F.shiftright(F.zeroifnull("_position"), node_bits).alias("_node"),
            "_from",
            F.coalesce("next._from", F.lit(_MAX_TIME)).alias("_until"),
            F.greatest(value_col, "_earlier").alias(value_col),
        )

    history = facts.select(key, time_micros.alias("_from"), value_col)
    intervals = Lookup(
        apply_in_order(history, [key], ["_from", value_col], build_intervals),
        join_keys,
        last_node=F.zeroifnull(F.max("_node")),
    )
    in_interval = (time_micros >= F.col("_from")) & (time_micros < F.col("_until"))

    # Rows unmatched at an index level default to node 0, so the index only needs keys with long histories.
    index_levels = []
    for shift in reversed(
        range(0, intervals.figures["last_node"].bit_length(), node_bits)
    ):
        children = (
            intervals.table.groupBy(key, F.shiftright("_node", shift).alias("_child"))
            .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
            .filter(F.col("_child") > 0)
            .withColumn("_node", F.shiftright("_child", node_bits))
        )
        index_levels.append(Lookup(children, join_keys))

    def join_intervals(df: DataFrame, skip_skew_check: bool = False) -> DataFrame:
        routed = df.withColumn("_node", F.lit(0).cast("bigint"))
        for level in index_levels:
            joined = level.join(routed, "left", in_interval, skip_skew_check)
            routed = joined.select(*log.columns, F.zeroifnull("_child").alias("_node"))
        return intervals.join(routed, "left", in_interval, skip_skew_check).select(
            *log.columns, value_col
        )

    if not distinct:
        return join_intervals(log)
    return partition_by_key(
        log,
        [key],
        usual=lambda df: join_intervals(df.distinct(), skip_skew_check=True),
        hot=lambda df, _: join_intervals(checkpoint(df.distinct())),
    )
