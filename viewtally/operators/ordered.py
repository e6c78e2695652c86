"""Per-key lag, lead and running aggregates that avoid processing a hot key in a single task.

A non-skewed key uses one window partition. A hot key is split into blocks of consecutive rows: only one
summary per block is sorted across the whole key, and the rows themselves are windowed per block, each
seeded with the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtally.functions.grouping import hash_prefixed_keys
from viewtally.operators.skew import partition_by_key
from viewtally.session import checkpoint, get_parallelism

OFFSET_BLOCK_BITS = 16
BLOCKS_PER_PARTITION = 4

# An aggregate function that can merge its own partial results (F.max, F.min, F.sum), and its input column.
Fold = tuple[Callable[[str], Column], Column]


def offset_block() -> Column:
    """Return the block id for offset ordering; a block holds at most 65,536 records of a partition."""
    return F.shiftright("log_offset", OFFSET_BLOCK_BITS)


@dataclass(frozen=True, eq=False)
class OrderSpec:
    """An ordering of each key's rows by `columns`. If given, `block` must be non-decreasing in that order."""

    keys: Sequence[str]
    columns: Sequence[str]
    block: Column | None = None

    def with_previous(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add `previous`: a struct of `value_cols` from the key's preceding row, or null for its first row."""
        if self.block is None:
            return df.withColumn(
                "previous", F.lag(F.struct(*value_cols)).over(self._whole_key(F.asc))
            )
        with_lag = self.fold(df, {"previous": (F.max, self._placed(value_cols))})
        return with_lag.withColumn("previous", F.col("previous.row"))

    def with_next(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add `next`: a struct of `value_cols` from the key's following row, or null for its last row."""
        if self.block is None:
            return df.withColumn(
                "next", F.lead(F.struct(*value_cols)).over(self._whole_key(F.asc))
            )
        with_lead = self.fold(
            df, {"next": (F.min, self._placed(value_cols))}, descending=True
        )
        return with_lead.withColumn("next", F.col("next.row"))

    def fold(
        self, df: DataFrame, folds: Mapping[str, Fold], descending: bool = False
    ) -> DataFrame:
        """Add one running aggregate per fold, over the key's preceding rows, or its following rows if `descending`."""
        direction = F.desc if descending else F.asc
        inputs = df.withColumns({name: value for name, (_, value) in folds.items()})
        aggregates = {name: agg_func(name) for name, (agg_func, _) in folds.items()}

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: agg.over(preceding) for name, agg in aggregates.items()}

        if self.block is None:
            return inputs.withColumns(aggregate_over(self._whole_key(direction)))

        inputs = inputs.withColumns({"_block": self.block, "_is_row": F.lit(True)})
        summaries = inputs.groupBy(*self.keys, "_block").agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        seeds = summaries.withColumns(
            aggregate_over(Window.partitionBy(*self.keys).orderBy(direction("_block")))
        )
        seeded = inputs.unionByName(
            seeds.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        block_window = Window.partitionBy("_block", *self.keys).orderBy(
            "_is_row", *map(direction, self.columns)
        )
        return (
            seeded.withColumns(aggregate_over(block_window))
            .filter("_is_row")
            .drop("_block", "_is_row")
        )

    def _whole_key(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*hash_prefixed_keys(*self.keys)).orderBy(
            *map(direction, self.columns)
        )

    def _placed(self, value_cols: Sequence[str]) -> Column:
        return F.struct(*self.columns, F.struct(*value_cols).alias("row"))


def apply_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderSpec], DataFrame],
) -> DataFrame:
    """Apply `transform(df, order)` to each key's ordered rows. Its result must not depend on exact duplicates.

    Non-skewed keys need a single shuffle, which any aggregation by key in the transform can reuse. Rows
    of hot keys are range-partitioned into equal-sized blocks, regardless of their distribution over time.
    """

    def apply_per_key(regular_df: DataFrame) -> DataFrame:
        return transform(regular_df, OrderSpec(keys, order_by))

    def apply_in_blocks(hot_df: DataFrame, n_partitions: int) -> DataFrame:
        n_blocks = max(
            n_partitions, BLOCKS_PER_PARTITION * get_parallelism(df.sparkSession)
        )
        partitioned = hot_df.distinct().repartitionByRange(n_blocks, *keys, *order_by)
        # Range boundaries come from sampling, so checkpoint to keep them consistent in all later steps.
        with_range_id = checkpoint(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        return transform(
            with_range_id, OrderSpec(keys, order_by, F.col("_range"))
        ).drop("_range")

    return partition_by_key(df, keys, apply_per_key, apply_in_blocks)
