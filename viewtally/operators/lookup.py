"""Skew-tolerant join of a log to a lookup table of any size with few rows per key."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from viewtally.operators.skew import HOT_KEYS_PER_PARTITION, detect_hot_keys
from viewtally.session import checkpoint, get_parallelism

BROADCAST_LIMIT_SETTING = "spark.viewtally.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table that is materialised and sized once, then reused across joins.

    Within the broadcast limit, the log is not shuffled at all. Larger tables use a shuffle join that
    salts the log's hot keys across all partitions. A stream cannot be sampled for hot keys, so
    join a large table to its micro-batches instead.

    Any `aggregates` are computed over the table in the same pass as its size and stored in `figures`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: Column):
        self.keys = list(keys)
        self.table = checkpoint(table)
        size_bytes, *values = self.table.select(
            _total_bytes(table.schema), *aggregates.values()
        ).first()
        self.figures = dict(zip(aggregates, values, strict=True))
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.broadcasts = size_bytes <= broadcast_limit

    def join(
        self,
        log: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        skip_skew_check: bool = False,
    ) -> DataFrame:
        """Join with `log` on the left ('inner', 'left', 'left_semi' or 'left_anti'), by key and any `condition`.

        Set `skip_skew_check` to skip hot-key detection when the log is known to be evenly distributed.
        """
        if log.select(self.keys).dtypes != self.table.select(self.keys).dtypes:
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )
        table, keys = self.table, self.keys
        if (
            not (skip_skew_check or self.broadcasts or log.isStreaming)
            and (is_hot := detect_hot_keys(log, keys)) is not None
        ):
            n_salts, keys = HOT_KEYS_PER_PARTITION * get_parallelism(
                log.sparkSession
            ), [*keys, "_salt"]
            # Salting by input partition also spreads identical rows and is deterministic across task retries.
            log = log.withColumn(
                "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
            )
            table = table.withColumn(
                "_salt",
                F.explode(
                    F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
                ),
            )

        aliases = {key: f"_table_{key}" for key in keys}
        table = table.withColumnsRenamed(aliases)
        join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        if condition is not None:
            join_conditions.append(condition)
        joined = log.join(
            F.broadcast(table) if self.broadcasts else table, join_conditions, how
        )
        return joined.select(
            *self.keys,
            *[
                name
                for name in joined.columns
                if name not in (*keys, *aliases.values())
            ],
        )


def _total_bytes(schema: StructType) -> Column:
    sizes = [
        size
        for field in schema
        for size in _field_sizes(F.col(field.name), field.dataType)
    ]
    return F.zeroifnull(
        F.sum(reduce(add, sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint")))
    )


def _field_sizes(value: Column, data_type: DataType) -> Iterator[Column]:
    yield F.lit(_FIELD_BYTES)
    if isinstance(data_type, StringType | BinaryType):
        yield F.coalesce(F.octet_length(value), F.lit(0))
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _field_sizes(value[field.name], field.dataType)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        yield F.zeroifnull(F.array_size(value)) * _FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        element_type = data_type.elementType
        total = F.aggregate(
            value,
            zero,
            lambda acc, item: reduce(add, _field_sizes(item, element_type), acc),
        )
        yield F.zeroifnull(total)
    elif data_type.typeName() in ("map", "variant"):
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
