"""Partition documents into shards of nearly equal byte size, using only built-in expressions.

Documents are ordered by a hash of their text, which randomizes their order and makes duplicates adjacent.
A size-weighted sample of the keys gives quantile boundaries for many small ranges. The ranges are measured
exactly, oversized ones are resampled and split again, and consecutive ranges are combined into shards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.frames import doc_id, text_bytes, unwrap_rows, with_working_columns
from viewtally.session import Scratch, get_parallelism

RANGES_PER_SHARD = 64
TOLERANCE = 0.001

_SAMPLES_PER_RANGE = 16
_RANGES_PER_PARTITION = 4
_MAX_INT64 = (1 << 63) - 1

# (Group of identical texts, document id). A splitter is the inclusive upper bound of its range.
Key = tuple[int, int]


class _Range(NamedTuple):
    number: int
    size: int
    rows: int
    largest_row: int
    first: Key
    last: Key


class _SplitRequest(NamedTuple):
    """A request to split a range into parts of about `step` bytes, between groups or within its only group."""

    step: float
    inside_group: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    ranges_per_shard: int = RANGES_PER_SHARD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each document's `size`, zero-based `shard`, and `slot` within the shard, numbered consecutively from 0.

    The size is the UTF-8 byte length of `text` (0 for null) plus 1. Every shard boundary is within `tolerance`
    (a fraction of the shard size) of its target, unless a single document or unsplit group straddles that point.
    Identical texts stay in one shard, unless their total size exceeds both the largest document and twice the
    target range size; then they are split by `doc_id`, nulls last. Rows with the same id and text always share
    a shard and get separate slots. The result does not depend on how `docs` is partitioned. Small inputs can
    leave shards empty. Existing columns with the output names are replaced.
    """
    if num_shards < 1 or ranges_per_shard < 1 or tolerance <= 0:
        raise ValueError("shards, ranges_per_shard and tolerance must be positive")
    group = F.shiftright(F.xxhash64(text_bytes()), 1)
    key = F.struct(
        group.alias("group"), F.coalesce(doc_id(), F.lit(_MAX_INT64)).alias("id")
    )
    keyed = with_working_columns(
        docs, key=key, size=F.octet_length(text_bytes()).cast("bigint") + 1
    )
    with Scratch(docs.sparkSession, "sharding") as scratch:
        keys = scratch.store(keyed.select("key", "size"))
        splitters, ranges = _choose_splitters(
            keys, num_shards, ranges_per_shard, tolerance
        )

    shard_of = [None] * (len(splitters) + 1)
    first_slot = [None] * (len(splitters) + 1)
    row_counts = [0] * num_shards
    for key_range, start, end in _shard_positions(ranges, num_shards):
        shard = min(int((start + end) / 2), num_shards - 1)
        shard_of[key_range.number], first_slot[key_range.number] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.rows
    row_offset = (
        F.row_number().over(Window.partitionBy("range").orderBy("key.group", "key.id"))
        - 1
    )
    ranked = keyed.withColumn("range", _range_index(splitters)).withColumn(
        "in_range", row_offset
    )
    return unwrap_rows(
        ranked,
        size=F.col("size"),
        shard=_array_literal(shard_of, "int")[F.col("range")],
        slot=_array_literal(first_slot, "bigint")[F.col("range")] + F.col("in_range"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write one directory per shard. Reading its files in name order gives the rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _choose_splitters(
    keys: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[Key], list[_Range]]:
    splitters, ranges = [], _measure_ranges(keys, [])
    if not ranges:
        return splitters, ranges
    shard_size = ranges[0].size / num_shards
    step = ranges[0].size / max(
        num_shards * ranges_per_shard,
        _RANGES_PER_PARTITION * get_parallelism(keys.sparkSession),
    )
    max_group_size = max(2 * step, ranges[0].largest_row)
    oversized_groups = set()
    for attempt in count():
        splits = {}
        for key_range, start, end in _shard_positions(ranges, num_shards):
            single_group = key_range.first[0] == key_range.last[0]
            if single_group and key_range.size > max_group_size:
                oversized_groups.add(key_range.first[0])
            if key_range.first == key_range.last or (
                single_group and key_range.first[0] not in oversized_groups
            ):
                continue
            shard_end = int(start) + 1
            if key_range.size > 2 * step:
                splits[key_range] = _SplitRequest(step, single_group)
            elif min(shard_end - start, end - shard_end) > tolerance:
                splits[key_range] = _SplitRequest(
                    max(tolerance * shard_size, key_range.size / ranges_per_shard / 2),
                    single_group,
                )
        if not splits:
            return splitters, ranges
        sample = _sample_keys(keys, splitters, splits, attempt)
        new_splitters = [
            key
            for key_range, split in splits.items()
            for key in _quantile_splitters(key_range, split, sample[key_range.number])
        ]
        splitters = sorted({*splitters, *new_splitters})
        ranges = _measure_ranges(keys, splitters)


def _measure_ranges(keys: DataFrame, splitters: list[Key]) -> list[_Range]:
    ranges = keys.groupBy(_range_index(splitters).alias("range"))
    range_stats = ranges.agg(
        F.sum("size"), F.count("*"), F.max("size"), F.min("key"), F.max("key")
    ).collect()
    return sorted(
        _Range(*stats, tuple(first), tuple(last)) for *stats, first, last in range_stats
    )


def _shard_positions(
    ranges: list[_Range], num_shards: int
) -> Iterator[tuple[_Range, float, float]]:
    """Yield each range with its start and end offsets, in units of the target shard size."""
    total = sum(key_range.size for key_range in ranges)
    offset = 0
    for key_range in ranges:
        yield key_range, offset * num_shards / total, (
            offset + key_range.size
        ) * num_shards / total
        offset += key_range.size


def _sample_keys(
    keys: DataFrame,
    splitters: list[Key],
    splits: dict[_Range, _SplitRequest],
    seed: int,
) -> dict[int, list]:
    """Return sorted sample keys and their byte weights by range, targeting a fixed sample size per requested part."""
    steps = [None] * (len(splitters) + 1)
    inside_group = [None] * (len(splitters) + 1)
    for key_range, split in splits.items():
        steps[key_range.number], inside_group[key_range.number] = split
    bytes_per_sample = (
        _array_literal(steps, "double")[F.col("range")] / _SAMPLES_PER_RANGE
    )
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 1) / _MAX_INT64
    sampled = keys.withColumn("range", _range_index(splitters)).filter(
        uniform * bytes_per_sample < F.col("size")
    )
    last_id = F.when(
        _array_literal(inside_group, "boolean")[F.col("range")], F.col("key.id")
    ).otherwise(_MAX_INT64)
    weights = sampled.groupBy("range", "key.group", last_id).agg(
        F.sum(F.ceil(F.greatest("size", bytes_per_sample)))
    )
    sample = defaultdict(list)
    for range_number, group, last, weight in sorted(
        weights.toDF("range", "group", "id", "weight").collect()
    ):
        sample[range_number].append(((group, last), weight))
    return sample


def _quantile_splitters(
    key_range: _Range, split: _SplitRequest, sample: list[tuple[Key, int]]
) -> list[Key]:
    """Return at least one splitter within a range. A key whose weight is at least one step gets its own range."""

    def previous_key(key: Key) -> Key:
        return (key[0], key[1] - 1) if split.inside_group else (key[0] - 1, _MAX_INT64)

    splitters, running_weight = [], 0
    for key, weight in sample:
        if weight >= split.step:
            splitters.append(previous_key(key))
        running_weight += weight
        if running_weight >= split.step:
            splitters.append(key)
            running_weight = 0
    return [key for key in splitters if key_range.first <= key < key_range.last] or [
        previous_key(key_range.last)
    ]


def _range_index(splitters: list[Key]) -> Column:
    """Count the splitters less than each row's `key`, using binary search."""
    groups, ids = (
        _array_literal(
            [key[field] for key in [*splitters, (_MAX_INT64, _MAX_INT64)]], "bigint"
        )
        for field in (0, 1)
    )
    group = F.col("key.group")
    strides = [1 << bit for bit in range(len(splitters).bit_length(), -1, -1)]

    def advance(low: Column, stride: Column) -> Column:
        probe = F.least(low + stride - 1, F.lit(len(splitters)))
        is_below = (groups[probe] < group) | (
            (groups[probe] == group) & (ids[probe] < F.col("key.id"))
        )
        return F.when(is_below, low + stride).otherwise(low)

    return F.aggregate(_array_literal(strides, "int"), F.lit(0), advance)


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array from a single literal, since `lit` would create one expression per element. None becomes null."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )
