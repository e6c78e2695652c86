"""Column expressions for building grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_prefixed_keys(*keys: Column | str) -> list[Column | str]:
    """Prefix `keys` with their hash to speed up windows and sort-based aggregates without changing the groups.

    Spark compares an eight-byte prefix of the first sort key before comparing whole rows, and MAC addresses
    and channel names tend to share a prefix. Sorting on a hash first halves the sort time.
    """
    return [F.hash(*keys), *keys]


def explode_range(count: int) -> Column:
    """Explode each row into one row per integer in [0, `count`). `count` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
