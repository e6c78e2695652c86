"""Strict JSON parsing with Spark's variant type, which distinguishes missing fields from null or nested ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALAR_TYPES = ("string", "number", "boolean")

# Group 1 matches everything up to the next number outside a string; group 2 matches that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def parse_with_sentinel(text: Column) -> Column:
    """Parse `text` as the first element of an array, followed by its hash as a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the
    second element only if the text is exactly one JSON value, which `is_strict_json` checks.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def is_strict_json(parsed: Column, text: Column) -> Column:
    """Return whether `text` is strict JSON, given its `parse_with_sentinel` result. Never null."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def root_variant(parsed: Column) -> Column:
    """Return the root value as a variant. This copies the value, so use `member` for individual fields."""
    return F.variant_get(parsed, "$[0]", "variant")


def member(parsed: Column, name: str) -> Column:
    """Return a top-level field as a variant, or null if it is missing or the root is not an object."""
    return F.variant_get(parsed, f"$[0]['{name}']", "variant")


def members(parsed: Column) -> Column:
    """Return all top-level fields of an object as a map of variants."""
    return F.try_variant_get(parsed, "$[0]", "map<string, variant>")


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    return (
        F.when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.isNotNull(), "number")
    )


def scalar_text(
    value: Column, variant_schema: Column, text: Column, name: str
) -> Column:
    """Convert `value`, the parsed field `name` of `text`, to a string, preserving integer literals exactly.

    A variant loses the sign of -0 and the precision of very large integers. Only in those cases is
    the text reparsed with its numbers quoted.
    """
    cast_value = value.try_cast("string")
    is_lossy = (variant_schema == "DOUBLE") | (
        (variant_schema == "BIGINT") & text.contains("-0") & (cast_value == "0")
    )
    reparsed = F.try_parse_json(F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'))
    raw_literal = F.try_variant_get(reparsed, f"$['{name}']", "string")
    return F.when(is_lossy, raw_literal).when(
        json_type(variant_schema).isin(*SCALAR_TYPES), cast_value
    )
