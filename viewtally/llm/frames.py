"""Prevent name collisions between input columns and an operator's working columns."""

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INPUT_PREFIX = "given_"


def with_working_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns computed from `df`, prefixing and escaping the input column names to avoid collisions."""
    wide_df = df.select("*", *working_cols.values())
    return wide_df.toDF(
        *[_INPUT_PREFIX + quote(c, safe="").replace(".", "%2E") for c in df.columns],
        *working_cols
    )


def input_column(name: str) -> Column:
    """Reference an input column of a DataFrame returned by `with_working_columns`."""
    return F.col(_INPUT_PREFIX + name)


def input_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and add the result columns, replacing any input column of the same name."""
    columns = []
    for column in input_columns(df):
        name = unquote(column.removeprefix(_INPUT_PREFIX))
        is_replaced = name.lower() in result_cols
        columns.append(
            result_cols.pop(name.lower()).alias(name.lower())
            if is_replaced
            else F.col(column).alias(name)
        )
    return df.select(
        *columns, *[value.alias(name) for name, value in result_cols.items()]
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same `doc_id`."""
    return F.struct(doc_id(), F.xxhash64(text_bytes()).alias("text_hash"))
