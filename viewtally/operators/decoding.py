"""Decode the `payload` column of a log. Malformed payloads raise an error only in strict mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions import avro, json
from viewtally.schemas import RECORD_ID


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimiser inlines a projected expression into every filter that uses it. Wrapping the
    expressions in a generator prevents this.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def parse_json(log: DataFrame) -> DataFrame:
    """Parse the payload into `document` for `json.member` and `json.members`; it is null unless strictly valid JSON.

    For duplicate keys, the last value is kept. Spark only supports this through a session setting,
    which this function enables as a side effect.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col("payload")
    document = F.col("document")
    parsed = evaluate_once(log, document=json.parse_with_sentinel(payload))
    return parsed.withColumn(
        "document", F.when(json.is_strict_json(document, payload), document)
    )


def is_json_object() -> Column:
    """Return a predicate for rows of `parse_json` whose document is a JSON object."""
    return F.col("document").isNotNull() & F.col("payload").rlike(r"\A\s*\{")


def decode_json(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `document` and, for each of the top-level `fields`, a struct column of that name.

    The struct's `type` is the field's JSON type, or null if the field is missing. Its `text` is the
    value of a string, number or boolean, and null otherwise.
    """
    df = parse_json(log)
    value = F.col("_value")
    variant_schema = F.col("_kind")
    for name in fields:
        df = df.withColumn("_value", json.member(F.col("document"), name))
        df = df.withColumn("_kind", F.schema_of_variant(value))
        text = json.scalar_text(value, variant_schema, F.col("payload"), name)
        df = evaluate_once(
            df,
            **{
                name: F.struct(
                    json.json_type(variant_schema).alias("type"), text.alias("text")
                )
            },
        )
    return df.drop("_value", "_kind")


def json_error_reason(required_fields: Sequence[str]) -> Column:
    """Return the first validation error for a row of `decode_json`, or null if all `required_fields` are scalars."""
    reason = F.when(F.col("document").isNull(), "malformed")
    for name in required_fields:
        field_type = F.col(name)["type"]
        reason = (
            reason.when(field_type.isNull(), f"missing:{name}")
            .when(field_type == "null", f"null:{name}")
            .when(~field_type.isin(*json.SCALAR_TYPES), f"not_scalar:{name}")
        )
    return reason


def decode_avro(
    log: DataFrame,
    schema_id: int,
    fields: Sequence[str],
    strict: bool = False,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the `fields` of a framed Avro payload and add a `status`. `types` defaults to optional strings.

    The status is 'empty', 'bad_frame', 'unknown_schema', 'bad_record' or 'ok'. The fields are null unless it
    is 'ok'. Trailing bytes are ignored. With `strict`, any status other than 'ok' or 'empty' raises an error.
    """
    payload = F.col("payload")
    # `_at` is the position of the next unread byte; it becomes null at the first decoding error.
    df = log.withColumn("_at", F.lit(avro.HEADER_BYTES + 1))
    for name, field_type in zip(
        fields, types or [avro.OPTIONAL_STRING] * len(fields), strict=True
    ):
        df = (
            _read_long(df, name)
            if field_type == avro.LONG
            else _read_string(df, name, field_type == avro.OPTIONAL_STRING)
        )
    status = (
        F.when(payload.isNull(), "empty")
        .when(
            (F.length(payload) < avro.HEADER_BYTES)
            | (F.substring(payload, 1, 1) != F.lit(b"\x00")),
            "bad_frame",
        )
        .when(
            F.substring(payload, 1, avro.HEADER_BYTES)
            != F.lit(avro.encode_header(schema_id)),
            "unknown_schema",
        )
        .when(F.col("_at").isNull(), "bad_record")
        .otherwise("ok")
    )
    if strict:
        error_message = F.format_string(
            "%s message at partition %d, offset %d", status, *RECORD_ID
        )
        status = F.when(status.isin("ok", "empty"), status).otherwise(
            F.raise_error(error_message)
        )
    values = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in fields
    ]
    return evaluate_once(df, status=status).select(*log.columns, *values, "status")


def _read_varint(df: DataFrame, name: str, should_read: Column) -> DataFrame:
    pos, varint = F.col("_at"), F.col("_varint")
    df = df.withColumn(
        "_varint", F.when(should_read, avro.read_varint(F.col("payload"), pos))
    )
    return df.withColumns(
        {name: avro.decode_varint(varint), "_at": pos + F.zeroifnull(varint["size"])}
    )


def _read_long(df: DataFrame, name: str) -> DataFrame:
    df = _read_varint(df, name, F.col("_at").isNotNull())
    return df.withColumn("_at", F.when(F.col(name).isNotNull(), F.col("_at")))


def _read_string(df: DataFrame, name: str, optional: bool) -> DataFrame:
    payload = F.col("payload")
    pos = F.col("_at")
    branch = F.col("_branch")
    length = F.col("_length")
    if optional:
        df = _read_varint(df, "_branch", pos.isNotNull())
    else:
        df = df.withColumn("_branch", F.when(pos.isNotNull(), avro.STRING_BRANCH))
    df = _read_varint(df, "_length", branch == avro.STRING_BRANCH)
    in_bounds = length.between(0, F.length(payload) - pos + 1)
    return df.withColumns(
        {
            name: F.when(
                in_bounds,
                F.make_valid_utf8(
                    F.substring(payload, pos, length.cast("int")).cast("string")
                ),
            ),
            "_at": F.when(branch == avro.NULL_BRANCH, pos).when(
                in_bounds, (pos + length).cast("int")
            ),
        }
    )
