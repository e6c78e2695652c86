"""Framed Avro records, in built-in expressions.

A message is a zero byte, a four-byte schema id and the record in Avro's binary encoding. Every
message of this service is a flat record of strings, longs and ["null", "string"] unions, so no Avro
package is needed and a damaged message gives a status instead of an exception.

Branches, lengths and longs are varints: the number, doubled if it is not negative, in groups of seven
bits, lowest first, with the top bit set in every byte but the last.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAX_VARINT_BYTES = 10

OPTIONAL_STRING = "optional string"
STRING = "string"
LONG = "long"

NULL_BRANCH = 0
STRING_BRANCH = 1

_CONTINUATION_BIT = 0x80
_PAYLOAD_MASK = 0x7F


def encode_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(HEADER_BYTES - 1, "big")


def encode_message(
    schema_id: int, fields: Sequence[Column], types: Sequence[str] | None = None
) -> Column:
    """A framed record. Without `types`, all fields are optional strings."""
    encoders = {
        OPTIONAL_STRING: _encode_optional_string,
        STRING: _encode_string,
        LONG: _encode_long,
    }
    typed = zip(fields, types or [OPTIONAL_STRING] * len(fields), strict=True)
    return F.concat(
        F.lit(encode_header(schema_id)),
        *[encoders[kind](field) for field, kind in typed]
    )


def _encode_optional_string(text: Column) -> Column:
    present = F.concat(F.lit(bytes([STRING_BRANCH * 2])), _encode_string(text))
    return F.coalesce(present, F.lit(bytes([NULL_BRANCH * 2])))


def _encode_string(text: Column) -> Column:
    return F.concat(_encode_long(F.octet_length(text)), text.cast("binary"))


def _byte(value: Column) -> Column:
    return F.substring(F.lit(bytes(range(256))), value.cast("int") + 1, 1)


def _encode_long(number: Column) -> Column:
    number = number.cast("bigint")
    bits = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))

    def extend(encoded: Column, group: Column) -> Column:
        rest = F.call_function("shiftrightunsigned", bits, 7 * group)
        byte = _byte(
            F.when(rest.between(0, _PAYLOAD_MASK), rest).otherwise(
                rest.bitwiseAND(_PAYLOAD_MASK) + _CONTINUATION_BIT
            )
        )
        return F.when(rest != 0, F.concat(encoded, byte)).otherwise(encoded)

    groups = F.sequence(F.lit(0), F.lit(MAX_VARINT_BYTES - 1))
    return F.when(bits.between(0, _PAYLOAD_MASK), _byte(bits)).otherwise(
        F.aggregate(groups, F.lit(b""), extend)
    )


def read_varint(payload: Column, position: Column) -> Column:
    """The `bits` and byte `size` of the varint at a 1-based position; `size` is null if it is cut off or endless."""

    def varint(bits: Column, size: Column) -> Column:
        return F.struct(
            bits.cast("bigint").alias("bits"), size.cast("int").alias("size")
        )

    def extend(so_far: Column, index: Column) -> Column:
        byte = F.conv(F.hex(F.substring(payload, position + index, 1)), 16, 10).cast(
            "bigint"
        )
        bits = so_far["bits"].bitwiseOR(
            F.call_function("shiftleft", byte.bitwiseAND(_PAYLOAD_MASK), 7 * index)
        )
        return F.when(
            so_far["size"].isNull(),
            varint(bits, F.when(byte < _CONTINUATION_BIT, index + 1)),
        ).otherwise(so_far)

    first = F.substring(payload, position, 1)
    longer = F.aggregate(
        F.sequence(F.lit(0), F.lit(MAX_VARINT_BYTES - 1)),
        varint(F.lit(0), F.lit(None)),
        extend,
    )
    return F.when(
        first.between(b"\x00", b"\x7f"), varint(F.ascii(first.cast("string")), F.lit(1))
    ).otherwise(longer)


def decode_varint(varint: Column) -> Column:
    """The number that a result of `read_varint` stands for, or null if it is incomplete."""
    bits = varint["bits"]
    return F.when(
        varint["size"].isNotNull(),
        F.shiftrightunsigned(bits, 1).bitwiseXOR(-bits.bitwiseAND(1)),
    )
