"""Format and parse the service's audience messages, device sets and MAC addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed parts of an audience message, in order. Consumers rely on the missing spaces.
MESSAGE_START = "Audience for channel: "
MESSAGE_FROM = "from "
MESSAGE_TO = " To "
MESSAGE_COUNT = "is : "

# The channel group is greedy, so the other groups match only the final suffix, whatever the channel name contains.
_MESSAGE_PATTERN = rf"(?s)\A{MESSAGE_START}(.*){MESSAGE_FROM}(-?\d+){MESSAGE_TO}(-?\d+){MESSAGE_COUNT}(\d+)\z"

MEMBER_SEPARATOR = "|"


def format_audience_message(
    channel: Column, start: Column, end: Column, audience: Column
) -> Column:
    return F.concat(
        F.lit(MESSAGE_START),
        channel,
        F.lit(MESSAGE_FROM),
        F.unix_millis(start).cast("string"),
        F.lit(MESSAGE_TO),
        F.unix_millis(end).cast("string"),
        F.lit(MESSAGE_COUNT),
        audience.cast("string"),
    )


def parse_audience_message(message: Column) -> dict[str, Column]:
    """Parse an audience message into its fields. All fields are null if the text does not match the format."""

    def extract_long(group: int) -> Column:
        return F.regexp_extract(message, _MESSAGE_PATTERN, group).try_cast("bigint")

    def extract_timestamp(group: int) -> Column:
        return F.timestamp_micros(F.try_multiply(extract_long(group), F.lit(1000)))

    return {
        "channel": F.when(
            message.rlike(_MESSAGE_PATTERN),
            F.regexp_extract(message, _MESSAGE_PATTERN, 1),
        ),
        "window_start": extract_timestamp(2),
        "window_end": extract_timestamp(3),
        "audience": extract_long(4),
    }


def join_members(members: Column) -> Column:
    return F.array_join(F.sort_array(members), MEMBER_SEPARATOR)


def split_members(text: Column) -> Column:
    """Split a serialised set into its distinct members.

    Trailing empty tokens are dropped, but an empty string yields a set containing one empty address.
    """
    trimmed = F.rtrim(text, F.lit(MEMBER_SEPARATOR))
    return F.when(
        (trimmed != "") | (text == ""),
        F.array_distinct(F.split(trimmed, f"[{MEMBER_SEPARATOR}]")),
    )


def normalise_mac(address: Column) -> Column:
    """Normalise a MAC address to twelve lower-case hex digits without separators, or null if it is invalid."""
    digits = F.translate(address, "ABCDEF:- ", "abcdef")
    return F.when(digits.rlike(r"\A[0-9a-f]{12}\z"), digits)
