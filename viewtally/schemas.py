"""Explicit schemas as DDL strings. Schemas are never inferred from the data."""

# (log_partition, log_offset) uniquely identifies a record; rows that share both values are duplicates.
RECORD_ID = ("log_partition", "log_offset")

_ENVELOPE = "log_partition int, log_offset bigint, event_ts timestamp, arrived_at timestamp, record_key string"

JSON_LOG = f"{_ENVELOPE}, payload string"
AVRO_LOG = f"{_ENVELOPE}, payload binary"
EVENTS = f"{_ENVELOPE}, group_id string, mac string"
CLIENTS = f"{_ENVELOPE}, client struct<client_id: string, mac: string>"
ENRICHED_EVENTS = f"{_ENVELOPE}, clientmac string, iptvmac string, clientid string"
QUARANTINE = f"source string, {JSON_LOG}, reason string"

# Schema registry IDs for the event, enriched event and audience Avro records.
EVENT_SCHEMA_ID = 41
ENRICHED_SCHEMA_ID = 42
AUDIENCE_SCHEMA_ID = 44

AUDIENCE_MESSAGES = "record_key string, message string, window_start timestamp"
AUDIENCE_RECORDS = (
    "channel string, audience bigint, window_start string, window_end string"
)
AUDIENCE_WINDOWS = (
    "channel string, window_start timestamp, window_end timestamp, audience bigint"
)
MINUTE_AUDIENCE = "channel string, window_start timestamp, audience bigint"

VISITS = "mac string, channel string, visit_start timestamp, visit_end timestamp"
FIRST_EVENTS = "group_id string, mac string, window_start timestamp, log_partition int, log_offset bigint, event_ts timestamp"

DEVICE_SETS = "set_id bigint, segment string, members string"
AUDIENCE_REQUESTS = (
    "request_id bigint, group_id string, from_ts timestamp, to_ts timestamp"
)
