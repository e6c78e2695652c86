"""Test JSON, Avro and text serialization against Python reference implementations. Corrupt payloads are synthetic."""

import json
import random
from collections import defaultdict
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    avro_message,
    make_event,
    create_df,
    raw,
    rows,
    same,
    encode_varint,
)
from viewtally import schemas
from viewtally.audience.counts import as_messages, final_audience, parse_messages
from viewtally.audience.members import explode_device_sets
from viewtally.clients.arrival import run_avro_to_enriched
from viewtally.functions.avro import encode_message
from viewtally.ingest.avro_events import decode_events
from viewtally.ingest.normalise import CLIENT_FEED, EVENT_FEED
from viewtally.plans.chains import run_avro_to_audience
from viewtally.quality.payloads import member_profile
from viewtally.sources import logs
from viewtally.sources.datasets import FileDataset
from viewtally.sources.framed import AvroDataset
from viewtally.sources.kafka import KafkaDataset

JSON_CASES = [
    '{"groupId":"a","mac":"b"}',
    ' \n{"mac" : " b ", "groupId" : "", "other": [1, {"mac": null}]}\t\r\n',
    '{"groupId":"a","mac":"b","mac":"last"}',
    '{"groupId":"a","mac":"b","mac":null}',
    '{"groupId":[],"groupId":"a","mac":"b"}',
    '{"groupId":"a","mac":{"x":1,"x":2}}',
    '{"groupId":"a","mac":"b","other":{"x":1,"x":2}}',
    r'{"groupId":"é\n\"\\\/📺","mac":"\u0000"}',
    '{"groupId":true,"mac":false}',
    '{"groupId":-0,"mac":0,"note":"-0 \\" 1"}',
    '{"groupId":123456789012345678901234567890123456789012345,"mac":-9223372036854775809}',
    '{"groupId":"{\\"a\\":1}","mac":"[1]"}',
    '{"groupId":"null","mac":"true"}',
    '{"GROUPID":"a","mac":"b"}',
    '{"groupId":"a","MAC":"b"}',
    '{"groupId":null,"mac":{}}',
    '{"diag":{"groupId":"a","mac":"b"}}',
    '{"groupId":"a","mac":"b"} x',
    '{"groupId":"a","mac":"b"}{"groupId":"a","mac":"b"}',
    '{"groupId":"a","mac":"b"},{"groupId":"a","mac":"b"}',
    '{"groupId":"a","mac":"b"},0]',
    '{"groupId":"a","mac":"b"}}',
    '{"groupId":"a","mac":"b"}\x0b',
    '{"groupId":"a","mac":"b",}',
    '{"groupId":"a","mac":"b","x":NaN}',
    '{"groupId":"a","mac":"b","x":01}',
    '{"groupId":"a","mac":"b","x":"\\q"}',
    '{"groupId":"a","mac":"b","x":"\t"}',
    '{"groupId":"a","mac":"b","x":{"y":1}',
    '{"groupId":"a","mac":"b" /* note */}',
    "{'groupId':'a','mac':'b'}",
    '{groupId:"a",mac:"b"}',
    '﻿{"groupId":"a","mac":"b"}',
    '[{"groupId":"a","mac":"b"}]',
    *["{}", "[]", "null", "17", '"text"', "true", "1,2", "", " ", "{", "}", None],
]


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def parse_strict_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        payload,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def expected_event(payload):
    try:
        document = parse_strict_json(payload)
    except (ValueError, TypeError):
        return "malformed"
    for name in ("groupId", "mac"):
        if not isinstance(document, dict) or name not in document:
            return f"missing:{name}"
        if document[name] is None:
            return f"null:{name}"
        if isinstance(document[name], dict | list):
            return f"not_scalar:{name}"
    return tuple(
        json.dumps(value) if isinstance(value, bool) else str(value)
        for value in (document["groupId"], document["mac"])
    )


def generate_mutated_payloads(count):
    rng = random.Random(3)
    for _ in range(count):
        chars = list(
            '{"x":[1,{"y":"z"}],"groupId":"a b","n":-12,"mac":"c\\"d","t":true}'
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 1-']
            )
        yield "".join(chars)


PAYLOADS = [*JSON_CASES, *generate_mutated_payloads(3_000)]


def test_json_decoding_matches_strict_parser(spark):
    log_df = create_df(
        spark, [raw(i, payload) for i, payload in enumerate(PAYLOADS)], schemas.JSON_LOG
    )
    decoded = rows(EVENT_FEED.decode(log_df), "log_offset", "reason", "group_id", "mac")
    actual = {
        PAYLOADS[i]: reason or (channel, mac) for i, reason, channel, mac in decoded
    }
    assert len(decoded) == len(PAYLOADS)
    assert actual == {payload: expected_event(payload) for payload in PAYLOADS}


def test_member_profile_matches_strict_parser(spark):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    documents = [
        parse_strict_json(payload)
        for payload in PAYLOADS
        if expected_event(payload) != "malformed"
    ]
    objects = [document for document in documents if isinstance(document, dict)]
    members = [
        (name, json_types[type(value)])
        for document in objects
        for name, value in document.items()
    ]
    log_df = create_df(
        spark,
        [raw(i, payload) for i, payload in enumerate(PAYLOADS)] * 2,
        schemas.JSON_LOG,
    )
    profile = rows(
        member_profile({"feed": log_df}), "member", "json_type", "n_records", "share"
    )
    assert same(
        profile,
        {
            (*member, members.count(member), members.count(member) / len(objects))
            for member in members
        },
    )


def test_events_are_keyed_by_device_and_clients_keep_their_key(spark):
    log_df = create_df(
        spark,
        [
            raw(0, '{"groupId":"news","clientId":"C1","mac":"m1"}', key=key)
            for key in (None, "other")
        ],
        schemas.JSON_LOG,
    )
    assert (
        rows(
            EVENT_FEED.accepted(EVENT_FEED.decode(log_df)),
            "record_key",
            "group_id",
            "mac",
        )
        == [("m1", "news", "m1")] * 2
    )
    clients_df = CLIENT_FEED.accepted(CLIENT_FEED.decode(log_df))
    assert same(
        rows(clients_df, "record_key", "client.*"),
        [(None, "C1", "m1"), ("other", "C1", "m1")],
    )


def expected_avro(payload):
    if payload is None:
        return None, None, "empty"
    if len(payload) < 5 or payload[0]:
        return None, None, "bad_frame"
    if int.from_bytes(payload[1:5], "big") != 41:
        return None, None, "unknown_schema"
    body_bytes = iter(payload[5:])

    def read_long():
        value = 0
        for shift in range(0, 70, 7):
            byte = next(body_bytes)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)
        raise ValueError("endless number")

    def read_nullable_string():
        union_index = read_long()
        if union_index == 0:
            return None
        if union_index != 1 or (length := read_long()) < 0:
            raise ValueError("impossible branch or length")
        return bytes([next(body_bytes) for _ in range(length)]).decode(errors="replace")

    try:
        return read_nullable_string(), read_nullable_string(), "ok"
    except (StopIteration, ValueError):
        return None, None, "bad_record"


TEXTS = [
    None,
    "",
    "a",
    "é\U0001f4fa\x00",
    "x" * 63,
    "x" * 64,
    "é" * 4_096,
    "x" * 8_191,
    "x" * 1_100_000,
]


def test_avro_decoding_matches_reference_decoder(spark):
    header = avro_message(41)
    valid_message = avro_message(41, "news", "m1")
    rng = random.Random(5)
    payloads = [
        *[avro_message(41, text, "m") for text in TEXTS],
        *[avro_message(41, "c", text) for text in TEXTS],
        *[valid_message[:size] for size in range(len(valid_message))],
        *[
            None,
            valid_message + b"\xff",
            b"\x01" + valid_message[1:],
            avro_message(42, "a", "b"),
            avro_message(41 << 8, "a", "b"),
        ],
        *[
            header + b"\x02" + encode_varint(length) + b"abc\x00"
            for length in (-1, -3, 3, 4, 2**31 - 1, 2**31, 2**33, 2**62)
        ],
        *[
            header + b"\x82" + b"\x80" * padding + b"\x00\x02a\x00"
            for padding in range(11)
        ],
        *[
            header
            + bytes(rng.choices([0, 0, 1, 2, 2, 2, 4, 6, 0x7F], k=rng.randint(1, 9)))
            for _ in range(1_000)
        ],
    ]
    log_df = create_df(
        spark, [raw(i, payload) for i, payload in enumerate(payloads)], schemas.AVRO_LOG
    )
    decoded = rows(decode_events(log_df), "log_offset", "group_id", "mac", "status")
    assert same(
        decoded, [(i, *expected_avro(payload)) for i, payload in enumerate(payloads)]
    )


def test_avro_decoder_tolerates_invalid_utf8(spark):
    log_df = create_df(
        spark, [raw(0, avro_message(41) + b"\x02\x04\xff\xfe\x00")], schemas.AVRO_LOG
    )
    assert rows(decode_events(log_df), "mac", "status") == [(None, "ok")]


def test_avro_encoder_uses_shortest_encoding(spark):
    fields_df = spark.createDataFrame(
        [(text, "m") for text in TEXTS], "a string, b string"
    )
    encoded_df = fields_df.select(
        encode_message(42, [F.col("a"), F.col("b"), F.col("a")])
    )
    assert same(
        rows(encoded_df), [(avro_message(42, text, "m", text),) for text in TEXTS]
    )


def test_avro_feed_decoding_matches_reference_decoder(spark, sample_dir):
    log_df = spark.read.parquet(f"{sample_dir}/tv_event_avro.parquet")
    expected = [
        (offset, *expected_avro(payload))
        for offset, payload in rows(log_df, "log_offset", "payload")
    ]
    assert same(
        rows(decode_events(log_df), "log_offset", "group_id", "mac", "status"), expected
    )


def test_audience_messages_round_trip_with_unusual_channel_names(spark):
    channels = [
        "",
        " ",
        "a\nb\r\n",
        "xfrom 1 To 2is : 3",
        "from ",
        "7",
        "Audience for channel: ",
        " \U0001f4fa",
    ]
    audience = [
        {
            "channel": name,
            "window_start": at(-2e9),
            "window_end": at(60),
            "audience": 12,
        }
        for name in channels
    ]
    windows_df = create_df(spark, audience, schemas.AUDIENCE_WINDOWS)
    assert rows(parse_messages(as_messages(windows_df))) == rows(windows_df)


def test_malformed_audience_messages_parse_to_nulls(spark):
    messages = [
        (None,),
        ("",),
        ("Audience for channel: afrom 1 To 2is : 3\n",),
        ("Audience for channel: afrom 1 To 2",),
    ]
    assert (
        rows(parse_messages(spark.createDataFrame(messages, "message string")))
        == [(None,) * 4] * 4
    )


def test_explode_device_sets_drops_only_trailing_empty_tokens(spark):
    cases = {
        "|a": {"", "a"},
        "a||a": {"", "a"},
        "a||": {"a"},
        "||": set(),
        "": {""},
        None: set(),
        " a|a\n|": {" a", "a\n"},
    }
    sets_df = spark.createDataFrame(
        [(i, None, text) for i, text in enumerate(cases)], schemas.DEVICE_SETS
    )
    assert same(
        rows(explode_device_sets(sets_df), "set_id", "mac"),
        [(i, mac) for i, members in enumerate(cases.values()) for mac in members],
    )


def as_kafka_records(encoded_df):
    """Add Kafka broker metadata, with a write timestamp much later than the event time."""
    return encoded_df.withColumns(
        {"partition": F.lit(0), "offset": F.lit(7), "timestamp": F.lit(at(999_999))}
    )


MESSAGE = "Audience for channel: afrom 1740960000000 To 1740960060000is : 3"


@pytest.mark.parametrize(
    ("schema", "content"),
    [
        (schemas.JSON_LOG, {"payload": '{"mac":"é"}'}),
        (schemas.AVRO_LOG, {"payload": b"\x00\xff"}),
        (schemas.AVRO_LOG, {"payload": None}),
        (schemas.AUDIENCE_MESSAGES, {"message": MESSAGE, "window_start": at(0)}),
    ],
)
def test_rows_round_trip_through_kafka(spark, schema, content):
    topic = KafkaDataset("topic", schema)
    input_df = create_df(spark, [{**raw(7, None, key="k"), **content}], schema)
    assert rows(topic.decode(as_kafka_records(topic.encode(input_df)))) == rows(
        input_df
    )


@pytest.mark.parametrize(
    ("schema", "content", "message"),
    [
        (schemas.EVENTS, {"group_id": None, "mac": "m"}, avro_message(7, None, "m")),
        (
            schemas.CLIENTS,
            {"client": {"client_id": None, "mac": None}},
            avro_message(7, None, None),
        ),
        (schemas.CLIENTS, {"client": None}, None),
        (
            schemas.ENRICHED_EVENTS,
            {"clientmac": "", "iptvmac": "m", "clientid": "C1"},
            avro_message(7, "", "m", "C1"),
        ),
    ],
)
def test_rows_round_trip_through_avro(spark, tmp_path, schema, content, message):
    avro_dataset = AvroDataset(
        FileDataset(str(tmp_path), schemas.AVRO_LOG), schema, schema_id=7
    )
    input_df = create_df(spark, [{**raw(0, None, key="k"), **content}], schema)
    avro_dataset.append(input_df)
    assert rows(avro_dataset.messages.read(spark), "payload") == [(message,)]
    assert rows(avro_dataset.read(spark)) == rows(input_df)


def test_kafka_round_trip_preserves_audience_counts(spark):
    events = [
        (30, "a"),
        (64, "a"),
        (40, "b"),
        (65, "c"),
        (40, "too late"),
        (124, "c"),
        (85, "b"),
        (90_000, "a"),
    ]
    input_df = create_df(
        spark,
        [
            make_event(offset, second, "news", mac)
            for offset, (second, mac) in enumerate(events)
        ],
    )
    topic = KafkaDataset("topic", schemas.AVRO_LOG)
    avro_dataset = AvroDataset(topic, schemas.EVENTS, 41)
    kafka_df = as_kafka_records(topic.encode(avro_dataset.encode(input_df))).coalesce(1)
    decoded_df = avro_dataset.decode(
        topic.decode(kafka_df.withColumn("offset", F.monotonically_increasing_id()))
    )
    assert sorted(rows(final_audience(decoded_df), "window_start", "audience")) == [
        (at(0), 2),
        (at(60), 3),
        (at(120), 1),
    ]


@pytest.mark.parametrize(
    "headers",
    ["NULL", "array()", "array(struct('event_ts', X'FF'), struct('other', X'31'))"],
)
def test_external_producer_records_fall_back_to_kafka_timestamp(spark, headers):
    topic = KafkaDataset("topic", schemas.JSON_LOG)
    kafka_df = as_kafka_records(
        topic.encode(create_df(spark, [raw(7, "{}")], schemas.JSON_LOG))
    )
    external_df = kafka_df.withColumn(
        "headers", F.expr(headers).cast(kafka_df.schema["headers"].dataType)
    )
    assert rows(topic.decode(external_df), "event_ts", "arrived_at") == [
        (at(999_999), at(999_999))
    ]


def audience_record(channel, audience, start, end):
    encoded_strings = [
        encode_varint(len(text.encode())) + text.encode()
        for text in (channel, start, end)
    ]
    return (
        avro_message(44)
        + encoded_strings[0]
        + encode_varint(audience)
        + encoded_strings[1]
        + encoded_strings[2]
    )


def test_audience_records_round_trip_through_avro(spark, tmp_path):
    counts = [0, 1, 63, 64, 8_192, -1, -65, 2**63 - 1, -(2**63)]
    records = [("é" * (count % 70), count, "-60000", "0") for count in counts]
    avro_dataset = AvroDataset(
        FileDataset(str(tmp_path), schemas.AVRO_LOG),
        schemas.AUDIENCE_RECORDS,
        44,
        skip_damaged=True,
    )
    avro_dataset.append(spark.createDataFrame(records, schemas.AUDIENCE_RECORDS))
    expected = [(record[0], audience_record(*record)) for record in records]
    assert same(
        rows(avro_dataset.messages.read(spark), "record_key", "payload"), expected
    )

    valid_message = audience_record(*records[4])
    avro_dataset.messages.append(
        create_df(
            spark,
            [raw(0, valid_message[:length]) for length in range(len(valid_message))],
            schemas.AVRO_LOG,
        )
    )
    assert same(rows(avro_dataset.read(spark)), records)


def test_avro_feed_enrichment_matches_row_by_row_reference(spark, data_dir):
    client_history, expected = defaultdict(list), []
    for row in logs.clients(spark, data_dir).toArrow().to_pylist():
        client_history[row["record_key"]].append(row)
    for row in logs.read(spark, data_dir, logs.AVRO_EVENTS).toArrow().to_pylist():
        _, mac, _ = expected_avro(row["payload"])
        prior_changes = [
            change
            for change in client_history[mac]
            if change["arrived_at"] <= row["arrived_at"]
        ]
        latest_client = max(
            prior_changes, key=itemgetter("log_offset", "log_partition"), default={}
        ).get("client")
        if None not in (mac, latest_client, row["record_key"]):
            message = avro_message(
                42, latest_client["mac"], mac, latest_client["client_id"]
            ).hex()
            expected.append(
                (
                    *itemgetter(*schemas.RECORD_ID, "event_ts", "record_key")(row),
                    message,
                )
            )
    assert expected and same(rows(run_avro_to_enriched(spark, data_dir)), expected)


def test_corrupt_message_raises_unless_skip_damaged_is_set(spark, tmp_path):
    messages = FileDataset(str(tmp_path), schemas.AVRO_LOG)
    messages.append(
        create_df(
            spark,
            [raw(5, None), raw(6, avro_message(41, "c", "m")), raw(7, b"junk")],
            schemas.AVRO_LOG,
        )
    )
    assert rows(
        AvroDataset(messages, schemas.EVENTS, 41, skip_damaged=True).read(spark),
        "log_offset",
    ) == [(6,)]
    with pytest.raises(Exception, match="bad_frame message at partition 0, offset 7"):
        final_audience(AvroDataset(messages, schemas.EVENTS, 41).read(spark)).collect()


def test_avro_feed_audience_counts_only_decodable_messages(spark, data_dir):
    events = []
    for row in logs.read(spark, data_dir, logs.AVRO_EVENTS).toArrow().to_pylist():
        channel, mac, _ = expected_avro(row.pop("payload"))
        events.append({**row, "group_id": channel, "mac": mac})
    assert (
        rows(run_avro_to_audience(spark, data_dir))
        == rows(final_audience(create_df(spark, events)))
        != []
    )
