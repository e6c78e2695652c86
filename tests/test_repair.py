"""Test the repair of quarantined events using synthetic malformed payloads."""

import json

import pytest

from tests.support import create_df, execute_sql, raw, rows, same
from viewtally import schemas
from viewtally.ingest.normalise import EVENT_FEED
from viewtally.ingest.repair import (
    build_channel_number_lookup,
    repair_events,
    run_quarantine_repair,
)

VALID_PAYLOAD = '{"lkp":10,"groupId":"né\\"ws","mac":"m1","lcn":"7"}'

REPAIRABLE_PAYLOADS = {
    "{'groupId':'news','mac':'m1'}": ("news", False),
    f"[{VALID_PAYLOAD}]": ('né"ws', False),
    json.dumps(VALID_PAYLOAD): ('né"ws', False),
    f'{{"event":{VALID_PAYLOAD}}}': ('né"ws', False),
    '{"GROUPID":"news","Mac":"m1"}': ("news", False),
    '{"groupId":["news"],"mac":{"id":"m1"}}': ("news", False),
    '{"mac":"m1","lcn":"1"}': ("film", True),
    '{"lcn":1,"mac":"m1","groupId":"fi': ("film", True),
    '{"lcn":1,"mac":"m1","groupId":': ("film", True),
}
UNREPAIRABLE_PAYLOADS = [
    *[
        None,
        "",
        "ERR timeout",
        "17",
        "null",
        "[]",
        "{}",
        f"[{VALID_PAYLOAD},{VALID_PAYLOAD}]",
    ],
    '{"groupId":null,"mac":"m1","lcn":"1"}',
    '{"groupId":["a","b"],"mac":"m1","lcn":"1"}',
    '{"groupId":"news","diag":{"mac":"m1"}}',
    '{"mac":"m1","lcn":"2"}',
    '{"mac":"m1","lcn":"3"}',
    '{"mac":"m1","lcn":1',
    *[
        f'{{"lcn":1,"mac":"m1","groupId":{suffix}'
        for suffix in ("null", " nu", '"new', "[")
    ],
    "{'groupId':'it's','mac':'m1'}",
]


@pytest.fixture(scope="module")
def numbers(spark):
    """Build a channel number lookup where 1 has a dominant channel, 2 is ambiguous, and 3 is absent."""
    observations = [("1", "film")] * 9 + [
        ("1", "FILM"),
        ("2", "a"),
        ("2", "a"),
        ("2", "b"),
    ]
    records = [
        raw(0, json.dumps({"lcn": number, "groupId": channel}))
        for number, channel in observations
    ]
    return build_channel_number_lookup(create_df(spark, records, schemas.JSON_LOG))


def repair_payloads(spark, channel_lookup, payloads):
    log_df = create_df(
        spark,
        [raw(offset, payload) for offset, payload in enumerate(payloads)],
        schemas.JSON_LOG,
    )
    repaired_df = repair_events(
        EVENT_FEED.rejected(EVENT_FEED.decode(log_df)), channel_lookup
    )
    return rows(repaired_df, "log_offset", "record_key", "mac", "group_id", "inferred")


def test_repairs_only_unambiguous_payloads(spark, numbers):
    expected = [
        (offset, "m1", "m1", *outcome)
        for offset, outcome in enumerate(REPAIRABLE_PAYLOADS.values())
    ]
    assert same(
        repair_payloads(
            spark,
            numbers,
            [*REPAIRABLE_PAYLOADS, *UNREPAIRABLE_PAYLOADS, VALID_PAYLOAD],
        ),
        expected,
    )


def test_truncated_payload_is_repaired_correctly_or_dropped(spark, numbers):
    min_length = VALID_PAYLOAD.index(',"lcn"')
    expected = [
        (length, "m1", "m1", 'né"ws', False)
        for length in range(min_length, len(VALID_PAYLOAD))
    ]
    assert same(
        repair_payloads(
            spark,
            numbers,
            [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))],
        ),
        expected,
    )


def test_repaired_channels_match_nearby_events_from_same_device(spark, sample_dir):
    sql = """WITH sent AS (SELECT event_ts, payload ->> 'groupId' AS group_id, payload ->> 'mac' AS mac
                           FROM tv_event_json WHERE json_valid(payload)),
                  checked AS (SELECT inferred, bool_or(sent.group_id = result.group_id) AS confirmed
                              FROM result JOIN sent USING (mac)
                              WHERE abs(epoch(sent.event_ts) - epoch(result.event_ts)) BETWEEN 1 AND 120
                              GROUP BY log_partition, log_offset, inferred)
             SELECT inferred, avg(confirmed::INT) >= 0.8 FROM checked GROUP BY inferred ORDER BY inferred"""
    assert execute_sql(
        sample_dir, sql, result=run_quarantine_repair(spark, sample_dir)
    ) == [(False, True), (True, True)]
