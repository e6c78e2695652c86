"""Generate small tables with a high density of edge cases.

All data is synthetic, including the deliberately corrupted payloads. Timestamps fall on and near
minute, block, hour and day boundaries; one MAC address accounts for a third of the events;
offsets cross block boundaries; strings differ only in case, padding or Unicode normalisation form.
"""

import json
import random

from tests.support import at, avro_message, record
from viewtally.sources import logs

HOT_MAC = "02:00:00:00:00:00"
CHANNELS = [
    "one",
    "One",
    "one ",
    "é",
    "é",
    "",
    "null",
    "a",
    "ab",
    "a|b",
    "\U0001f4fa",
    "～",
    "xfrom 1 To 2is : 3\n",
    None,
]
MACS = [
    *[f"02:01:00:00:00:{i:02x}" for i in range(10, 22)],
    *[
        "02:01:00:00:00:0A",
        "02-01-00-00-00-0b",
        "02010000000c ",
        "02010000000d\n",
        "bc",
        "c",
        "",
        "null",
        "m|n",
        "z" * 300,
        None,
    ],
]
CLIENT_IDS = ["C1", "C2", "C3", "c1", "", "bc", "y" * 9000, None]

DAY_SECONDS = 86_400
# Start times of activity bursts, in seconds after midnight on the first day.
BURST_START_SECONDS = [
    0,
    3_300,
    DAY_SECONDS - 420,
    DAY_SECONDS + 7_200,
    2 * DAY_SECONDS - 300,
    4 * DAY_SECONDS,
    4 * DAY_SECONDS + 1_500,
    6 * DAY_SECONDS - 60,
    7 * DAY_SECONDS + 3_000,
]
STEP_SECONDS = [0, 0, 0.000_001, 0.001, 1, 4.999, 5, 15, 30, 55, 59.999, 59.999_999]
DELAY_SECONDS = [0, 0, 0, 0, 0, 0, 0.5, 5, 6, 65, 300, 300.001, 4_000, -90, -300]

DEVICE_TIMESTAMPS = [
    "1740960000000",
    "-1",
    "1740960059999",
    "1740960060000",
    "1740963300000",
    "12\n",
    17,
    "1" * 16,
]
INVALID_JSON_PAYLOADS = [
    None,
    "",
    "  ",
    "no JSON",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '{"mac":',
    "{'mac':'a'}",
    '{"mac":"a"} x',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_mac() -> str | None:
        return HOT_MAC if rng.random() < 1 / 3 else rng.choice(MACS)

    def random_channel() -> str | None:
        return "one" if rng.random() < 1 / 3 else rng.choice(CHANNELS)

    def random_event_time() -> float:
        return (
            rng.choice(BURST_START_SECONDS)
            + 60 * rng.choice([0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 17, 27])
            + rng.choice(STEP_SECONDS)
        )

    def generate_log(num_records: int, make_fields) -> list[dict]:
        times = [
            (seconds, seconds + rng.choice(DELAY_SECONDS))
            for seconds in (random_event_time() for _ in range(num_records))
        ]
        offsets = dict.fromkeys(range(3), 2**32 - 70_000)
        records = []
        # Add jitter so that offset order only approximates arrival order.
        for seconds, arrival_seconds in sorted(
            times, key=lambda pair: pair[1] + rng.choice([0, 0, 0, 20])
        ):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += rng.choice([1, 1, 1, 2, 9_000])
            row = {
                **record(
                    offsets[partition],
                    seconds,
                    random_mac(),
                    partition,
                    arrival_seconds,
                ),
                **make_fields(),
            }
            records += [row] * rng.choice([1] * 20 + [2, 30])
        rng.shuffle(records)
        return records

    def random_payload(field_name: str, value: str | None) -> dict:
        fields = {
            field_name: rng.choice([value] * 12 + [7, True, [value], {"id": value}]),
            "mac": rng.choice([random_mac()] * 12 + [-3, False, []]),
            "shw": rng.choice(["box-1", "box-2", "box-2", 3, None]),
            "sfw": rng.choice(["1.0", "2.0", ""]),
            "lkp": rng.choice(
                [
                    0,
                    599_999,
                    600_000,
                    "600000",
                    "6e5",
                    " 600000",
                    6.5e5,
                    -700_000,
                    None,
                    True,
                ]
            ),
            "ts": DEVICE_TIMESTAMPS[len(str(value)) % len(DEVICE_TIMESTAMPS)],
            'o"dd.é': 1,
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() > 0.05
        }
        json_text = json.dumps(
            sampled_fields,
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        return {
            "payload": (
                rng.choice(INVALID_JSON_PAYLOADS) if rng.random() < 0.1 else json_text
            )
        }

    def random_client() -> dict:
        client = {
            "client_id": rng.choice(CLIENT_IDS),
            "mac": rng.choice([HOT_MAC, HOT_MAC, "other", None]),
        }
        return {"client": None if rng.random() < 0.25 else client}

    def random_members() -> str | None:
        return rng.choice(
            [None, "", "|", "||", "|bc", "bc||c", "c||"]
            + ["|".join(random_mac() or "" for _ in range(rng.randint(1, 6)))] * 14
        )

    def random_request(request_id: int) -> dict:
        start = random_event_time()
        bounds = [
            at(start),
            at(start + rng.choice([-1, 0, 20, 60, 600, 3_600, 9 * DAY_SECONDS])),
        ]
        from_ts, to_ts = (None if rng.random() < 0.05 else bound for bound in bounds)
        return {
            "request_id": request_id,
            "group_id": random_channel(),
            "from_ts": from_ts,
            "to_ts": to_ts,
        }

    requests = [random_request(i) for i in range(60)]
    full_range_request = {
        "request_id": 60,
        "group_id": "one",
        "from_ts": at(-20_000 * DAY_SECONDS),
        "to_ts": at(900_000 * DAY_SECONDS),
    }
    # This client's only device never sends an event.
    inactive_client = {
        **record(1, -DAY_SECONDS, "02:01:ff:ff:ff:ff"),
        "client": {"client_id": "C9", "mac": None},
    }
    return {
        logs.EVENTS: generate_log(
            2_500, lambda: {"group_id": random_channel(), "mac": random_mac()}
        ),
        logs.RAW_EVENTS: generate_log(
            600, lambda: random_payload("groupId", random_channel())
        ),
        logs.AVRO_EVENTS: generate_log(
            100, lambda: {"payload": avro_message(41, random_channel(), random_mac())}
        ),
        logs.CLIENTS: [inactive_client, *generate_log(120, random_client)],
        logs.RAW_CLIENTS: generate_log(
            120, lambda: random_payload("clientId", rng.choice(CLIENT_IDS))
        ),
        logs.DEVICE_SETS: [
            {
                "set_id": i,
                "segment": rng.choice(["kids", "Kids", "sport", "", None]),
                "members": random_members(),
            }
            for i in range(40)
        ],
        logs.AUDIENCE_REQUESTS: [
            *requests,
            full_range_request,
            {**full_range_request, "request_id": 61},
        ],
    }
