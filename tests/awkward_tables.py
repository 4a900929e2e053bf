"""Small edge-case tables with ties, boundary values, duplicates, hot keys and malformed payloads.

All people, events, logins and corrupted texts are synthetic test data.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import timestamp_at, make_kafka_record

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

_USERS = [1, 1, 1, 1, 2, 3, 5, 10, -7, None]
_ACTIONS = ["view"] * 6 + ["click"] * 5 + ["scroll", "CLICK", "click ", "", None]
_ITEMS = [
    "/item/a",
    "/item/b",
    "/item/c",
    "/item/é",
    "/item/😀",
    "/item/\uff5e",
    "/item/retired",
]
_URLS = [
    *_ITEMS,
    *["/start", "/start?from=mail", "/item/a#top", "/item/a?x=1#y", "/basket/add"] * 2,
    *["/basket/add?n=2", "/checkout", "/checkout", "/START", "/start/", "", "?", None],
    *[
        "/find?q=Red++Shoes",
        "/find?page=2&q=red%20shoes+#q=x",
        "/find?q=%C3%89t%C3%A9&q=b",
    ],
    *["/find?q=100%", "/find?q=%FFa%2B%2541", "/find?q=+", "/find?aq=1", "/find#?q=a"],
]
_EMAILS = [
    *["hot@example.com"] * 6,
    *[f"person{number}@example.com" for number in range(8)],
    *["Hot@Example.com", " hot@example.com ", "zoë@example.com", " ", "", None],
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"plain words",
    b"\xff\xfe{}",
    b"[]",
    b"{}",
    b"null",
    b"<p>click</p>",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the shuffled rows of every table, keyed by table name."""
    rng = random.Random(seed)
    clicks = _topic(rng, "site_clicks", _timed_clicks(rng))
    profile_times = [_broker_time(rng) for _ in range(70)]
    profiles = _topic(
        rng, "user_profiles", [(time, _profiles(rng)) for time in profile_times]
    )
    tables = {
        "click_messages": _with_duplicates(rng, clicks),
        "profile_messages": _with_duplicates(rng, profiles),
        "click_archive": _with_duplicates(rng, _archive(rng)),
        "offset_commits": _with_duplicates(rng, _commits(rng, clicks + profiles)),
        "replay_requests": _replay_requests(rng, clicks),
        "producer_lines": _lines(rng),
        "api_responses": _responses(rng),
        "profile_documents": _documents(rng),
        "click_snapshots": _snapshots(rng),
        "user_accounts": [
            (1, " HOT@example.com", "plus", timestamp_at(days=-20), True),
            (2, "hot@example.com", None, timestamp_at(days=-14), False),
            (3, " ", "free", timestamp_at(days=-7) - TICK, None),
            (5, "person1@example.com", "free", timestamp_at(days=-7), False),
            (99, None, "business", timestamp_at(days=-20), None),
        ],
        "site_pages": [
            *((path, "item", rng.choice(["toys", None])) for path in _ITEMS[:-1]),
            *[("/start", "start", None), ("/help", "service", None)],
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * 30


def _broker_time(rng: random.Random) -> datetime:
    """Return a timestamp on a 5-minute boundary in the first or last two hours of one of four days."""
    return timestamp_at(
        5 * rng.choice([*range(24), *range(276, 288)]), days=rng.choice([1, 2, 4, 5])
    )


def _timed_clicks(rng: random.Random) -> list[tuple[datetime, bytes | None]]:
    broker_times = [_broker_time(rng) for _ in range(900)]
    burst_times = [
        timestamp_at(minute, days=2, seconds=s)
        for minute in (0, 1, 3)
        for s in range(0, 60, 6)
    ]
    return [
        *((time, _click(rng, time)) for time in broker_times),
        *(
            (time, _encode_json(user_id=3, timestamp=str(time), action="click"))
            for time in burst_times
        ),
        *(
            (
                time,
                _encode_json(
                    user_id=2, timestamp=str(time), action=action, page_url="/item/b"
                ),
            )
            for time, action in zip(
                broker_times[:80], itertools.cycle(["click", "view"])
            )
        ),
    ]


def _encode_json(**fields: object) -> bytes:
    return json.dumps(fields).encode()


def _click(rng: random.Random, broker_time: datetime) -> bytes | None:
    clock_skews = [HOUR, -HOUR, HOUR + TICK, -HOUR - TICK, TICK, -72 * HOUR, HOUR / 60]
    event_time = (broker_time + rng.choice([timedelta(0)] * 9 + clock_skews)).replace(
        tzinfo=timezone.utc
    )
    timestamp_variants = [
        event_time.isoformat().replace("+00:00", "Z"),
        event_time.astimezone(timezone(5.5 * HOUR)).isoformat(),
        int(event_time.timestamp()),
        *[event_time.replace(tzinfo=None).isoformat()] * 6,
        rng.choice(["1969-12-31T23:59:59.5", "soon", None, 1.5]),
    ]
    fields = {
        "user_id": rng.choice(_USERS * 3 + ["1", 1.0, 2**31, [1]]),
        "timestamp": rng.choice(timestamp_variants),
        "page_url": rng.choice([*_URLS, 404, {"path": "/start"}]),
        "action": rng.choice(_ACTIONS),
        "duration_ms": rng.choice([0, 0, 0, 250, 250, -3, 2**40, None, "9"]),
        rng.choice(["device", "User_Id"]): rng.choice(
            [True, None, {"action": "click"}]
        ),
    }
    return _payload(rng, fields)


def _payload(rng: random.Random, fields: dict) -> bytes | None:
    sampled_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.04
    }
    payload = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5).encode()
    edge_cases = [
        rng.choice(_MALFORMED_PAYLOADS),
        payload[: rng.randrange(len(payload))],
        b" \t" + payload + b'{"action": "click"}',
        payload.replace(b'"click"', b'"\\u0063lick"').replace(
            b"/item", b"\\/\\u0069tem"
        ),
    ]
    return rng.choice([payload] * 20 + edge_cases)


def _profiles(rng: random.Random) -> bytes | None:
    records = [_record(rng) for _ in range(rng.choice([0, 1, 2, 3, 8]))]
    results = rng.choice([records] * 12 + [None, "none", {"email": "hot@example.com"}])
    info = rng.choice(
        [{"page": 1, "seed": "s", "more": None, "at": [1, "a"]}, {}, "text"]
    )
    return _payload(rng, {"results": results, "info": info})


def _record(rng: random.Random) -> dict | None:
    location = {
        "street": rng.choice([{"number": 12, "name": "Elm Row"}, "Elm Row"]),
        "city": rng.choice(["Århus", "東京", None]),
        "country": rng.choice(["Denmark", "Japan", None]),
        "postcode": rng.choice([8000, "00123"]),
        "timezone": {"offset": "+1:00", "description": "Central"},
    }
    record = {
        "gender": rng.choice(["female", "female", None]),
        "name": rng.choice(
            [{"title": "Dr", "first": "Ada", "last": "Quill"}] * 4 + ["Ada"]
        ),
        "location": rng.choice([location] * 5 + [None, []]),
        "email": rng.choice(_EMAILS),
        "phone": rng.choice([None] * 6 + ["", "", str(rng.randrange(12))]),
        "login": {"uuid": rng.choice([None] * 8 + ["", str(rng.randrange(12))])},
        "dob": rng.choice(
            [{"age": rng.choice([9, 10, "059", 1000, -1, "7\n", 2.5])}, "old"]
        ),
        "cell": 5,
    }
    return rng.choice([record] * 15 + [None, {}])


def _archive(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(-50, 5000), 900):
        minutes = 10 * rng.choice([*range(15), 23, 24, 25, *range(138, 144)])
        received_at = timestamp_at(minutes, days=-rng.choice([1, 7, 8, 16]))
        edge_case_times = [
            None,
            received_at + TICK,
            received_at - 100 * HOUR,
            datetime(1969, 12, 31, 23, 50),
        ]
        event_time = rng.choice([received_at] * 20 + edge_case_times)
        duration = rng.choice([rng.randrange(5000)] * 5 + [0, -1, None, 2**53 + 1])
        user_id = rng.choice([*_USERS, 2**40])
        url = rng.choice(_URLS + _ITEMS)
        rows.append(
            (
                event_id,
                user_id,
                event_time,
                url,
                rng.choice(_ACTIONS),
                duration,
                received_at,
            )
        )
    return rows


def _commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("lost", "site_clicks", 9, 0, 5, timestamp_at()),
        ("lost", "gone", 0, 0, 5, timestamp_at()),
    ]
    for consumer, num_batches in [("busy", 60), ("slow", 8), ("new", 1)]:
        for batch in range(num_batches):
            _, _, topic, partition, offset, time, *_ = rng.choice(messages)
            end_offset = offset + rng.choice([0, 1, 100_000])
            batch_id = batch * 3000
            rows.append(
                (
                    consumer,
                    topic,
                    partition,
                    batch_id,
                    end_offset,
                    rng.choice([time, timestamp_at()]),
                )
            )
    return rows


def _replay_requests(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [(-1, 0, None, None), (-2, 7, 0, 9), (-3, 1, -(2**63), 2**63 - 1)]
    for replay_id, (_, _, _, partition, offset, *_) in enumerate(
        rng.choices(messages, k=25)
    ):
        start_offset = rng.choice([offset] * 5 + [None])
        end_offset = rng.choice(
            [None, offset, offset - 5, offset + 1, offset + 70, offset + 90_000]
        )
        rows.append((replay_id, partition, start_offset, end_offset))
    return rows


def _topic(
    rng: random.Random, name: str, timestamped_values: list[tuple]
) -> list[tuple]:
    """Build Kafka records whose offsets have gaps, cross 2 ** 31 and only roughly follow broker time."""
    next_offsets = {0: 2**31 - 100, 1: 0, 5: 16_380}
    rows = []
    for time, value in sorted(
        timestamped_values, key=lambda pair: pair[0] + 2 * HOUR * rng.random()
    ):
        partition = rng.choice([0, 0, 0, 1, 5])
        key = rng.choice([None, None, b"1", b"", b"\xff"])
        rows.append(
            make_kafka_record(
                value, next_offsets[partition], partition, time, name, key
            )
        )
        next_offsets[partition] += rng.choice([1] * 20 + [2, 40_000])
    return rows


def _decode_text(value: bytes | None) -> str | None:
    return None if value is None else value.decode(errors="replace")


def _lines(rng: random.Random) -> list[tuple]:
    positions = [
        (file_id, 3 * line)
        for file_id, size in [(-2, 1), (4, 70), (9, 6)]
        for line in range(size)
    ]
    return [
        (*position, _decode_text(_click(rng, timestamp_at())) or "")
        for position in positions
    ]


def _responses(rng: random.Random) -> list[tuple]:
    return [
        (
            response_id,
            rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            rng.choice([1, 2]),
            rng.choice(["https://one.example/", "https://two.example/"]),
            rng.choice([200] * 6 + [299, 300, 404, 429, 500, 599, None]),
            _decode_text(_profiles(rng)),
            rng.choice([None, 40, rng.randrange(90_000)]),
            timestamp_at(rng.choice([0, 59, 60]), days=rng.choice([1, 2])),
        )
        for response_id in rng.sample(range(500), 90)
    ]


def _documents(rng: random.Random) -> list[tuple]:
    index_names = [
        "profiles",
        "profiles_old",
        "profiles/ü *",
        "Profiles",
        "old_profiles",
    ]
    emails = sorted({*filter(None, _EMAILS), "gone@example.com"})

    def make_fields(index: str) -> list:
        city = None if index == "profiles_old" else rng.choice(["Århus", None])
        return [
            None,
            None,
            "Ada",
            "Quill",
            "Central",
            city,
            "Denmark",
            timestamp_at(rng.choice([0, 1])),
        ]

    return [
        (index, "female", email, *make_fields(index))
        for index in index_names
        for email in rng.sample(emails, 11)
    ]


def _snapshots(rng: random.Random) -> list[tuple]:
    snapshot_totals = [
        {1: 2, None: 1},
        {1: 2, None: 3, 2: 0},
        {1: 5, None: 3, 3: 1},
        {1: 6, None: 4},
        {1: 1, None: 4, 3: 2},
        {1: 3, None: 5, 3: 2},
    ]
    rows = [
        (user_id, total - undercount, timestamp_at(days=2 * snapshot_index))
        for snapshot_index, totals_by_user in enumerate(snapshot_totals)
        for user_id, total in totals_by_user.items()
        for undercount in rng.choice([[0], [0, 0], [0, 1]])
    ]
    return [(f"doc{i}", *row) for i, row in enumerate(rows)]
