"""Generators for small edge-case tables with many ties, boundary values and dirty records.

Values are sampled from short lists to maximize collisions between rows. All data, including the
malformed JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tallyhouse.functions.instants import DAY, HOUR, MINUTE, utc
from tests.builders import NOON

MICROSECOND = timedelta(microseconds=1)

# Timestamps on the window, run and cutoff boundaries used by the queries.
BOUNDARY_TIMESTAMPS = [
    *map(
        utc,
        (
            "2024-01-05",
            "2024-01-11",
            "2024-01-12",
            "2024-01-14",
            "2024-01-19",
            "2024-01-20",
            "2024-01-22",
        ),
    ),
    *map(
        utc,
        (
            "2024-02-01",
            "2024-02-03",
            "2024-02-05",
            "2024-02-08",
            "2024-02-10",
            "2024-02-13",
            "1970-01-01",
        ),
    ),
    *[NOON] * 4,
]
OFFSETS = [
    minutes * MINUTE for minutes in (-30, -10, -5, 0, 0, 0, 1, 5, 10, 30, 60, 24 * 60)
]
DELAYS = [
    timedelta(0),
    timedelta(0),
    MICROSECOND,
    5 * MINUTE,
    10 * MINUTE,
    30 * MINUTE,
    DAY,
    9 * DAY,
    20 * DAY,
    -2 * HOUR,
]

FIELD_VALUES = {
    "user_id": [7] * 6 + [1, 2, 3, 0, -5, 200_000, 200_001, 2**63 - 1, None],
    "session_id": [
        "a",
        "a",
        "a",
        " a ",
        "A",
        "b",
        "c\t",
        "",
        "  ",
        "no_session",
        None,
        None,
    ],
    "event_name": [
        *["view", "click", "add_to_cart", "purchase"] * 5,
        *("signup", "signup", " VIEW ", "Purchase", "", "view\t", "покупка", None),
    ],
    "item_id": [1, 1, 1, 2, 0, -1, 2_000_001, None],
    "platform": [
        "web",
        "web",
        "ios",
        "android",
        " IOS",
        "tv",
        "unknown",
        "all",
        "",
        None,
    ],
    "region": ["msk", "spb", "МСК", "other", " ", None],
    "source": ["organic", "ads", "Ads ", "it's", "ü", "😀", None],
}
PRICES = [
    None,
    None,
    "0",
    "-0.50",
    "98.99",
    "99",
    "199",
    "15999",
    "15999.01",
    "9999999999.99",
]
PAYLOADS = [
    *(
        None,
        None,
        None,
        "",
        "{}",
        "null",
        "[1]",
        '"text"',
        '{"cut": ',
        '{"a": 1}',
        '{"a": "1", "A": null}',
    ),
    *('{"a.b": [1], "": {"c": true}}', ' {"a": 1.5e3, "\\u00fc": false} '),
    '{"a": null, "big": 12345678901234567890123}',
]
MALFORMED_LINES = [
    *(
        None,
        "",
        "null",
        "[]",
        "42",
        '{"user_id": 1',
        "{'user_id': 1}",
        "{}",
        '{"event_time": null}',
    ),
    *(
        '{"event_time": "2024-02-30T00:00:00Z"}',
        '{"event_time": 1707566400}',
        '{"EVENT_TIME": "2024-02-10T00:00:00Z"}',
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_events": _generate_raw_events(rng),
        "producer_rows": _generate_producer_rows(rng),
        "event_lines": _generate_event_lines(rng),
        "refresh_runs": _generate_refresh_runs(rng),
        "snapshot_history": _generate_snapshot_history(rng),
        "test_rules": _generate_test_rules(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    return (
        rng.choice(BOUNDARY_TIMESTAMPS)
        + rng.choice(OFFSETS)
        + rng.choice([-1, 0, 0, 0, 1]) * MICROSECOND
    )


def _random_event(rng: Random) -> dict:
    return {
        "event_time": _random_timestamp(rng),
        **{name: rng.choice(values) for name, values in FIELD_VALUES.items()},
    }


def _generate_raw_events(rng: Random) -> list[dict]:
    # A missing session or item produces the same dedup key as its placeholder value.
    equivalents = {
        "session_id": {None: "no_session", "no_session": ""},
        "item_id": {None: -1, -1: None},
    }
    rows = []
    for event_id in rng.sample(range(-50, 5000), 1500):
        row = _random_event(rng)
        if rows and rng.random() < 0.35:
            original = rng.choice(rows)
            row |= {
                name: original[name] for name in ("event_time", "user_id", "event_name")
            }
            row |= {
                name: mapping.get(original[name], original[name])
                for name, mapping in equivalents.items()
            }
        row |= {
            "event_id": event_id,
            "price": rng.choice(PRICES),
            "currency": rng.choice(["RUB", "RUB", "rub", "", None]),
            "experiment_id": rng.choice(
                ["e:a", " E:A ", "e:b", "", None, f"solo{event_id % 40}"]
            ),
            "payload": rng.choice(PAYLOADS),
            "ingested_at": max(row["event_time"], BOUNDARY_TIMESTAMPS[0])
            + rng.choice(DELAYS),
        }
        rows.append(row)
    return rows


def _generate_producer_rows(rng: Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(-20, 2000), 400):
        row = _random_event(rng) | {
            "message_id": message_id,
            "batch_id": rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            "load_mode": rng.choice(["live"] * 6 + ["backfill"] * 5 + ["LIVE"]),
            "sent_at": NOON + rng.randrange(3) * HOUR,
            "price": rng.choice(
                [
                    None,
                    0.0,
                    -0.004,
                    2.675,
                    -1.005,
                    0.1 + 0.2,
                    1e-7,
                    199.0,
                    9999999999.994,
                ]
            ),
        }
        if row["batch_id"] and rng.random() < 0.12:
            row |= rng.choice(
                [
                    {"event_time": None},
                    *({"price": invalid} for invalid in (nan, -inf, 9999999999.995)),
                ]
            )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_event_lines(rng: Random) -> list[dict]:
    overrides = [{}] * 9 + [
        {"currency": "usd", "extra": [1]},
        {"user_id": "7"},
        {"item_id": 1.5},
        {"user_id": 2**63},
    ]
    overrides += [
        {"price": "1"},
        {"price": 1e10},
        {"event_time": "2024-02-11T01:30:00.000001+03:00"},
    ]
    bodies = MALFORMED_LINES * 2
    for _ in range(250):
        record = _random_event(rng) | {
            "price": rng.choice([None, 0, 2.675, -1.005, 199])
        }
        record["event_time"] = record["event_time"].isoformat()
        bodies += [json.dumps(record | rng.choice(overrides))] * rng.choice(
            [1, 1, 1, 3]
        )
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice("aAbc"),
            "received_at": _random_timestamp(rng),
            "body": body,
        }
        for line_id, body in zip(rng.sample(range(-20, 2000), len(bodies)), bodies)
    ]


def _generate_refresh_runs(rng: Random) -> list[dict]:
    rows = []
    for run_id in range(150):
        started_at = _random_timestamp(rng)
        finished_at = rng.choice([None, *(started_at + delay for delay in DELAYS)])
        outcome = rng.choice(["success"] * 6 + ["error", "SUCCESS", None])
        rows.append(
            {
                "run_id": run_id,
                "started_at": started_at,
                "finished_at": finished_at,
                "outcome": outcome,
            }
        )
    return rows


def _generate_snapshot_history(rng: Random) -> list[dict]:
    count_cols = (
        "events_last_10m",
        "invalid_event_name_cnt",
        "purchase_without_price_cnt",
        "negative_price_cnt",
    )
    return [
        {
            "check_ts": check_ts,
            "overall_pass": rng.random() < 0.5,
            **{name: rng.randrange(3) for name in count_cols},
        }
        for check_ts in sorted({NOON, *(_random_timestamp(rng) for _ in range(80))})
    ]


def _generate_test_rules(rng: Random) -> list[dict]:
    columns = "event_time event_date user_id session_id event_name price source payload Source".split()
    return [
        {
            "rule_id": rule_id,
            "table_name": rng.choice(["raw_events", "stg_events"] * 4 + ["orders"]),
            "column_name": rng.choice(columns),
            "test_kind": rng.choice(
                ["not_null", "unique", "accepted_values"] * 3 + ["positive"]
            ),
            "accepted": rng.choice(
                [None, [], [None], ["view", "view", None], ["ads", "it's", "a", ""]]
            ),
            "store_failures": rng.choice([True, False, None]),
        }
        for rule_id in range(70)
    ]
