"""Round-trip tests for exporting and replaying the event log as JSON Lines, including payloads."""

import gzip
import json
from pathlib import Path

import pytest

from tallyhouse.plans import landing
from tallyhouse.plans.log_export import export_lines, read_lines
from tallyhouse.queries.dataset import Dataset
from tallyhouse.queries.landing import export_and_replay_log
from tests.builders import event, make_df, make_line, make_raw_log
from tests.comparison import collect_column, collect_rows
from tests.faults import stopped_at


def parse_payload(payload):
    """Return `[parsed value]`, or `[raw text]` for malformed JSON. A missing payload gives `[]`, unlike JSON null."""
    try:
        return [] if payload is None else [json.loads(payload)]
    except ValueError:
        return [payload]


def test_replayed_log_matches_exported_log(spark, any_dir):
    replayed = collect_rows(export_and_replay_log(spark, any_dir), "event_id")
    exported = collect_rows(
        Dataset(spark, any_dir).raw().fillna("RUB", "currency"), "event_id"
    )
    for row in (*replayed, *exported):
        row["payload"] = parse_payload(row["payload"])
    assert replayed == exported


def test_export_and_replay_are_idempotent_and_quarantine_invalid_lines(
    spark, warehouse, tmp_path
):
    # The malformed payloads and lines are synthetic test data.
    payloads = [
        '{\r\n"a": [{"b": "\\n"}]}',
        '{} "x"',
        '1, "user_id": 9',
        "1]",
        "[" * 200 + "]" * 200,
    ]
    payloads.append('{"twice": 1, "twice": 2}')
    events = [event(payload=payload, source="a\r\n}") for payload in payloads]
    export_dir = str(tmp_path / "lines")
    for batch in (events[:2], events, events):
        export_lines(make_raw_log(spark, *batch), export_dir)
    assert read_lines(spark, export_dir).count() == len(events)

    duplicate_line = read_lines(spark, export_dir).first().body
    Path(export_dir, "more.txt").write_text(
        f'{duplicate_line}\n{{"cut\n{make_line(1, {})["body"]}\n'
    )
    with stopped_at("raw_events", committed=True):
        landing.replay_lines(read_lines(spark, export_dir), warehouse)
    landing.replay_lines(read_lines(spark, export_dir), warehouse)
    loaded_payloads = collect_column(warehouse.raw_log.read(), "payload", "event_id")
    assert [[json.loads(payload)] for payload in loaded_payloads] == [
        parse_payload(payload) for payload in payloads
    ]
    assert collect_column(warehouse.read(landing.QUARANTINED_LINES), "reason") == [
        "malformed",
        "no_identity",
    ]


def test_load_lines_preserves_experiment_and_payload_but_reassigns_event_ids(
    spark, warehouse
):
    body = {
        "event_id": 77,
        "experiment_id": "cart:b",
        "payload": {"app": {"build": 2.5}},
    }
    landing.load_lines(
        make_df(spark, "event_lines", [make_line(1, body), make_line(2, {})]), warehouse
    )
    loaded_rows = collect_rows(
        warehouse.raw_log.read().select("event_id", "experiment_id", "payload"),
        "event_id",
    )
    assert [tuple(row.values()) for row in loaded_rows] == [
        (1, "cart:b", '{"app":{"build":2.5}}'),
        (2, None, None),
    ]


def test_export_splits_gzip_files_at_line_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.plans.log_export.LINES_PER_FILE", 2)
    export_lines(
        make_raw_log(
            spark, *(event(event_id=event_id) for event_id in range(5))
        ).coalesce(1),
        str(tmp_path / "lines"),
    )
    lines_by_file = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in sorted(tmp_path.glob("lines/part-*"))
    ]
    assert [
        [json.loads(line)["event_id"] for line in lines] for lines in lines_by_file
    ] == [[0, 1], [2, 3], [4]]


def test_replay_skips_dedup_window_without_duplicates(
    spark, warehouse, tmp_path, written_plans
):
    export_lines(make_raw_log(spark, event(), event()), str(tmp_path / "lines"))
    landing.replay_lines(read_lines(spark, str(tmp_path / "lines")), warehouse)
    assert warehouse.raw_log.read().count() == 2
    assert "Window" not in "".join(written_plans)


@pytest.mark.usefixtures("as_if_large")
def test_replay_keeps_lowest_numbered_line_per_event(spark, warehouse):
    bodies = [
        {
            "event_id": min(user_id, 1),
            "user_id": user_id,
            "ingested_at": "2024-02-10T12:00:00Z",
        }
        for user_id in range(20)
    ]
    landing.replay_lines(
        make_df(
            spark, "event_lines", [make_line(-body["user_id"], body) for body in bodies]
        ),
        warehouse,
    )
    assert collect_column(warehouse.raw_log.read(), "user_id", "event_id") == [0, 19]
