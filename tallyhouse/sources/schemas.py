"""Schema definitions for the input tables."""

from collections.abc import Mapping

from tallyhouse.functions.numbers import PRICE_TYPE

# The append-only event log. All columns are nullable except event_id, event_time and ingested_at.
RAW_EVENTS = {
    "event_id": "bigint",
    "event_time": "timestamp",
    "user_id": "bigint",
    "session_id": "string",
    "event_name": "string",
    "item_id": "bigint",
    "price": PRICE_TYPE,
    "currency": "string",
    "platform": "string",
    "region": "string",
    "source": "string",
    "experiment_id": "string",
    "payload": "string",
    "ingested_at": "timestamp",
}

# Typed producer messages awaiting ingestion. Rows with the same message_id are duplicates.
PRODUCER_ROWS = {
    "message_id": "bigint",
    "batch_id": "bigint",
    "load_mode": "string",
    "sent_at": "timestamp",
    "event_time": "timestamp",
    "user_id": "bigint",
    "session_id": "string",
    "event_name": "string",
    "item_id": "bigint",
    "price": "double",
    "platform": "string",
    "region": "string",
    "source": "string",
}

# JSON lines awaiting ingestion; line_id is unique.
EVENT_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "body": "string",
}

# The scheduler's refresh run history.
REFRESH_RUNS = {
    "run_id": "bigint",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    "outcome": "string",
}

# Health snapshots; check_ts is unique.
SNAPSHOT_HISTORY = {
    "check_ts": "timestamp",
    "events_last_10m": "bigint",
    "invalid_event_name_cnt": "bigint",
    "purchase_without_price_cnt": "bigint",
    "negative_price_cnt": "bigint",
    "overall_pass": "boolean",
}

# Data test definitions, one per row; rule_id is unique.
TEST_RULES = {
    "rule_id": "bigint",
    "table_name": "string",
    "column_name": "string",
    "test_kind": "string",
    "accepted": "array<string>",
    "store_failures": "boolean",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
