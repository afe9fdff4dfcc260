"""Test data builders. Rows are valid by default, so tests only specify the fields they care about."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import utc
from tallyhouse.queries.dataset import TABLES

NOON = utc("2024-02-10 12:00:00")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(1)


def event(name: str | None = "view", at: datetime | str = NOON, **fields) -> dict:
    """Build a raw log row with no ingestion delay and an auto-incrementing event ID."""
    return {
        "event_id": next(_id_counter),
        **_event_fields(name, at),
        "currency": "RUB",
        "ingested_at": at,
        **fields,
    }


def message(
    message_id: int, batch_id: int = 1, load_mode: str = "live", **fields
) -> dict:
    """Build a row for one delivery of a producer message."""
    envelope = {
        "message_id": message_id,
        "batch_id": batch_id,
        "load_mode": load_mode,
        "sent_at": NOON,
    }
    return {**envelope, **_event_fields("view", NOON), **fields}


def make_line(
    line_id: int,
    body: str | dict | None,
    file_name: str = "a.jsonl",
    received_at: datetime = NOON,
) -> dict:
    """Build a row for one JSON line. A dict body is serialized to JSON, with a default ``event_time``."""
    if isinstance(body, dict):
        body = json.dumps({"event_time": NOON.isoformat(), **body})
    return {
        "line_id": line_id,
        "file_name": file_name,
        "received_at": received_at,
        "body": body,
    }


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_raw_log(spark: SparkSession, *events: Mapping) -> DataFrame:
    """Create a raw log DataFrame from the given events."""
    return make_df(spark, "raw_events", events)


def append_parquet_file(folder: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    """Write rows to a new Parquet file in a table's directory and return the directory path."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table_name, rows), path / "_draft")
    (path / "_draft").rename(path / f"part-{next(_id_counter):06d}.parquet")
    return str(path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each input table as two Parquet files. Omitted tables are written empty."""
    for name in TABLES:
        rows = tables.get(name, [])
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
    return str(folder)


def _event_fields(name: str | None, at: datetime | str) -> dict:
    segments = {"platform": "web", "region": "msk", "source": "ads"}
    return {
        "event_time": at,
        "user_id": 1,
        "session_id": "s",
        "event_name": name,
        "item_id": 1,
        **segments,
    }


def _to_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    columns = {
        name: pa.array(
            [_coerce_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in TABLES[table_name].items()
    }
    return pa.table(columns)


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and dtype == "timestamp":
        return utc(value)
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return value
