"""Messages and lines are ingested exactly once with IDs and defaults, or are rejected with a reason."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import isfinite

import pyarrow.parquet as pq
import pytest

from tallyhouse.domain import SEGMENT_COLUMNS
from tallyhouse.functions.instants import HOUR
from tallyhouse.operators.event_ids import assign_event_ids
from tallyhouse.plans import landing
from tallyhouse.plans.cold_start import cold_start
from tallyhouse.plans.landing import QUARANTINED_LINES, REJECTED_MESSAGES
from tallyhouse.plans.models import METRICS, SNAPSHOTS
from tallyhouse.queries.dataset import Dataset
from tallyhouse.queries.landing import land_live_batches
from tallyhouse.queries.streams import stream_land_messages
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.schemas import RAW_EVENTS
from tests.builders import NOON, event, make_df, make_line, make_raw_log, message
from tests.comparison import (
    assert_same_rows,
    collect_column,
    fetch_sql_rows,
    collect_rows,
)
from tests.faults import stopped_at

PASSTHROUGH_COLUMNS = (
    "message_id",
    "event_time",
    "user_id",
    "session_id",
    "event_name",
    "item_id",
    *SEGMENT_COLUMNS,
)


def deliveries(spark, *messages):
    return make_df(spark, "producer_rows", messages)


def round_to_cents(price):
    return (
        None
        if price is None
        else Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def is_valid(sent):
    price = sent["price"] or 0
    return (
        sent["event_time"] is not None
        and isfinite(price)
        and abs(price) < 1e11
        and abs(round_to_cents(price)) < 10**10
    )


def build_expected_landed_row(sent, ingested_at):
    defaults = {
        "price": round_to_cents(sent["price"]),
        "currency": "RUB",
        "ingested_at": ingested_at,
    }
    return {name: sent[name] for name in PASSTHROUGH_COLUMNS} | defaults


def fetch_live_messages(data_dir):
    return fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT * FROM producer_rows WHERE load_mode = 'live' ORDER BY message_id",
    )


def test_only_fully_valid_batches_land_with_increasing_ids(spark, any_dir):
    messages = fetch_live_messages(any_dir)
    batches = defaultdict(list)
    for msg in messages:
        batches[msg["batch_id"]].append(msg)
    batch_start_times = {
        batch_id: min(msg["sent_at"] for msg in batch)
        for batch_id, batch in batches.items()
        if all(map(is_valid, batch))
    }
    expected = [
        build_expected_landed_row(msg, batch_start_times[msg["batch_id"]])
        for msg in messages
        if msg["batch_id"] in batch_start_times
    ]

    landed_rows = collect_rows(land_live_batches(spark, any_dir), "message_id")
    [max_id_row] = fetch_sql_rows(
        any_dir, "SELECT coalesce(max(event_id), 0) AS event_id FROM raw_events"
    )
    ids = [row.pop("event_id") for row in (max_id_row, *landed_rows)]
    assert landed_rows == [
        row | {"experiment_id": None, "payload": None} for row in expected
    ]
    assert ids == sorted(set(ids))


def test_streamed_messages_land_individually_with_unique_ids(spark, any_dir):
    landed_rows = collect_rows(stream_land_messages(spark, any_dir), "message_id")
    assert len({row.pop("event_id") for row in landed_rows} - {None}) == len(
        landed_rows
    )
    assert landed_rows == [
        build_expected_landed_row(msg, msg["sent_at"])
        for msg in fetch_live_messages(any_dir)
        if is_valid(msg)
    ]


def test_every_message_lands_or_is_rejected_but_never_both(
    spark, warehouse, awkward_dir
):
    messages_df = Dataset(spark, awkward_dir).table("producer_rows")
    landing.load_backfill(messages_df, warehouse)
    landing.land_batches(messages_df, warehouse)
    rejected_df = warehouse.read(REJECTED_MESSAGES)
    assert_same_rows(
        landing.record_rejects(messages_df, warehouse).read().select("message_id"),
        rejected_df.select("message_id"),
    )
    processed_ids_df = (
        warehouse.raw_log.read()
        .select("message_id")
        .union(rejected_df.select("message_id"))
    )
    assert_same_rows(processed_ids_df, messages_df.select("message_id").distinct())


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize("table", [REJECTED_MESSAGES, "raw_events"])
def test_retry_after_interrupted_run_processes_each_message_exactly_once(
    spark, warehouse, table, committed
):
    messages_df = deliveries(
        spark,
        message(1),
        message(1),
        message(2),
        message(3, 2),
        message(4, 2, event_time=None),
    )
    with stopped_at(table, committed):
        landing.land_batches(messages_df, warehouse)
    assert warehouse.raw_log.read().count() in (0, 2)

    landing.land_batches(messages_df, warehouse)
    assert collect_column(warehouse.raw_log.read(), "message_id") == [1, 2]
    reasons = collect_column(warehouse.read(REJECTED_MESSAGES), "reason", "message_id")
    assert reasons == ["batch_rolled_back", "null_event_time"]


def test_late_message_from_rejected_batch_is_also_rejected(spark, warehouse):
    landing.land_batches(
        deliveries(spark, message(1, 7), message(2, 7, event_time=None)), warehouse
    )
    landing.land_batches(deliveries(spark, message(3, 7), message(4, 8)), warehouse)
    assert collect_column(warehouse.raw_log.read(), "message_id") == [4]
    assert collect_column(warehouse.read(REJECTED_MESSAGES), "message_id") == [1, 2, 3]


def test_backfill_appends_unless_clear_is_set(spark, warehouse):
    landing.write_partitioned_log(make_raw_log(spark, event(event_id=40)), warehouse)
    messages_df = deliveries(
        spark,
        message(1, 1, "backfill"),
        message(2, 1, "backfill", price=1e12, sent_at=NOON - HOUR),
    )
    for _ in range(2):
        landing.load_backfill(messages_df, warehouse)
    assert collect_column(warehouse.raw_log.read(), "event_id") == [40, 41]

    with stopped_at("raw_events"):
        landing.load_backfill(messages_df, warehouse, clear=True)
    assert warehouse.raw_log.read().count() == 2
    landing.load_backfill(messages_df, warehouse, clear=True)
    assert collect_column(warehouse.raw_log.read(), "ingested_at") == [NOON - HOUR]
    assert collect_column(warehouse.read(REJECTED_MESSAGES), "reason") == ["bad_price"]


def test_live_only_cold_start_preserves_log_and_skips_backfill(spark, warehouse):
    landing.write_partitioned_log(make_raw_log(spark, event(user_id=1)), warehouse)
    messages_df = deliveries(
        spark, message(1, user_id=2), message(2, 2, "backfill", user_id=3)
    )
    assert cold_start(messages_df, warehouse, NOON, live_only=True).count() == 34
    assert collect_column(warehouse.raw_log.read(), "user_id") == [1, 2]
    assert collect_column(warehouse.read(METRICS), "dau") == [2]
    assert collect_column(warehouse.read(SNAPSHOTS), "check_ts") == [NOON]


def test_invalid_lines_are_quarantined_once_and_identical_lines_are_not_deduplicated(
    spark, warehouse
):
    # The invalid lines are synthetic test data.
    lines = [
        make_line(1, {}),
        make_line(2, {}),
        make_line(3, '{"cut'),
        make_line(4, {"user_id": "7"}),
        make_line(5, {"event_time": None}),
    ]
    with stopped_at("raw_events"):
        landing.load_lines(make_df(spark, "event_lines", lines), warehouse)
    for extra_lines in ([], [make_line(6, {"currency": "usd"})]):
        landing.load_lines(
            make_df(spark, "event_lines", lines + extra_lines), warehouse
        )

    assert collect_column(warehouse.raw_log.read(), "currency", "event_id") == [
        "RUB",
        "RUB",
        "usd",
    ]
    quarantined_rows = collect_rows(warehouse.read(QUARANTINED_LINES), "line_id")
    assert [row.pop("reason") for row in quarantined_rows] == [
        "malformed",
        "bad_value",
        "null_event_time",
    ]
    assert quarantined_rows == lines[2:]


def test_date_partitioned_log_is_complete_and_sorted_within_files(
    spark, warehouse, awkward_dir
):
    raw_df = Dataset(spark, awkward_dir).raw()
    for _ in range(2):
        landing.write_partitioned_log(raw_df, warehouse)
    stored_df = warehouse.raw_log.read()
    assert_same_rows(stored_df.select(*RAW_EVENTS), raw_df)
    for path in stored_df.inputFiles():
        arrow_table = pq.ParquetFile(path.removeprefix("file:")).read(
            ["user_id", "event_time"]
        )
        assert arrow_table == arrow_table.sort_by(
            [("user_id", "ascending"), ("event_time", "ascending")],
            null_placement="at_start",
        )
        assert all(
            f"event_date={event_time.date()}/" in path
            for event_time in arrow_table["event_time"].to_pylist()
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("step", [1, 3, 2**56])
def test_event_ids_are_consecutive_in_sort_order_even_with_sparse_keys(spark, step):
    df = create_literal_df(
        spark, [(i * step,) for i in range(99, -100, -1)], {"message_id": "bigint"}
    )
    result = assign_event_ids(df, "message_id", last_id=10)
    ids = collect_column(result.rows, "event_id", "message_id")
    assert (ids, result.last_id, result.row_count) == (list(range(11, 210)), 209, 199)


def test_assign_event_ids_raises_on_overflow(spark):
    with pytest.raises(OverflowError):
        assign_event_ids(spark.range(3), "id", last_id=2**63 - 2)
