"""Streaming results match batch results regardless of input order, micro-batch boundaries and failure points."""

import os
import re
from collections import Counter
from functools import partial
from pathlib import Path
from random import Random

import pytest

from tallyhouse.functions.instants import DAY, HOUR, MINUTE, SECOND
from tallyhouse.operators.sketches import live_daily_kpis
from tallyhouse.operators.staging import DEDUP_KEY, clean, stage_events, with_dedup_key
from tallyhouse.plans.landing import (
    QUARANTINED_LINES,
    REJECTED_MESSAGES,
    land_messages,
    write_partitioned_log,
)
from tallyhouse.plans.models import METRICS, read_daily_tables
from tallyhouse.queries import streams, streams_sql
from tallyhouse.queries.dataset import AFTER_LANDING, TABLES, Dataset
from tallyhouse.queries.shared_sql import STAGED
from tallyhouse.sources.inputs import stream_table
from tallyhouse.sources.tables import DatePartitionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import dedup, marts, monitors
from tallyhouse.streaming.landing import start_landing
from tests.awkward import MICROSECOND
from tests.builders import NOON, append_parquet_file, event, make_line, make_raw_log
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    fetch_sql_rows,
)
from tests.faults import stopped_at


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Write input files, then start or resume a query that processes one file per micro-batch."""

    def append_and_run(start_query, table, *batches):
        for rows in batches:
            append_parquet_file(tmp_path, table, rows)
        query = start_query(
            stream_table(spark, str(tmp_path / f"{table}.parquet"), TABLES[table], 1),
            warehouse,
        )
        query.awaitTermination()
        return query

    return append_and_run


@pytest.fixture
def run_with_stop(run, awkward_dir):
    """Stream an edge-case table in random order as three micro-batches, failing and replaying the second."""

    def run_with_failure(start_query, table, failure):
        rows = fetch_sql_rows(awkward_dir, f"FROM {table}")
        Random(0).shuffle(rows)
        run(start_query, table, rows[0::3])
        with failure:
            run(start_query, table, rows[1::3])
        run(start_query, table, rows[2::3])

    return run_with_failure


@pytest.mark.parametrize("stop", [(marts.STREAMED_EVENTS, True), (METRICS, False)])
def test_daily_tables_match_batch_build(run_with_stop, warehouse, awkward_dir, stop):
    run_with_stop(
        partial(marts.start_daily_tables, as_of=NOON), "raw_events", stopped_at(*stop)
    )
    columns = connect_duckdb(awkward_dir).sql(streams_sql.STREAM_REFRESH_MARTS).columns
    assert_matches_sql(
        read_daily_tables(warehouse).select(columns),
        awkward_dir,
        streams_sql.STREAM_REFRESH_MARTS,
    )


def test_dates_without_new_rows_are_not_rebuilt(run, warehouse):
    run(
        partial(marts.start_daily_tables, as_of=NOON),
        "raw_events",
        [event(at=NOON - DAY), event()],
    )
    run(
        partial(marts.start_daily_tables, as_of=NOON + HOUR),
        "raw_events",
        [event(user_id=2)],
    )
    assert collect_column(warehouse.read(METRICS), "updated_at", "dt") == [
        NOON,
        NOON + HOUR,
    ]


@pytest.mark.parametrize("stop", [("raw_events", True), (METRICS, True)])
def test_metrics_from_lines_match_batch_build(
    spark, run_with_stop, warehouse, awkward_dir, stop
):
    dataset = Dataset(spark, awkward_dir)
    warehouse.raw_log.start_from(dataset.path("raw_events"))
    run_with_stop(
        partial(marts.start_lines_to_metrics, as_of=AFTER_LANDING),
        "event_lines",
        stopped_at(*stop),
    )
    assert_matches_sql(
        warehouse.read(METRICS).drop("updated_at"),
        awkward_dir,
        streams_sql.STREAM_FILES_TO_METRICS,
    )
    processed_df = (
        warehouse.raw_log.landed()
        .select("line_id")
        .union(warehouse.read(QUARANTINED_LINES).select("line_id"))
    )
    assert_same_rows(processed_df, dataset.table("event_lines").select("line_id"))


def test_metrics_from_lines_reflect_log_reload_between_runs(spark, run, warehouse):
    start_query = partial(marts.start_lines_to_metrics, as_of=NOON)
    view_event = {"user_id": 5, "event_name": "view"}
    write_partitioned_log(make_raw_log(spark, event(at=NOON - DAY)), warehouse)
    run(start_query, "event_lines", [make_line(1, view_event)])
    write_partitioned_log(make_raw_log(spark, event()), warehouse)
    run(start_query, "event_lines", [make_line(2, view_event)])
    assert collect_column(warehouse.read(METRICS), "dau") == [2]


@pytest.mark.parametrize("stop", [("raw_events", False), ("raw_events", True)])
def test_messages_land_exactly_once(spark, run_with_stop, warehouse, awkward_dir, stop):
    run_with_stop(start_landing, "producer_rows", stopped_at(*stop))
    batch_warehouse = Warehouse.scratch(spark)
    land_messages(Dataset(spark, awkward_dir).table("producer_rows"), batch_warehouse)

    landed_df = warehouse.raw_log.read()
    assert_same_rows(
        landed_df.drop("event_id"), batch_warehouse.raw_log.read().drop("event_id")
    )
    assert landed_df.select("event_id").distinct().count() == landed_df.count()
    assert_same_rows(
        *(
            wh.read(REJECTED_MESSAGES).select("message_id", "reason")
            for wh in (warehouse, batch_warehouse)
        )
    )


@pytest.mark.parametrize("table", [monitors.COUNTED_EVENTS, monitors.EVENT_RATE])
def test_event_rate_counts_each_event_once(
    run_with_stop, warehouse, awkward_dir, table
):
    run_with_stop(
        monitors.start_event_rate, "raw_events", stopped_at(table, committed=True)
    )
    assert_matches_sql(
        warehouse.read(monitors.EVENT_RATE), awkward_dir, streams_sql.STREAM_EVENT_RATE
    )


def test_live_kpis_count_rows_exactly_once(
    spark, run_with_stop, warehouse, awkward_dir
):
    run_with_stop(
        monitors.start_live_kpis,
        "raw_events",
        stopped_at(monitors.LIVE_KPIS, committed=True),
    )
    assert_same_rows(
        warehouse.read(monitors.LIVE_KPIS),
        live_daily_kpis(Dataset(spark, awkward_dir).cleaned()),
    )


def test_platform_alerts_match_batch_result(run_with_stop, warehouse, awkward_dir):
    run_with_stop(
        monitors.start_platform_alerts,
        "raw_events",
        stopped_at(monitors.PLATFORM_ALERTS),
    )
    assert_matches_sql(
        warehouse.read(monitors.PLATFORM_ALERTS),
        awkward_dir,
        streams_sql.STREAM_DQ_ALERTS,
    )


def test_alert_is_retracted_when_late_rows_invalidate_it(run, warehouse):
    run(
        monitors.start_platform_alerts,
        "raw_events",
        [event(at=NOON - DAY), event("junk")],
    )
    assert collect_column(warehouse.read(monitors.PLATFORM_ALERTS), "hour_start") == [
        NOON
    ]
    run(monitors.start_platform_alerts, "raw_events", [event("junk", NOON - DAY)])
    assert warehouse.read(monitors.PLATFORM_ALERTS).isEmpty()


def assert_one_intact_row_per_event(feed_df, raw_df):
    assert_same_rows(
        feed_df.select(*DEDUP_KEY),
        with_dedup_key(stage_events(raw_df)).select(*DEDUP_KEY),
    )
    assert feed_df.exceptAll(
        with_dedup_key(clean(raw_df)).select(feed_df.columns)
    ).isEmpty()


def test_feed_emits_one_intact_row_per_event(spark, any_dir):
    assert_one_intact_row_per_event(
        streams.stream_dedup(spark, any_dir), Dataset(spark, any_dir).raw()
    )


def test_feed_deduplicates_across_restarts(spark, run, warehouse, awkward_dir):
    rows = fetch_sql_rows(awkward_dir, "FROM raw_events")
    run(dedup.start_feed, "raw_events", rows[0::3])
    first_output_df = warehouse.read(dedup.UNIQUE_EVENTS)
    with stopped_at(dedup.UNIQUE_EVENTS, committed=True):
        run(dedup.start_feed, "raw_events", rows[1::3])
    run(dedup.start_feed, "raw_events", rows[2::3])

    feed_df = warehouse.read(dedup.UNIQUE_EVENTS)
    assert_one_intact_row_per_event(feed_df, Dataset(spark, awkward_dir).raw())
    assert first_output_df.exceptAll(feed_df).isEmpty()


OUTCOMES_SQL = f"""{STAGED}, judged AS (
    SELECT *, CASE WHEN ingested_at > event_time + INTERVAL 24 HOUR THEN 'too_late'
                   WHEN ingested_at < event_time - INTERVAL 1 HOUR THEN 'too_early' ELSE 'emitted' END AS outcome
    FROM keyed)
SELECT event_time, user_id, session_key, event_name, item_key, outcome, if(outcome = 'emitted', 1, count(*)) AS count
FROM judged GROUP BY 1, 2, 3, 4, 5, 6"""


def test_expiring_feed_deduplicates_accepted_events_and_records_all_rejected_rows(
    spark, any_dir
):
    feed_df = streams.stream_dedup_expiring(spark, any_dir)
    assert_matches_sql(
        feed_df.groupBy(*DEDUP_KEY, "outcome").count(), any_dir, OUTCOMES_SQL
    )


@pytest.mark.parametrize(
    "stop", [(dedup.RECENT_UNIQUE_EVENTS, False), (dedup.UNTIMELY_EVENTS, True)]
)
def test_expiring_feed_handles_out_of_order_batches_without_data_loss(
    run_with_stop, warehouse, awkward_dir, stop
):
    run_with_stop(dedup.start_expiring_feed, "raw_events", stopped_at(*stop))
    feed_df = dedup.expiring_feed_outcomes(warehouse)
    assert_matches_sql(
        feed_df.groupBy(*DEDUP_KEY, "outcome").count(), awkward_dir, OUTCOMES_SQL
    )


def test_expiring_feed_expires_keys_without_emitting_duplicates(
    run, warehouse, monkeypatch
):
    start_query = partial(dedup.start_expiring_feed, max_delay=HOUR, max_lead=MINUTE)
    run(
        start_query,
        "raw_events",
        [event(user_id=user_id, ingested_at=NOON - MINUTE) for user_id in range(50)],
    )
    run(start_query, "raw_events", [event("click", NOON + HOUR)])
    run(
        start_query,
        "raw_events",
        [event(ingested_at=NOON + HOUR), event(ingested_at=NOON + HOUR + MICROSECOND)],
    )

    scanned_dates = set()
    read_dates = DatePartitionedTable.read_dates
    monkeypatch.setattr(
        DatePartitionedTable,
        "read_dates",
        lambda table, days: scanned_dates.update(days) or read_dates(table, days),
    )
    run(
        start_query, "raw_events", [event(at=NOON + DAY), event(ingested_at=NOON + DAY)]
    )
    assert scanned_dates == {(NOON + DAY).date()}
    outcome_counts = Counter(
        collect_column(dedup.expiring_feed_outcomes(warehouse), "outcome")
    )
    assert outcome_counts == {dedup.EMITTED: 52, dedup.TOO_LATE: 2}


@pytest.mark.parametrize(
    "start", [dedup.start_feed, dedup.start_expiring_feed, monitors.start_event_rate]
)
def test_dedup_streams_are_stateless_and_deduplicate_in_jvm_before_shuffle(
    run, written_plans, start
):
    query = run(start, "raw_events", [event()] * 3, [event()] * 3)
    assert query.lastProgress["stateOperators"] == []
    assert not re.search("Python|InArrow", " ".join(written_plans))
    map_side_dedup_pattern = (
        r"Exchange hashpartitioning\(.*event_time.*\n.*(WindowGroupLimit|HashAggregate)"
    )
    assert any(re.search(map_side_dedup_pattern, plan) for plan in written_plans)


def test_new_file_with_old_modification_time_is_processed(run, warehouse, tmp_path):
    run(monitors.start_live_kpis, "raw_events", [event()])
    os.utime(
        max(
            Path(
                append_parquet_file(tmp_path, "raw_events", [event(user_id=2)])
            ).iterdir()
        ),
        (1e9, 1e9),
    )
    run(monitors.start_live_kpis, "raw_events")
    assert collect_column(warehouse.read(monitors.LIVE_KPIS), "dau") == [2]


def test_query_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, tmp_path
):
    raw_df = stream_table(
        spark,
        append_parquet_file(tmp_path, "raw_events", [event()]),
        TABLES["raw_events"],
    )
    query = monitors.start_live_kpis(raw_df, warehouse, every=SECOND / 5)
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path, "raw_events", [event(user_id=2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(warehouse.read(monitors.LIVE_KPIS), "dau") == [2]
