"""Test that the refresh cycle is idempotent and recovers from a crash at any write."""

import pytest

from tallyhouse.functions.instants import DAY, HOUR, MINUTE, DateFilter, utc
from tallyhouse.operators.data_tests import NOT_NULL, UNIQUE, DataTest
from tallyhouse.plans.data_tests import TEST_RESULTS
from tallyhouse.plans.models import (
    DAILY_MODELS,
    FUNNEL,
    METRICS,
    QUALITY,
    RAW,
    SNAPSHOTS,
    STAGING,
)
from tallyhouse.plans.monitoring import ALERT_OUTBOX, RECENT_SNAPSHOTS
from tallyhouse.plans.refresh import JOURNAL, JournaledRefresh, RefreshCycle
from tallyhouse.sources.inputs import ParquetLog
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import NOON, append_parquet_file, event, make_raw_log
from tests.comparison import assert_same_rows, collect_column, collect_rows
from tests.faults import stopped_at

CYCLES = [NOON, NOON + HOUR]


def make_event_log(spark, log_dir, *events):
    return ParquetLog(spark, append_parquet_file(log_dir, "raw_events", events))


@pytest.fixture(scope="module")
def growing_log(spark, tmp_path_factory):
    late_event = event("purchase", NOON - DAY, price=5, ingested_at=NOON + HOUR)
    return make_event_log(
        spark,
        tmp_path_factory.mktemp("log"),
        event(),
        late_event,
        event("junk", NOON + 2 * HOUR),
    )


@pytest.fixture(scope="module")
def undisturbed(spark, growing_log):
    refresh = JournaledRefresh(growing_log, Warehouse.scratch(spark))
    assert refresh.run(CYCLES) == CYCLES
    return refresh


def test_cycle_reads_only_events_ingested_by_its_as_of_time(undisturbed):
    history_df = undisturbed.history().select(
        "orders", "invalid_event_name_cnt", "overall_pass"
    )
    assert [tuple(row.values()) for row in collect_rows(history_df, "orders")] == [
        (0, 0, True),
        (1, 0, False),
    ]


def test_completed_cycles_are_skipped(undisturbed):
    version = undisturbed.warehouse.table(METRICS).current().version
    assert JournaledRefresh(undisturbed.log, undisturbed.warehouse).run(CYCLES) == []
    assert undisturbed.warehouse.table(METRICS).current().version == version


@pytest.mark.parametrize(
    ("table", "committed"),
    [
        (JOURNAL, True),
        (f"census/{RAW}", False),
        (FUNNEL, False),
        (SNAPSHOTS, True),
        (TEST_RESULTS, True),
    ],
)
def test_restart_completes_interrupted_cycle(
    warehouse, growing_log, undisturbed, table, committed
):
    JournaledRefresh(growing_log, warehouse).run(CYCLES[:1])
    with stopped_at(table, committed):
        JournaledRefresh(growing_log, warehouse).run(CYCLES)
    assert all(warehouse.read(name).count() for name in (*DAILY_MODELS, SNAPSHOTS))

    restarted = JournaledRefresh(growing_log, warehouse)
    assert restarted.run([]) == CYCLES[1:]
    assert_same_rows(restarted.history(), undisturbed.history())
    for name in (*DAILY_MODELS, TEST_RESULTS):
        assert_same_rows(warehouse.read(name), undisturbed.warehouse.read(name))
    assert warehouse.table(f"census/{STAGING}").current().version == len(CYCLES)


def test_cycle_is_idempotent(warehouse, growing_log):
    RefreshCycle(growing_log, warehouse, NOON).run()
    tables_before = {name: table.read() for name, table in warehouse.tables().items()}
    RefreshCycle(growing_log, warehouse, NOON).run()
    for name, expected_df in tables_before.items():
        assert_same_rows(warehouse.read(name), expected_df)


def test_data_test_failures_are_stored_until_next_passing_run(
    spark, warehouse, tmp_path
):
    def count_stored_failures():
        tables = warehouse.tables().items()
        return {
            name.partition("/")[2]: table.read().count()
            for name, table in tables
            if "test_failures/" in name
        }

    dirty_log = make_event_log(
        spark,
        tmp_path / "dirty",
        event(user_id=None),
        event(" VIEW "),
        event(" VIEW "),
        event(None),
    )
    results_df = RefreshCycle(dirty_log, warehouse, NOON).run()
    assert (
        collect_column(results_df.filter("status = 'fail'"), "table_name") == [RAW] * 3
    )
    assert collect_column(warehouse.read(QUALITY), "rows_total") == [1]
    assert count_stored_failures() == {
        "accepted_values_raw_events_event_name": 1,
        "not_null_raw_events_event_time": 0,
        "not_null_raw_events_user_id": 1,
    }

    RefreshCycle(
        make_event_log(spark, tmp_path / "sound", event()), warehouse, NOON
    ).run()
    assert list(count_stored_failures().values()) == [0, 0, 0]


def test_cycle_runs_custom_data_tests(spark, warehouse, tmp_path):
    log = make_event_log(
        spark,
        tmp_path,
        event(price=1),
        event(price=2),
        event("click"),
        event(user_id=2),
    )
    tests = [
        DataTest(STAGING, "price", NOT_NULL, store_failures=True),
        DataTest(RAW, "user_id", UNIQUE),
    ]
    assert collect_column(
        RefreshCycle(log, warehouse, NOON, tests=tests).run(), "failures", "column_name"
    ) == [2, 1]
    assert collect_column(
        warehouse.read("test_failures/not_null_stg_events_price"), "event_name"
    ) == ["click", "view"]
    assert collect_column(warehouse.read(METRICS), "dau") == [2]


@pytest.mark.parametrize("own_log", [False, True])
def test_incremental_refresh_matches_full_build_after_append_or_reload(
    spark, warehouse, tmp_path, own_log
):
    rows = awkward.tables(seed=5)["raw_events"]
    appended_rows = [row for row in rows if row["event_time"] > NOON - 3 * DAY][::2]
    initial_rows = [row for row in rows if row not in appended_rows]
    reloaded_rows = [row | {"user_id": row["item_id"], "price": 1} for row in rows]
    steps = [
        ("a", initial_rows, NOON - DAY, 30),
        ("a", appended_rows, NOON, 2),
        ("b", reloaded_rows, NOON, 30),
    ]
    for log_dir, events, as_of, lookback_days in steps:
        log = make_event_log(spark, tmp_path / log_dir, *events)
        if own_log:
            warehouse.raw_log.write(
                make_raw_log(spark, *events), None, clear=events is reloaded_rows
            )
        RefreshCycle(
            warehouse.raw_log if own_log else log, warehouse, as_of, lookback_days
        ).run()
        if events is not initial_rows:
            rebuilt_warehouse = Warehouse.scratch(spark)
            RefreshCycle(log, rebuilt_warehouse, as_of, lookback_days).run()
            assert (
                rebuilt_warehouse.read(SNAPSHOTS)
                .exceptAll(warehouse.read(SNAPSHOTS))
                .isEmpty()
            )
            for name in rebuilt_warehouse.tables().keys() - {
                SNAPSHOTS,
                "census/log_files",
            }:
                assert_same_rows(warehouse.read(name), rebuilt_warehouse.read(name))


def test_incremental_refresh_reads_only_dates_with_new_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    initial_events = [
        event(at=f"2024-02-0{day}", user_id=user_id)
        for day in (1, 2)
        for user_id in (1, None)
    ]
    log = make_event_log(spark, tmp_path, *initial_events)
    RefreshCycle(log, warehouse, NOON).run()
    date_filters = []
    read_events = RefreshCycle._events
    monkeypatch.setattr(
        RefreshCycle,
        "_events",
        lambda *args: date_filters.append(args[2]) or read_events(*args),
    )

    RefreshCycle(log, warehouse, NOON).run()
    assert date_filters == []
    RefreshCycle(
        make_event_log(spark, tmp_path, event(at="2024-02-02", user_id=2)),
        warehouse,
        NOON,
    ).run()
    assert set(date_filters) == {DateFilter.of([utc("2024-02-02").date()])}
    assert collect_column(warehouse.read(METRICS), "dau", "dt") == [1, 2]
    assert warehouse.read("test_failures/not_null_raw_events_user_id").count() == 2


def test_null_event_time_failures_persist_across_cycles(spark, warehouse, tmp_path):
    for events in ([event()], [event(event_time=None)], [event()]):
        results_df = RefreshCycle(
            make_event_log(spark, tmp_path, *events), warehouse, NOON
        ).run()
    assert collect_column(results_df.filter("status = 'fail'"), "column_name") == [
        "event_time"
    ]
    assert warehouse.read("test_failures/not_null_raw_events_event_time").count() == 1


def test_recent_health_recovers_and_each_failure_alerts_once_despite_crash(
    spark, warehouse, tmp_path
):
    event_names = ["view", "junk", "view", "junk"]
    cycle_times = [NOON + hours * HOUR for hours in range(len(event_names))]
    refresh = JournaledRefresh(
        make_event_log(spark, tmp_path, *map(event, event_names, cycle_times)),
        warehouse,
        health_window=MINUTE,
    )
    refresh.run(cycle_times[:1])
    with stopped_at(ALERT_OUTBOX):
        refresh.run(cycle_times)
    refresh.run(cycle_times)
    assert collect_column(warehouse.read(SNAPSHOTS), "overall_pass", "check_ts") == [
        True,
        False,
        False,
        False,
    ]
    assert collect_column(
        warehouse.read(RECENT_SNAPSHOTS), "overall_pass", "check_ts"
    ) == [True, False, True, False]
    assert collect_column(warehouse.read(ALERT_OUTBOX), "check_ts") == cycle_times[1::2]
