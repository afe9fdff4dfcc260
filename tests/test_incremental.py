"""Incremental refreshes match a full rebuild and rewrite only the affected partitions."""

from datetime import date
from random import Random

import pytest

from tallyhouse.functions.instants import DAY, HOUR, MINUTE, DateFilter, utc
from tallyhouse.operators.staging import stage_events
from tallyhouse.plans import incremental, models
from tallyhouse.plans.incremental import STAGED_EVENTS
from tallyhouse.plans.landing import write_partitioned_log
from tallyhouse.plans.models import DAILY_MODELS, FUNNEL, MARTS, METRICS, QUALITY
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.inputs import ParquetLog
from tests import awkward
from tests.builders import NOON, append_parquet_file, event, make_raw_log
from tests.comparison import assert_same_rows, collect_column
from tests.faults import stopped_at

LATER = NOON + HOUR


def assert_matches_full_rebuild(raw_df, warehouse):
    for name in DAILY_MODELS:
        rebuilt_df = models.compute_daily_model(name, raw_df, DateFilter(), NOON)
        assert_same_rows(
            warehouse.read(name).drop("updated_at"), rebuilt_df.drop("updated_at")
        )


def get_table_versions(warehouse):
    return {name: table.current().version for name, table in warehouse.tables().items()}


def make_event_log(spark, directory, *events):
    return ParquetLog(spark, append_parquet_file(directory, "raw_events", events))


def test_refresh_touched_matches_full_rebuild_after_interrupted_run(
    spark, warehouse, awkward_dir
):
    log = Dataset(spark, awkward_dir).log()
    incremental.refresh_touched(log, warehouse, utc("2024-01-20"), replay=True)
    with stopped_at(FUNNEL):
        incremental.refresh_touched(log, warehouse, NOON, replay=True)
    incremental.refresh_touched(log, warehouse)
    assert_matches_full_rebuild(log.read(), warehouse)

    versions_before = get_table_versions(warehouse)
    assert incremental.refresh_touched(log, warehouse).is_empty
    assert get_table_versions(warehouse) == versions_before


def test_only_touched_dates_are_rewritten(spark, warehouse, tmp_path):
    incremental.refresh_touched(
        make_event_log(spark, tmp_path, event(at=NOON - DAY), event()), warehouse, NOON
    )
    log = make_event_log(
        spark, tmp_path, event(at=NOON - DAY, user_id=None, ingested_at=LATER)
    )
    assert incremental.refresh_touched(log, warehouse, LATER).listed == {
        date(2024, 2, 9)
    }
    assert collect_column(warehouse.read(QUALITY), "updated_at", "dt") == [LATER, NOON]


def test_detects_late_committed_rows_below_watermark(spark, warehouse, tmp_path):
    incremental.refresh_touched(
        make_event_log(spark, tmp_path / "odd name", event()), warehouse
    )
    log = make_event_log(
        spark, tmp_path / "odd name", event(at=NOON - DAY, ingested_at=NOON - MINUTE)
    )
    assert incremental.refresh_touched(log, warehouse).listed == {date(2024, 2, 9)}
    assert_matches_full_rebuild(log.read(), warehouse)


@pytest.mark.parametrize("own_log", [False, True])
def test_refresh_detects_log_truncation_and_same_size_reload(
    spark, warehouse, tmp_path, own_log
):
    sales = (NOON - DAY, 5), (NOON - DAY, 7), (NOON - 2 * DAY, 7)
    purchase_events = [
        event("purchase", event_time, price=price, ingested_at=NOON)
        for event_time, price in sales
    ]
    for i, events in enumerate(
        (
            [],
            [purchase_events[0], event()],
            [purchase_events[1], event()],
            [purchase_events[2], event()],
            [],
            [event()],
        )
    ):
        log = make_event_log(spark, tmp_path / str(i), *events)
        if own_log:
            write_partitioned_log(log.read(), warehouse)
        incremental.refresh_touched(warehouse.raw_log if own_log else log, warehouse)
        assert_matches_full_rebuild(log.read(), warehouse)


def test_snapshot_rejects_window_only_tables_until_history_is_restored(
    spark, warehouse, tmp_path
):
    log = make_event_log(spark, tmp_path, event(), event("junk", at="2020-01-01"))
    incremental.refresh_touched(log, warehouse)
    models.build(log.read(), warehouse, DateFilter.window(NOON), NOON)
    with pytest.raises(ValueError, match="may lack old dates"):
        incremental.take_snapshot(log.read(), warehouse, NOON)

    incremental.refresh_touched(log, warehouse)
    assert collect_column(
        incremental.take_snapshot(log.read(), warehouse, NOON).read(),
        "invalid_event_name_cnt",
    ) == [1]


def test_upsert_preserves_dates_outside_window(spark, warehouse):
    old_event = event(at=NOON - DAY)
    incremental.upsert_window(
        make_raw_log(spark, old_event), warehouse, NOON - DAY, days_back=0
    )
    for _ in range(2):
        raw_df = make_raw_log(
            spark, old_event, event(at=NOON - DAY, user_id=2), event()
        )
        incremental.upsert_window(raw_df, warehouse, NOON, days_back=0)
    assert collect_column(warehouse.read(METRICS), "dau", "dt") == [1, 1]
    assert [
        collect_column(warehouse.read(name), "updated_at", "dt") for name in MARTS
    ] == [[NOON - DAY, NOON]] * 2


def test_backfill_overwrites_exactly_the_requested_date_range(spark, warehouse):
    models.build(
        make_raw_log(spark, *(event(at=f"2024-02-0{day}") for day in (1, 2, 3))),
        warehouse,
        DateFilter(),
        NOON,
    )
    corrected_df = make_raw_log(spark, event(at="2024-02-03"), event(at="2024-02-04"))
    for _ in range(2):
        incremental.backfill(
            corrected_df, warehouse, date(2024, 2, 2), date(2024, 2, 3), LATER
        )
    for name in DAILY_MODELS:
        assert collect_column(warehouse.read(name), "dt", "updated_at") == [
            date(2024, 2, 1),
            date(2024, 2, 3),
        ]
        assert collect_column(warehouse.read(name), "updated_at") == [NOON, LATER]


def test_backfill_rejects_reversed_range_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="reversed"):
        incremental.backfill(
            make_raw_log(spark), warehouse, date(2024, 2, 3), date(2024, 2, 2)
        )
    assert get_table_versions(warehouse) == {}


@pytest.mark.parametrize("large", [False, True])
def test_merging_out_of_order_batches_matches_full_staging(
    spark, warehouse, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = awkward.tables(seed=3)["raw_events"]
    Random(0).shuffle(rows)
    batches = [make_raw_log(spark, *rows[offset::3]) for offset in range(3)]
    table = warehouse.dated_table(STAGED_EVENTS)

    incremental.merge_into_staging(batches[0], table, 0)
    with stopped_at(STAGED_EVENTS):
        incremental.merge_into_staging(batches[1], table, 1)
    assert_same_rows(table.read().drop("delivery"), stage_events(batches[0]))
    for batch_id in (1, 2):
        incremental.merge_into_staging(batches[batch_id], table, batch_id)
    assert_same_rows(
        table.read().drop("delivery"), stage_events(make_raw_log(spark, *rows))
    )

    versions_before = get_table_versions(warehouse)
    incremental.merge_into_staging(batches[1], table, 3)
    assert get_table_versions(warehouse) == versions_before


def test_merge_rewrites_only_partitions_with_updated_rows(spark, warehouse):
    table = warehouse.dated_table(STAGED_EVENTS)
    yesterday = NOON - DAY
    incremental.merge_into_staging(
        make_raw_log(spark, event(at=yesterday), event(ingested_at=LATER)), table, 1
    )
    files_before = set(table.read().inputFiles())
    unchanged_files = set(table.read_dates([yesterday.date()]).inputFiles())
    incremental.merge_into_staging(
        make_raw_log(spark, event("click", yesterday), event()), table, 2
    )
    assert files_before & set(table.read().inputFiles()) == unchanged_files
    assert collect_column(table.read(), "delivery") == [1, 2, 2]


def test_merge_reads_source_once(spark, warehouse):
    table = warehouse.dated_table(STAGED_EVENTS)
    rows_read = spark.sparkContext.accumulator(0)
    incremental.merge_into_staging(
        make_raw_log(spark, event(ingested_at=LATER)), table, 1
    )

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = make_raw_log(spark, event(), event("click"))
    incremental.merge_into_staging(
        source_df.mapInArrow(count_rows_read, source_df.schema), table, 2
    )
    assert (rows_read.value, collect_column(table.read(), "delivery")) == (2, [2, 2])


def test_merge_avoids_shuffling_unchanged_rows_or_all_target_keys(
    spark, warehouse, written_plans, monkeypatch
):
    table = warehouse.dated_table(STAGED_EVENTS)
    compared_row_counts = []
    original_stored_copies = incremental.stored_copies

    def spy_stored_copies(source_df, target_df):
        compared_row_counts.append(target_df.count())
        return original_stored_copies(source_df, target_df)

    monkeypatch.setattr(incremental, "stored_copies", spy_stored_copies)
    initial_df = make_raw_log(
        spark, *(event(user_id=user, ingested_at=LATER) for user in range(500))
    )
    incremental.merge_into_staging(initial_df, table, 1)
    incremental.merge_into_staging(
        make_raw_log(spark, *(event(user_id=user) for user in range(490, 510))),
        table,
        2,
    )
    assert collect_column(table.read(), "delivery", "user_id") == [1] * 490 + [2] * 20
    assert 10 <= compared_row_counts[0] < 50
    assert not any("Union" in plan and "REBALANCE" in plan for plan in written_plans)
