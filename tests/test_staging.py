"""Tests for filtering, normalisation and deduplication in the staging layer."""

import re
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.staging import (
    clean,
    dedup_key_columns,
    stage_events,
    staging_view,
)
from tallyhouse.plans.landing import land_messages, write_partitioned_log
from tallyhouse.plans.models import STAGING, publish_staging_view
from tallyhouse.plans.refresh import RefreshCycle
from tallyhouse.plans.serving import register_in_catalog
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.inputs import ParquetLog
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import append_parquet_file, event, make_df, make_raw_log, message
from tests.comparison import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)

LATER = "2024-02-11"


def test_drops_rows_with_null_user_or_name_but_keeps_invalid_names(spark):
    raw_df = make_raw_log(
        spark,
        event(user_id=None),
        event(None),
        event("  "),
        event(" VIEW "),
        event("View\t"),
    )
    assert collect_column(stage_events(raw_df), "event_name") == ["", "view", "view\t"]


def test_values_are_normalised(spark):
    dirty_event = event(
        session_id="  ", price="-0.01", platform=None, region=" МСК ", source=" "
    )
    first, second = collect_rows(
        stage_events(
            make_raw_log(spark, dirty_event, event(session_id=" Ab ", price=0))
        ),
        "event_id",
    )
    assert (first["session_id"], first["price"]) == (None, None)
    assert (first["platform"], first["region"], first["source"]) == (
        "unknown",
        "мск",
        "unknown",
    )
    assert (second["session_id"], second["price"]) == ("Ab", 0)


@pytest.mark.parametrize(
    ("one", "other", "events"),
    [
        ({"event_name": " View"}, {"event_name": "view"}, 1),
        ({"session_id": " "}, {"session_id": "no_session"}, 1),
        ({"item_id": None}, {"item_id": -1}, 1),
        ({"price": 1, "platform": "ios"}, {"price": 2, "platform": "web"}, 1),
        ({"session_id": "a"}, {"session_id": "A"}, 2),
        (
            {"event_name": "a|b", "session_id": "c"},
            {"event_name": "a", "session_id": "b|c"},
            2,
        ),
        ({}, {"event_time": "2024-02-10 12:00:00.000001"}, 2),
    ],
)
def test_dedup_key_identifies_duplicates(spark, one, other, events):
    raw_df = make_raw_log(spark, event(**one), event(**other))
    assert (
        stage_events(raw_df).count()
        == clean(raw_df).select(*dedup_key_columns()).distinct().count()
        == events
    )


def test_dedup_keeps_earliest_ingested_then_lowest_id_and_preserves_nulls(spark):
    duplicates = [
        event(event_id=1, price=1, ingested_at=LATER),
        event(event_id=3, price=3),
        event(event_id=2, price=None),
    ]
    assert collect_rows(
        stage_events(make_raw_log(spark, *duplicates)).select("event_id", "price")
    ) == [{"event_id": 2, "price": None}]


def test_staging_is_unaffected_by_row_order_and_late_duplicates(spark):
    rows = awkward.tables(seed=2)["raw_events"]
    late_duplicates = [
        row
        | {
            "event_id": row["event_id"] - 10_000,
            "ingested_at": "2025-01-01",
            "price": 5,
        }
        for row in rows
    ]
    shuffled_rows = Random(0).sample(rows + late_duplicates, 2 * len(rows))
    assert_same_rows(
        stage_events(make_raw_log(spark, *shuffled_rows)),
        stage_events(make_raw_log(spark, *rows)),
    )


def test_published_view_matches_staging_operator(spark, awkward_dir):
    log = Dataset(spark, awkward_dir).log()
    assert_same_rows(publish_staging_view(log), staging_view(log.read()))


def test_view_includes_files_added_after_publishing(spark, tmp_path):
    publish_staging_view(
        ParquetLog(
            spark,
            append_parquet_file(
                tmp_path, "raw_events", [event(price=1, ingested_at=LATER)]
            ),
        )
    )
    assert collect_column(spark.table(STAGING), "price") == [1]
    append_parquet_file(
        tmp_path, "raw_events", [event(price=2), event("click", price=3)]
    )
    assert collect_column(spark.table(STAGING), "price") == [2, 3]


def test_view_uses_declared_schema_regardless_of_file_schema(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path))
    assert_same_rows(publish_staging_view(log), staging_view(log.read()))
    naive_timestamp = datetime(2024, 2, 10, 1)
    pq.write_table(
        pa.table(
            {"event_time": [naive_timestamp], "user_id": [1], "event_name": ["view"]}
        ),
        tmp_path / "a.parquet",
    )
    assert collect_column(spark.table(STAGING), "event_date") == [date(2024, 2, 10)]
    assert_same_rows(spark.table(STAGING), staging_view(log.read()))


def test_view_reflects_warehouse_log_writes_from_any_spark_session(
    spark, warehouse, tmp_path
):
    assert publish_staging_view(warehouse.raw_log).isEmpty()
    other_writer = Warehouse(spark.newSession(), warehouse.root)
    other_writer.raw_log.start_from(
        append_parquet_file(tmp_path, "raw_events", [event(user_id=1)])
    )
    for user_id in (2, 3):
        land_messages(
            make_df(
                other_writer.spark, "producer_rows", [message(user_id, user_id=user_id)]
            ),
            other_writer,
        )
    assert collect_column(spark.table(STAGING), "user_id") == [1, 2, 3]
    write_partitioned_log(make_raw_log(spark, event(user_id=4)), warehouse)
    assert collect_column(spark.table(STAGING), "user_id") == [4]


def test_warehouse_log_staging_colocates_events_by_visit(
    spark, warehouse, written_plans
):
    raw_df = make_raw_log(spark, *awkward.tables(seed=2)["raw_events"])
    write_partitioned_log(raw_df, warehouse)
    register_in_catalog(warehouse.raw_log, warehouse, "by_visit")
    for staged_df in (
        spark.table(f"by_visit.{STAGING}"),
        staging_view(warehouse.raw_log.read(), by_visit=True),
    ):
        leading_shuffle_keys = re.findall(
            r"hashpartitioning\((\w+)", get_physical_plan(staged_df)
        )
        assert leading_shuffle_keys == ["user_id"]
        assert_same_rows(staged_df, staging_view(raw_df))

    RefreshCycle(warehouse.raw_log, warehouse).take_census()
    assert "hashpartitioning(user_id" in "".join(written_plans)
