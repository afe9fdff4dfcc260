"""Test that skew handling distributes hot keys without changing results."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse.functions.instants import HOUR
from tallyhouse.operators import sessions
from tallyhouse.operators.running import (
    previous_value,
    running_min,
    running_sum,
    with_running_measures,
)
from tallyhouse.operators.skew import (
    MAX_BROADCAST_BYTES,
    compute_balanced_slices,
    lookup_join,
    salted_join,
)
from tallyhouse.operators.staging import clean
from tests.builders import NOON, event, make_raw_log
from tests.comparison import assert_same_rows, collect_column, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has half of the rows, and half of those share one timestamp."""
    return spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 3000) AS key",
        "timestamp_seconds(IF(id % 4 = 0, 500, id * 7 % 1000)) AS at",
    )


def max_group_size(df, *group_cols):
    return max(collect_column(df.groupBy(*group_cols).count(), "count"))


def test_hot_key_is_split_into_small_slices_despite_tied_timestamps(rows):
    assert (
        max_group_size(
            rows,
            "key",
            compute_balanced_slices(rows, ["key"], ["at", "id"]).index.alias("slice"),
        )
        < ROWS / 20
    )


def test_slicing_is_skipped_without_hot_keys(rows):
    assert compute_balanced_slices(rows, ["id"], ["at"]) is None


def test_sliced_running_measures_match_unsliced_window(rows):
    value = expr("nullif(id * 13 % 101, 5)")
    order_cols = ["at", "id"]
    measures = {
        "total": running_sum(value),
        "least": running_min(value),
        "before": previous_value(col("id")),
    }
    sliced_df = with_running_measures(
        rows,
        ["key"],
        order_cols,
        compute_balanced_slices(rows, ["key"], order_cols),
        **measures,
    )
    assert_same_rows(
        sliced_df, with_running_measures(rows, ["key"], order_cols, None, **measures)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS found")
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure, rows):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(rows, spark.range(3000).toDF("key"), ["key"])
    assert (
        max_group_size(joined_df.withColumn("task", spark_partition_id()), "task")
        < ROWS / 4
    )


def test_hot_user_visits_are_numbered_over_one_row_per_time_bucket(spark, monkeypatch):
    span_counts = []
    with_visit_no = sessions._with_visit_no

    def spy_with_visit_no(spans, gap):
        span_counts.append(spans.count())
        return with_visit_no(spans, gap)

    monkeypatch.setattr(sessions, "_with_visit_no", spy_with_visit_no)
    hourly_sessions = [
        (hour, session)
        for hour in range(40)
        for session in range(1, 200)
        if hour % (session % 9 + 1) == 0
    ]
    raw_df = make_raw_log(
        spark,
        *(
            event(at=NOON + hour * HOUR, session_id=str(session))
            for hour, session in hourly_sessions
        ),
    )
    visits_df = sessions.visits(clean(raw_df))
    assert sum(span_counts) == 40
    expected = [
        sum(hour == visit for hour, _ in hourly_sessions) for visit in range(40)
    ]
    assert collect_column(visits_df, "reported_sessions", "visit_no") == expected


@pytest.mark.parametrize(("limit", "broadcast"), [(100_000, True), (1000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure, rows, limit, broadcast
):
    configure(MAX_BROADCAST_BYTES, limit)
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(lookup_join(rows, spark.range(3000).toDF("key"), ["key"]))
    ) == broadcast
