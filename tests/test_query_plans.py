"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tallyhouse.functions.instants import DateFilter
from tallyhouse.operators import sessions
from tallyhouse.operators.health import health_snapshot
from tallyhouse.operators.shopping import ordered_funnel
from tallyhouse.plans import landing, models
from tallyhouse.queries.dataset import AS_OF, Dataset
from tests.comparison import get_physical_plan


def parse_plan_operators(plan):
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_shuffles_once_and_drops_duplicates_before_shuffle(spark, small_dir):
    operators = parse_plan_operators(
        get_physical_plan(Dataset(spark, small_dir).staged())
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_date_filter_is_pushed_down_to_every_scan_and_payload_is_pruned(
    spark, small_dir
):
    for name in models.DAILY_MODELS:
        plan = get_physical_plan(
            models.compute_daily_model(
                name, Dataset(spark, small_dir).raw(), DateFilter.window(AS_OF), AS_OF
            )
        )
        pushed_filters = re.findall("PushedFilters: .*", plan)
        assert pushed_filters and all(
            "GreaterThanOrEqual(event_time" in filters for filters in pushed_filters
        )
        assert "payload" not in plan


def test_date_partitioned_log_uses_partition_pruning(spark, warehouse, small_dir):
    landing.write_partitioned_log(Dataset(spark, small_dir).raw(), warehouse)
    plan = get_physical_plan(
        models.compute_daily_model(
            models.QUALITY,
            warehouse.raw_log.read(),
            DateFilter.of([date(2024, 2, 1)]),
            AS_OF,
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-02-01", plan)


def test_funnel_plan_has_no_sort(spark, small_dir):
    assert "Sort" not in parse_plan_operators(
        get_physical_plan(
            models.daily_facts(Dataset(spark, small_dir).cleaned(), [models.FUNNEL])
        )
    )


def test_combined_daily_models_deduplicate_once(spark, small_dir):
    operators = parse_plan_operators(
        get_physical_plan(models.daily_facts(Dataset(spark, small_dir).cleaned()))
    )
    assert (
        operators.count("Window"),
        operators.count("Scan"),
        operators.count("Expand"),
    ) == (1, 3, 0)


@pytest.mark.parametrize(
    "operator", [sessions.timelines, sessions.reported_sessions, sessions.visits]
)
def test_user_and_session_reports_reuse_staging_shuffle(spark, small_dir, operator):
    assert (
        parse_plan_operators(
            get_physical_plan(operator(Dataset(spark, small_dir).cleaned()))
        ).count("Exchange")
        == 1
    )


def test_health_snapshot_scans_log_once(spark, small_dir):
    assert (
        parse_plan_operators(
            get_physical_plan(
                health_snapshot(Dataset(spark, small_dir).cleaned(), AS_OF)
            )
        ).count("Scan")
        == 1
    )


def test_ordered_funnel_scans_log_twice(spark, small_dir, written_plans):
    plans = [
        get_physical_plan(ordered_funnel(Dataset(spark, small_dir).cleaned())),
        *written_plans,
    ]
    assert "".join(plans).count("raw_events.parquet") == 2
