"""Tests for the daily models and health snapshot, using inputs whose results can be verified by hand."""

from decimal import Decimal

import pytest

from tallyhouse.functions.instants import DAY, MINUTE, DateFilter
from tallyhouse.operators.conformance import segment_null_rates
from tallyhouse.operators.health import recent_health_snapshot, health_snapshot
from tallyhouse.operators.staging import clean
from tallyhouse.plans import models
from tallyhouse.plans.models import DAILY_MODELS, FUNNEL, MARTS, METRICS, QUALITY
from tallyhouse.queries.dataset import Dataset
from tests.awkward import MICROSECOND
from tests.builders import NOON, event, make_raw_log
from tests.comparison import assert_same_rows, collect_column, collect_rows


def compute_single_day_row(spark, model, *events):
    [row] = collect_rows(
        models.compute_daily_model(
            model, make_raw_log(spark, *events), DateFilter(), NOON
        )
    )
    return row


def compute_health_row(spark, *events, error_window=None):
    cleaned_df = clean(make_raw_log(spark, *events))
    [row] = collect_rows(
        recent_health_snapshot(cleaned_df, NOON, error_window)
        if error_window
        else health_snapshot(cleaned_df, NOON)
    )
    return row


def test_orders_include_unpriced_purchases_and_exclude_duplicates(spark):
    metrics = compute_single_day_row(
        spark,
        METRICS,
        event("purchase", price="10.50"),
        event("purchase", price=99),
        event("purchase", session_id="t", price=-1),
        event("junk", user_id=2, session_id="u", price=7),
    )
    assert (metrics["dau"], metrics["sessions"], metrics["orders"]) == (2, 3, 2)
    assert (metrics["revenue"], metrics["conversion_rate"]) == (
        Decimal("10.50"),
        Decimal("0.666667"),
    )


@pytest.mark.parametrize(
    ("kept", "dropped", "sessions"), [(None, "no_session", 0), ("no_session", None, 1)]
)
def test_session_count_uses_retained_row_when_null_and_sentinel_ids_collide(
    spark, kept, dropped, sessions
):
    assert (
        compute_single_day_row(
            spark, METRICS, event(session_id=kept), event(session_id=dropped)
        )["sessions"]
        == sessions
    )


def test_funnel_steps_are_independent(spark):
    clicks = [event("click", user_id=user_id) for user_id in (2, 3)]
    funnel = compute_single_day_row(
        spark, FUNNEL, event("view"), *clicks, event("purchase")
    )
    assert (
        funnel["view_to_click"],
        funnel["click_to_cart"],
        funnel["cart_to_purchase"],
    ) == (2, 0, 0)
    assert funnel["users_purchase"] == 1


def test_only_invalid_event_names_fail_daily_quality_check(spark):
    quality = compute_single_day_row(
        spark, QUALITY, event("purchase", price=-5, platform=""), event(platform="tv")
    )
    assert (quality["purchase_without_price_cnt"], quality["negative_price_cnt"]) == (
        1,
        0,
    )
    assert (quality["unknown_platform_cnt"], quality["day_pass"]) == (1, True)
    assert not compute_single_day_row(spark, QUALITY, event(""))["day_pass"]


@pytest.mark.parametrize("names", [MARTS, tuple(DAILY_MODELS)])
def test_combined_build_matches_individual_models(spark, warehouse, awkward_dir, names):
    raw_df = Dataset(spark, awkward_dir).raw()
    models.build(raw_df, warehouse, DateFilter(), NOON, names=names)
    for name in names:
        assert_same_rows(
            warehouse.read(name),
            models.compute_daily_model(name, raw_df, DateFilter(), NOON),
        )


def test_revenue_overflow_fails_build_and_preserves_existing_table(spark, warehouse):
    models.build(
        make_raw_log(spark, event("purchase", price=1)), warehouse, DateFilter(), NOON
    )
    overflow_df = make_raw_log(
        spark,
        *(
            event("purchase", item_id=item_id, price="9999999999.99")
            for item_id in range(101)
        )
    )
    with pytest.raises(Exception, match="too large"):
        models.build(overflow_df, warehouse, DateFilter(), NOON)
    assert collect_column(warehouse.read(METRICS), "revenue") == [1]


def test_snapshot_freshness_requires_event_within_ten_minutes(spark):
    assert compute_health_row(spark, event(at=NOON - 10 * MINUTE))["overall_pass"]
    assert not compute_health_row(spark, event(at=NOON - 10 * MINUTE - MICROSECOND))[
        "overall_pass"
    ]


def test_old_error_fails_snapshot_unless_outside_error_window(spark):
    events = (event(), event("junk", at="2020-01-01"))
    assert not compute_health_row(spark, *events)["overall_pass"]
    assert compute_health_row(spark, *events, error_window=30 * MINUTE)["overall_pass"]


def test_recent_snapshot_ignores_future_events_for_errors_and_freshness(spark):
    future_event_time = {"at": NOON + DAY, "ingested_at": NOON - 2 * DAY}
    future_ingestion = {"ingested_at": NOON + MICROSECOND}
    for fields in (future_event_time, future_ingestion):
        assert compute_health_row(
            spark, event(), event("junk", **fields), error_window=10 * MINUTE
        )["overall_pass"]
        assert not compute_health_row(spark, event(**fields), error_window=10 * MINUTE)[
            "overall_pass"
        ]


@pytest.mark.parametrize("dirty_rate", [-0.01, 1.01, float("nan")])
def test_dirty_rate_must_be_between_zero_and_one(spark, dirty_rate):
    with pytest.raises(ValueError, match="from 0 to 1"):
        segment_null_rates(make_raw_log(spark), dirty_rate)
