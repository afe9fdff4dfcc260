"""Tests for the ML models: holdout accuracy, absence of data leakage, and detection of injected faults."""

import json
from datetime import date
from math import isfinite
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tallyhouse.domain import PLATFORMS, REGIONS
from tallyhouse.functions.instants import DAY, HOUR, SECOND, timestamp_literal, utc
from tallyhouse.operators.propensity import score_users
from tallyhouse.operators.root_cause import ALL_TRAFFIC, explain_error_spikes
from tallyhouse.operators.staging import clean, stage_events
from tallyhouse.operators.volume_forecast import forecast_volumes, detect_volume_drops
from tallyhouse.queries import diagnostics, estimates, monitoring
from tallyhouse.queries.dataset import Dataset
from tallyhouse.queries.shared_sql import STAGED
from tests.builders import event, make_raw_log
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_rows,
)

CUTOFF = utc("2024-02-03")

HOURLY_VOLUMES_SQL = f"""{STAGED}, hours AS (
    SELECT platform, hour_start, count(event_id) AS actual
    FROM unnest(['web', 'ios', 'android']) p(platform)
    JOIN range(TIMESTAMPTZ '2024-01-06', TIMESTAMPTZ '2024-02-10', INTERVAL 1 HOUR) h(hour_start) ON true
    LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM staged) USING (platform, hour_start)
    GROUP BY ALL)
SELECT *, avg(actual) FILTER (hour_start < '2024-02-03') OVER (PARTITION BY platform, hour(hour_start)) AS usual
FROM hours QUALIFY hour_start >= '2024-02-03'"""

KNOWN_USERS_SQL = f"""{STAGED}
SELECT user_id, count(*) FILTER (event_name = 'purchase' AND event_date < '2024-02-03') AS past_orders,
       bool_or(event_name = 'purchase' AND event_date BETWEEN '2024-02-03' AND '2024-02-09') AS purchased
FROM staged GROUP BY user_id HAVING min(event_date) < '2024-02-03'"""


def read_events_before_cutoff(spark, data_dir):
    return (
        Dataset(spark, data_dir)
        .cleaned()
        .where(col("event_time") < timestamp_literal(CUTOFF))
    )


def mean_absolute_error(rows, forecast_col):
    return np.mean([abs(row[forecast_col] - row["actual"]) for row in rows])


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_every_hour_has_exact_count_and_finite_non_negative_forecast(spark, any_dir):
    forecast_df = estimates.hourly_volume_forecast(spark, any_dir)
    assert_matches_sql(
        forecast_df.drop("expected"),
        any_dir,
        f"SELECT * EXCLUDE usual FROM ({HOURLY_VOLUMES_SQL})",
    )
    assert all(
        isfinite(row["expected"]) and row["expected"] >= 0
        for row in collect_rows(forecast_df)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_forecast_outperforms_hourly_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_rows = collect_rows(estimates.hourly_volume_forecast(spark, data_dir))
    assert mean_absolute_error(forecast_rows, "expected") < mean_absolute_error(
        fetch_sql_rows(data_dir, HOURLY_VOLUMES_SQL), "usual"
    )


def test_forecast_does_not_use_holdout_data(spark, medium_dir):
    train_only_forecast_df = forecast_volumes(
        read_events_before_cutoff(spark, medium_dir), CUTOFF.date()
    ).drop("usual_error")
    assert_same_rows(
        train_only_forecast_df.drop("actual"),
        estimates.hourly_volume_forecast(spark, medium_dir).drop("actual"),
    )


def test_detects_partial_hour_platform_outage(spark, large_dir):
    cleaned_df = Dataset(spark, large_dir).cleaned()
    outage_start = utc("2024-02-08 15:00")
    in_outage = (col("platform") == "ios") & col("event_time").between(
        timestamp_literal(outage_start), timestamp_literal(outage_start + 0.9 * HOUR)
    )
    baseline_df = estimates.partial_outages(spark, large_dir).select(
        "platform", "hour_start"
    )
    detected_df = detect_volume_drops(
        forecast_volumes(cleaned_df.where(~in_outage), CUTOFF.date())
    ).select("platform", "hour_start")
    assert collect_rows(detected_df.subtract(baseline_df)) == [
        {"platform": "ios", "hour_start": outage_start}
    ]
    assert baseline_df.count() < 0.03 * 504


@pytest.mark.parametrize("hours", [24, 72, 168])
def test_detects_sustained_outage(spark, large_dir, hours):
    in_outage = col("event_time").between(
        timestamp_literal(CUTOFF), timestamp_literal(CUTOFF + hours * HOUR)
    )
    is_dropped = (
        in_outage
        & (col("platform") == "ios")
        & (pmod(xxhash64("event_time"), lit(10)) > 0)
    )
    forecast_df = forecast_volumes(
        Dataset(spark, large_dir).cleaned().where(~is_dropped), CUTOFF.date()
    )
    is_evaluated = expr("platform = 'ios' AND expected >= 10") & (
        col("hour_start") < timestamp_literal(CUTOFF + hours * HOUR)
    )
    assert (
        detect_volume_drops(forecast_df).where(is_evaluated).count()
        >= 0.95 * forecast_df.where(is_evaluated).count()
        > hours / 2
    )


def test_every_known_user_gets_a_probability(spark, any_dir):
    scored_df = estimates.purchase_propensity(spark, any_dir)
    assert_matches_sql(scored_df.drop("score"), any_dir, KNOWN_USERS_SQL)
    assert all(0 <= row["score"] <= 1 for row in collect_rows(scored_df))


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_scores_outperform_past_orders_baseline_and_approximate_purchase_rate(
    spark, request, tables
):
    users = pd.DataFrame(
        collect_rows(
            estimates.purchase_propensity(spark, request.getfixturevalue(tables))
        )
    )
    assert roc_auc(users.score, users.purchased) > roc_auc(
        users.past_orders, users.purchased
    )
    assert 0.5 < users.score.mean() / users.purchased.mean() < 2


def test_scores_are_independent_of_holdout_data_and_partitioning(
    spark, configure, medium_dir
):
    scores = collect_rows(
        estimates.purchase_propensity(spark, medium_dir).drop("purchased"), "user_id"
    )
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.enabled", False)
    assert (
        collect_rows(
            score_users(read_events_before_cutoff(spark, medium_dir), CUTOFF).drop(
                "purchased"
            ),
            "user_id",
        )
        == scores
    )


def test_scores_fall_back_to_base_rate_without_positive_labels(spark):
    raw_df = make_raw_log(
        spark, *(event(at=CUTOFF - 10 * DAY, user_id=user_id) for user_id in range(8))
    )
    assert [
        row["score"] for row in collect_rows(score_users(clean(raw_df), CUTOFF))
    ] == pytest.approx([0.1] * 8)


def make_events_with_null_spike(is_affected):
    """Generate eight days of events with a 1% null rate in `source`, rising to 50% for affected rows on the last day."""
    rng, rows = Random(0), []
    for i in range(12_000):
        event_time = CUTOFF + i % 8 * DAY + rng.randrange(86_400) * SECOND
        app = {
            "build": rng.choice([1, 2]),
            "os": {"kernel": {"patch": rng.choice("xy")}},
        }
        fields = {
            "app": app,
            "trace": i,
            "version": rng.choice([2.5, 3.5]),
            "tags": rng.sample("abc", 1),
        }
        payload = rng.choice([None, "[1]", *[json.dumps(fields)] * 4])
        row = event(
            at=event_time,
            user_id=i,
            platform=rng.choice(PLATFORMS),
            region=rng.choice(REGIONS),
        )
        row["payload"] = payload
        is_source_null = rng.random() < (
            0.5 if i % 8 == 7 and is_affected(row) else 0.01
        )
        rows.append(row | {"source": None if is_source_null else "ads"})
    return rows


def has(row, substring):
    return substring in (row["payload"] or "")


FAULTS = {
    "platform=ios and region=spb": lambda row: (row["platform"], row["region"])
    == ("ios", "spb"),
    "hours=06-09": lambda row: 6 <= row["event_time"].hour < 9,
    "platform=web and payload.app.build=2": lambda row: row["platform"] == "web"
    and has(row, '"build": 2'),
    "payload.app.os.kernel.patch=x": lambda row: has(row, '"x"'),
    "payload.version=2.5": lambda row: has(row, "2.5"),
    "payload.app.build=1 and payload.tags[]=c": lambda row: has(row, '"build": 1')
    and has(row, '"c"'),
    ALL_TRAFFIC: lambda row: True,
}


@pytest.mark.parametrize("segment", FAULTS)
def test_injected_fault_is_top_ranked_root_cause(spark, segment):
    rows = make_events_with_null_spike(FAULTS[segment])
    staged_df = stage_events(make_raw_log(spark, *rows), "payload")
    [top_cause] = collect_rows(
        explain_error_spikes(staged_df).where(
            (col("dt") == date(2024, 2, 10)) & (col("place") == 1)
        )
    )
    assert (top_cause["rule_name"], top_cause["segment"]) == ("unknown_source", segment)
    sources = [row["source"] for row in rows[7::8] if FAULTS[segment](row)]
    assert (top_cause["segment_rows"], top_cause["segment_cnt"]) == (
        len(sources),
        sources.count(None),
    )


def test_persistently_dirty_segment_is_not_reported_as_root_cause(spark):
    rows = make_events_with_null_spike(FAULTS["hours=06-09"])
    rows = [
        row | {"platform": "tv", "source": None} if row["user_id"] % 37 == 0 else row
        for row in rows
    ]
    assert [
        row["segment"]
        for row in collect_rows(
            explain_error_spikes(stage_events(make_raw_log(spark, *rows), "payload"))
        )
    ] == ["hours=06-09"]


def test_explained_spikes_match_rate_alerts(spark, any_dir):
    root_causes_df = diagnostics.dq_root_cause_segments(spark, any_dir).where(
        "place = 1"
    )
    alerts_df = monitoring.dq_rate_alerts(spark, any_dir)
    assert_same_rows(
        root_causes_df.select("dt", "rule_name"), alerts_df.select("dt", "rule_name")
    )
