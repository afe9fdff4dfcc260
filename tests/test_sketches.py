"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallyhouse.functions.instants import DateFilter
from tallyhouse.operators import sketches
from tallyhouse.plans.monitoring import store_user_sketches
from tallyhouse.queries import estimates, streams
from tallyhouse.queries.shared_sql import STAGED
from tests.builders import event, make_raw_log
from tests.comparison import (
    assert_matches_sql,
    collect_column,
    fetch_sql_rows,
    collect_rows,
)


def assert_counts_close(estimated_df, exact_rows, *keys):
    """Assert that groups match and each estimate is within 5% or 2 of the exact count, and 0 iff that count is 0."""
    estimates_by_key = {
        tuple(row[key] for key in keys): row for row in collect_rows(estimated_df)
    }
    assert len(estimates_by_key) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates_by_key[tuple(row.pop(key) for key in keys)]
        for name, count in row.items():
            assert estimate[name] == pytest.approx(count, rel=0.05, abs=2)
            assert (estimate[name] == 0) == (count == 0)


def test_approx_funnel_is_within_tolerance(spark, any_dir):
    exact_sql = f"""{STAGED}
        SELECT event_date AS dt, platform, count(DISTINCT user_id) AS dau,
               count(DISTINCT user_id) FILTER (event_name = 'view') AS users_view,
               count(DISTINCT user_id) FILTER (event_name = 'click') AS users_click,
               count(DISTINCT user_id) FILTER (event_name = 'add_to_cart') AS users_cart,
               count(DISTINCT user_id) FILTER (event_name = 'purchase') AS users_purchase
        FROM staged GROUP BY dt, ROLLUP (platform)"""
    assert_counts_close(
        estimates.approx_funnel_daily(spark, any_dir),
        fetch_sql_rows(any_dir, exact_sql),
        "dt",
        "platform",
    )


def test_approx_rolling_users_are_within_tolerance(spark, any_dir):
    exact_sql = f"""{STAGED}
        SELECT dt, count(DISTINCT user_id) FILTER (event_date = dt) AS dau,
               count(DISTINCT user_id) FILTER (event_date > dt - 7) AS wau,
               count(DISTINCT user_id) FILTER (event_date > dt - 30) AS mau, count(DISTINCT user_id) AS users_to_date
        FROM (SELECT DISTINCT event_date AS dt FROM staged) JOIN staged ON event_date <= dt GROUP BY dt"""
    assert_counts_close(
        estimates.approx_rolling_users(spark, any_dir),
        fetch_sql_rows(any_dir, exact_sql),
        "dt",
    )


def test_streaming_kpis_have_approx_distinct_counts_and_exact_totals(spark, any_dir):
    kpis_df = streams.stream_daily_kpis_approx(spark, any_dir)
    distinct_counts_sql = (
        "count(DISTINCT user_id) AS dau, count(DISTINCT session_id) AS sessions"
    )
    totals_sql = """count(*) AS row_count, count(*) FILTER (event_name = 'purchase') AS purchase_rows,
        coalesce(sum(price) FILTER (event_name = 'purchase'), 0) AS purchase_amount"""
    daily_sql_template = (
        STAGED + " SELECT event_date AS dt, %s FROM cleaned GROUP BY dt"
    )
    assert_counts_close(
        kpis_df, fetch_sql_rows(any_dir, daily_sql_template % distinct_counts_sql), "dt"
    )
    assert_matches_sql(
        kpis_df.drop("dau", "sessions"), any_dir, daily_sql_template % totals_sql
    )


def test_million_user_sketch_is_compact_and_accurate(spark):
    cleaned_df = spark.range(2_000_000).selectExpr(
        "id % 1000000 AS user_id", "DATE'2024-02-10' AS event_date"
    )
    [row] = collect_rows(
        sketches.daily_user_sketches(cleaned_df).selectExpr(
            "users", "hll_sketch_estimate(users) AS dau"
        )
    )
    assert len(row["users"]) < 17_000
    assert row["dau"] == pytest.approx(1_000_000, rel=0.03)


def test_stored_sketches_refresh_by_date_and_support_range_queries(spark, warehouse):
    events = [
        event(at=f"2024-02-0{day}", user_id=user_id)
        for day in (1, 2, 3)
        for user_id in (0, day)
    ]
    store_user_sketches(make_raw_log(spark, *events), warehouse)
    refresh_date = date(2024, 2, 2)
    recent_df = make_raw_log(spark, *events[2:], event(at="2024-02-02", user_id=9))
    table = store_user_sketches(recent_df, warehouse, DateFilter.of([refresh_date]))
    assert collect_column(
        sketches.estimate_distinct_users(table.read(), DateFilter(last=refresh_date)),
        "users",
    ) == [4]


def test_latency_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    sql = """SELECT coalesce(nullif(lower(trim(platform, ' ')), ''), 'unknown') AS name,
                    list_sort(list(epoch_us(ingested_at) - epoch_us(event_time))) AS delays
             FROM raw_events GROUP BY ROLLUP (name) HAVING count(*) > 0"""
    delays_by_platform = {
        row["name"]: row["delays"] for row in fetch_sql_rows(any_dir, sql)
    }
    quantiles = collect_rows(estimates.approx_latency_quantiles(spark, any_dir))
    assert len(quantiles) == 5 * len(delays_by_platform)
    for row in quantiles:
        delays = delays_by_platform[row["platform"]]
        quantile = row["pct"] / 100
        lower_rank = bisect_left(delays, row["delay_us"])
        upper_rank = bisect_right(delays, row["delay_us"])
        assert row["row_count"] == len(delays) and lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.002) * len(delays) + 1
        assert upper_rank >= (quantile - 0.002) * len(delays) - 1


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, any_dir):
    keys_sql = "SELECT user_id::TEXT AS user_id, session_id, item_id::TEXT AS item_id FROM raw_events"
    count_rows = fetch_sql_rows(
        any_dir,
        f"SELECT name, value, count(*) AS n FROM (UNPIVOT ({keys_sql}) ON COLUMNS(*)) GROUP BY ALL",
    )
    exact_counts = {(row["name"], row["value"]): row["n"] for row in count_rows}
    total_rows = len(fetch_sql_rows(any_dir, keys_sql))

    estimated_counts = {
        (name, value): count
        for name, value, count in estimates.approx_heavy_keys(spark, any_dir).collect()
    }
    assert set(estimated_counts) >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    }
    for key, count in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.0025 * total_rows
            and abs(count - exact_counts[key]) <= 0.0025 * total_rows
        )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    keys_df = spark.range(1_000_000, numPartitions=50).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 402 = 1 THEN -2 WHEN id % 3 = 0 THEN NULL ELSE id END AS user_id"
    )
    [heavy_hitter] = collect_rows(sketches.find_heavy_hitters(keys_df, ["user_id"]))
    assert (heavy_hitter["key_value"], heavy_hitter["estimated_rows"]) == (
        "-1",
        pytest.approx(5000, abs=2500),
    )
