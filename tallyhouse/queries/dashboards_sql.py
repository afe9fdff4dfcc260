"""DuckDB reference SQL for the ``dashboards`` queries."""

from tallyhouse.queries.shared_sql import (
    AS_OF,
    COUNTERS,
    KPIS,
    MODELS,
    ORDERS,
    REVENUE,
    STAGED,
    STEP_RATIOS,
    STEP_USERS,
    ratio,
)

_METRICS = f"""{MODELS},
    metrics AS (
        FROM (SELECT dt, COLUMNS(* EXCLUDE dt)::DECIMAL(24, 6) FROM (SELECT dt, {KPIS} FROM windowed))
        UNPIVOT (metric_value FOR metric IN ({KPIS}))
    )"""

PRODUCT_OVERVIEW_TABLE = f"""{MODELS}
SELECT dt, {KPIS}, {STEP_USERS}, {STEP_RATIOS}, day_pass, dt < {AS_OF}::DATE AS day_closed FROM windowed
"""

KPI_LATEST_DAY = f"""{_METRICS}
SELECT day.metric, day.dt, day.metric_value, eve.metric_value AS previous_value,
       day.metric_value - eve.metric_value AS delta
FROM metrics AS day LEFT JOIN metrics AS eve ON eve.metric = day.metric AND eve.dt = day.dt - 1
WHERE day.dt = (SELECT max(dt) FROM windowed WHERE dt <= {AS_OF}::DATE)
"""

KPI_TREND_LONG = f"""{_METRICS},
    grid AS (SELECT {AS_OF}::DATE - range::INT AS dt, unnest(string_split('{KPIS}', ', ')) AS metric FROM range(31)),
    series AS (
        SELECT dt, metric, coalesce(metric_value, 0) AS metric_value FROM grid LEFT JOIN metrics USING (dt, metric)
    )
SELECT *, if(count(*) OVER week = 7, {ratio("sum(metric_value) OVER week * 1000000", "7000000")}, NULL) AS avg_7d
FROM series WINDOW week AS (PARTITION BY metric ORDER BY dt ROWS 6 PRECEDING)
"""

KPI_BY_SEGMENT = f"""{STAGED}
SELECT event_date AS dt, dimension, segment, count(DISTINCT user_id) AS dau, count(DISTINCT session_id) AS sessions,
       {ORDERS} AS orders, {REVENUE} AS revenue, {ratio("orders", "sessions")} AS conversion_rate
FROM (SELECT *, unnest(['platform', 'region', 'source', 'all']) AS dimension,
             unnest([platform, region, source, 'all']) AS segment FROM staged)
WHERE event_date >= {AS_OF}::DATE - 30 GROUP BY event_date, dimension, segment
"""

FUNNEL_STEPS_LONG = f"""{MODELS},
    steps AS (
        SELECT dt, unnest([1, 2, 3, 4]) AS step_no, unnest(['view', 'click', 'add_to_cart', 'purchase']) AS step,
               unnest([{STEP_USERS}]) AS users
        FROM windowed
    )
SELECT *, if(step_no > 1, {ratio("users", "lag(users) OVER funnel")}, NULL) AS share_of_previous,
       {ratio("users", "first(users) OVER funnel")} AS share_of_first
FROM steps WINDOW funnel AS (PARTITION BY dt ORDER BY step_no)
"""

DQ_STATUS_CARDS = f"""{MODELS}
SELECT check_ts, events_last_10m, overall_pass, day.*
FROM (FROM snapshots ORDER BY check_ts DESC LIMIT 1) POSITIONAL JOIN (
    SELECT dt, rows_total, {COUNTERS}, day_pass FROM windowed WHERE dt <= {AS_OF}::DATE ORDER BY dt DESC LIMIT 1
) AS day
"""

DQ_ERRORS_LONG = f"""{MODELS},
    errors AS (
        SELECT dt, rows_total, counter[:-5] AS rule_name, cnt FROM windowed UNPIVOT (cnt FOR counter IN ({COUNTERS}))
    )
SELECT day.dt, day.rule_name, day.cnt, {ratio("day.cnt", "day.rows_total")} AS rate, day.cnt - eve.cnt AS cnt_change
FROM errors AS day LEFT JOIN errors AS eve ON eve.rule_name = day.rule_name AND eve.dt = day.dt - 1
"""

SNAPSHOTS_LAST5 = f"""{MODELS}
SELECT *, (row_number() OVER (ORDER BY check_ts DESC))::INT AS recency FROM snapshots QUALIFY recency <= 5
"""

TABLE_ROW_COUNTS = f"""{MODELS}
SELECT 'raw_events' AS relation, count(*) AS row_count, min(event_time)::DATE AS first_date,
       max(event_time)::DATE AS last_date
FROM raw_events
UNION ALL
SELECT unnest(['mart_daily_metrics', 'mart_funnel_daily', 'dq_daily']), count(*), min(dt), max(dt) FROM windowed
"""
