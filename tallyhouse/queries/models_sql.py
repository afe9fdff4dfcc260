"""DuckDB reference SQL for the ``models`` queries."""

from tallyhouse.queries.data_tests_sql import DATA_TEST_SUITE
from tallyhouse.queries.shared_sql import (
    AS_OF,
    COUNTERS,
    KPIS,
    MODELS,
    STAGED,
    STAGED_COLUMNS,
    STEP_RATIOS,
    STEP_USERS,
    daily_measures_sql,
    health_snapshot_sql,
    staged_as_of_sql,
)

STG_EVENTS = f"{STAGED} SELECT {STAGED_COLUMNS} FROM staged"

MART_DAILY_METRICS = f"{MODELS} SELECT dt, {KPIS}, {AS_OF} AS updated_at FROM windowed"

MART_FUNNEL_DAILY = f"{MODELS} SELECT dt, {STEP_USERS}, {STEP_RATIOS}, {AS_OF} AS updated_at FROM windowed"

DQ_DAILY = f"{MODELS} SELECT dt, rows_total, {COUNTERS}, day_pass, {AS_OF} AS updated_at FROM windowed ORDER BY dt"

DQ_STATUS_SNAPSHOTS = f"{MODELS} FROM snapshots"

REFRESH_CYCLE = f"""{MODELS},
    dated (relation, day) AS (
        SELECT 'raw_events', event_time::DATE FROM raw_events
        UNION ALL SELECT 'stg_events', event_date FROM staged
        UNION ALL SELECT unnest(['mart_daily_metrics', 'mart_funnel_daily', 'dq_daily']), dt FROM windowed
        UNION ALL SELECT 'dq_status_snapshots', check_ts::DATE FROM snapshots
    ),
    tested AS (
        SELECT table_name AS relation, count(*) AS tests_run, count(*) FILTER (status = 'fail') AS tests_failed
        FROM ({DATA_TEST_SUITE}) GROUP BY ALL
    )
SELECT relation,
       CASE relation WHEN 'raw_events' THEN 'source' WHEN 'stg_events' THEN 'view'
                     WHEN 'dq_status_snapshots' THEN 'incremental' ELSE 'table' END AS kind,
       count(day) AS row_count, min(day) AS first_date, max(day) AS last_date, tests_run, tests_failed
FROM tested LEFT JOIN dated USING (relation) GROUP BY ALL
"""

SCHEDULED_REFRESH_RESTART = " UNION ALL ".join(
    f"""
    FROM {health_snapshot_sql(as_of, staged_as_of_sql(as_of))} POSITIONAL JOIN (
        SELECT count(*) AS mart_days, min(dt) AS first_dt,
               coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0) AS revenue
        FROM {daily_measures_sql(staged_as_of_sql(as_of))} WHERE dt >= {as_of}::DATE - 30
    )"""
    for as_of in (
        "TIMESTAMPTZ '2024-02-09 23:55:00+00'",
        "TIMESTAMPTZ '2024-02-10 00:00:00+00'",
        AS_OF,
    )
)
