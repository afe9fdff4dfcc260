"""DuckDB reference SQL for the ``incremental`` queries."""

from tallyhouse.queries.shared_sql import (
    AS_OF,
    KPIS,
    MODELS,
    STEP_RATIOS,
    STEP_USERS,
    daily_measures_sql,
    health_snapshot_sql,
    staged_as_of_sql,
)

_PREVIOUS_REFRESH = "TIMESTAMPTZ '2024-02-10 00:00:00+00'"

_RUNS = " UNION ALL ".join(
    f"SELECT dt, {KPIS}, {as_of} AS updated_at FROM {daily_measures_sql(staged_as_of_sql(as_of))} WHERE dt >= {as_of}::DATE - 30"
    for as_of in (
        "TIMESTAMPTZ '2024-01-20 00:00:00+00'",
        "TIMESTAMPTZ '2024-02-05 00:00:00+00'",
        AS_OF,
    )
)

UPSERT_MART_WINDOW = (
    f"FROM ({_RUNS}) QUALIFY updated_at = max(updated_at) OVER (PARTITION BY dt)"
)

REFRESH_TOUCHED_DATES = f"""{MODELS},
    touched AS (SELECT event_time::DATE FROM raw_events WHERE ingested_at > {_PREVIOUS_REFRESH})
SELECT dt, {STEP_USERS}, {STEP_RATIOS}, if(dt IN (FROM touched), 2, 1) AS written_by_run FROM all_dates
"""

INCREMENTAL_HEALTH_SNAPSHOTS = " UNION ALL ".join(
    f"FROM {health_snapshot_sql(as_of, staged_as_of_sql(as_of))}"
    for as_of in (_PREVIOUS_REFRESH, AS_OF)
)

BACKFILL_DATE_RANGE = f"""{MODELS},
    builds AS (
        SELECT *, false AS backfilled FROM {daily_measures_sql(staged_as_of_sql("TIMESTAMPTZ '2024-01-22 00:00:00+00'"))}
        UNION ALL SELECT *, true FROM all_dates
    )
SELECT dt, {KPIS}, {STEP_USERS}, rows_total, day_pass, backfilled
FROM builds WHERE backfilled = (dt BETWEEN DATE '2024-01-05' AND DATE '2024-01-18')
"""
