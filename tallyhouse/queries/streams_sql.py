"""DuckDB SQL equivalents of the final results of the queries in ``streams``."""

from tallyhouse.queries.landing_sql import EVENT_FIELDS, LINES
from tallyhouse.queries.shared_sql import (
    AFTER_LANDING,
    INVALID_NAMES,
    KPIS,
    MODELS,
    ORDERS,
    STAGED,
    STEP_USERS,
    VALID_NAMES,
    daily_measures_sql,
    staging_ctes,
)

STREAM_REFRESH_MARTS = f"""{MODELS}
SELECT dt, {KPIS}, {STEP_USERS}, rows_total, invalid_event_name_cnt, day_pass FROM windowed
"""

STREAM_FILES_TO_METRICS = f"""{LINES},
    log AS (
        SELECT [0, event_id] AS event_id, {EVENT_FIELDS}, ingested_at FROM raw_events
        UNION ALL SELECT [1, line_id], {EVENT_FIELDS}, ingested_at FROM lines WHERE reason IS NULL
    ),
    {staging_ctes("log")}
SELECT dt, {KPIS} FROM {daily_measures_sql()} WHERE dt >= {AFTER_LANDING}::DATE - 30
"""

STREAM_EVENT_RATE = f"""{STAGED}
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS event_cnt, {ORDERS} AS orders,
       {INVALID_NAMES} AS invalid_event_name_cnt
FROM (SELECT event_name, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
      FROM staged)
GROUP BY window_start
"""

STREAM_DQ_ALERTS = f"""WITH
    hours AS (
        SELECT coalesce(nullif(lower(trim(platform, ' ')), ''), 'unknown') AS platform,
               date_trunc('hour', ingested_at) AS hour_start, count(*) AS row_count,
               count(*) FILTER (lower(trim(event_name, ' ')) NOT IN {VALID_NAMES}) AS invalid_event_name_cnt
        FROM raw_events GROUP BY 1, 2
    )
SELECT platform, hour_start, lag(hour_start) OVER history AS previous_hour, row_count, invalid_event_name_cnt
FROM hours WINDOW history AS (PARTITION BY platform ORDER BY hour_start)
QUALIFY invalid_event_name_cnt > 0 AND lag(invalid_event_name_cnt) OVER history = 0
"""
