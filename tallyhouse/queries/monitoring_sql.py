"""DuckDB reference SQL for the ``monitoring`` queries."""

from tallyhouse.queries.shared_sql import (
    AS_OF,
    COUNTERS,
    INVALID_NAMES,
    MODELS,
    STAGED,
    UNPRICED_PURCHASES,
)

_CHECKS = f"{STAGED}, checks AS (SELECT DISTINCT started_at AS check_ts FROM refresh_runs WHERE outcome = 'success')"


def _recent_snapshots_sql(check_times: str, window_minutes: int) -> str:
    """Build a query for a trailing-window health snapshot at each timestamp in the SQL list ``check_times``."""
    return f"""{STAGED}
    SELECT check_ts, count(event_id) AS event_cnt, {INVALID_NAMES} AS invalid_event_name_cnt,
           {UNPRICED_PURCHASES} AS purchase_without_price_cnt,
           event_cnt > 0 AND invalid_event_name_cnt = 0 AS overall_pass
    FROM (SELECT unnest({check_times}) AS check_ts)
    LEFT JOIN staged ON ingested_at <= check_ts AND event_time BETWEEN check_ts - to_minutes({window_minutes}) AND check_ts
    GROUP BY check_ts"""


DQ_RECENT_STATUS = _recent_snapshots_sql(f"[{AS_OF}]", 10)

_HEALTH_CHECKS = """[
    '2024-02-08 12:00', '2024-02-08 13:40', '2024-02-08 18:00', '2024-02-09 10:00',
    '2024-02-09 12:00', '2024-02-09 18:00', '2024-02-10 08:00', '2024-02-10 12:00'
]::TIMESTAMPTZ[]"""

HEALTH_ALERT_CYCLE = f"""
SELECT *, CASE WHEN lag(overall_pass) OVER (ORDER BY check_ts) AND NOT overall_pass
               THEN if(event_cnt = 0, 'no_fresh_events', 'invalid_event_name') END AS alert_cause
FROM ({_recent_snapshots_sql(_HEALTH_CHECKS, 30)})
"""

SNAPSHOT_REPLAY = f"""{_CHECKS},
    fresh AS (
        SELECT check_ts, count(event_id) AS events_last_10m
        FROM checks LEFT JOIN staged ON ingested_at <= check_ts AND event_time >= check_ts - INTERVAL 10 MINUTE
        GROUP BY check_ts
    ),
    arrivals AS (
        SELECT ingested_at, {INVALID_NAMES} AS invalid, {UNPRICED_PURCHASES} AS unpriced,
               count(*) FILTER (price < 0) AS negative
        FROM staged GROUP BY ingested_at
    )
SELECT check_ts, events_last_10m, coalesce(sum(invalid), 0)::BIGINT AS invalid_event_name_cnt,
       coalesce(sum(unpriced), 0)::BIGINT AS purchase_without_price_cnt,
       coalesce(sum(negative), 0)::BIGINT AS negative_price_cnt,
       events_last_10m > 0 AND invalid_event_name_cnt + negative_price_cnt = 0 AS overall_pass
FROM fresh LEFT JOIN arrivals ON ingested_at <= check_ts GROUP BY check_ts, events_last_10m
"""

SNAPSHOT_REPLAY_WINDOWED = f"""{_CHECKS}
SELECT check_ts, window_minutes, count(event_id) AS event_cnt, {INVALID_NAMES} AS invalid_event_name_cnt,
       {UNPRICED_PURCHASES} AS purchase_without_price_cnt, event_cnt > 0 AND invalid_event_name_cnt = 0 AS overall_pass
FROM (SELECT check_ts, unnest([10, 30]) AS window_minutes FROM checks)
LEFT JOIN staged ON greatest(ingested_at, event_time) <= check_ts
                AND event_time >= check_ts - to_minutes(window_minutes)
GROUP BY check_ts, window_minutes
"""

FAILURE_INCIDENTS = f"""WITH
    verdicts AS (
        SELECT *, min(check_ts) FILTER (overall_pass) OVER (ORDER BY check_ts DESC) AS recovered_at
        FROM ({SNAPSHOT_REPLAY_WINDOWED}) WHERE window_minutes = 30
    )
SELECT min(check_ts) AS started_at, max(check_ts) AS last_failed_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS duration_seconds, count(*) AS failed_checks,
       count(*) FILTER (event_cnt = 0) AS silent_checks,
       count(*) FILTER (invalid_event_name_cnt > 0) AS invalid_name_checks
FROM verdicts WHERE NOT overall_pass GROUP BY recovered_at
"""

ALERTS_PASS_TO_FAIL = """
SELECT check_ts, lag(check_ts) OVER history AS previous_check_ts,
       CASE WHEN events_last_10m = 0 THEN 'no_fresh_events' WHEN invalid_event_name_cnt > 0 THEN 'invalid_event_name'
            WHEN negative_price_cnt > 0 THEN 'negative_price' ELSE 'other' END AS cause
FROM snapshot_history WINDOW history AS (ORDER BY check_ts) QUALIFY lag(overall_pass) OVER history AND NOT overall_pass
"""

DQ_RATE_ALERTS = f"""{MODELS},
    errors AS (
        SELECT dt, rows_total, counter[:-5] AS rule_name, cnt FROM all_dates UNPIVOT (cnt FOR counter IN ({COUNTERS}))
    )
SELECT day.dt, day.rule_name, day.cnt, day.rows_total,
       sum(past.cnt)::BIGINT AS baseline_cnt, sum(past.rows_total)::BIGINT AS baseline_rows
FROM errors AS day JOIN errors AS past ON past.rule_name = day.rule_name AND past.dt BETWEEN day.dt - 7 AND day.dt - 1
GROUP BY ALL HAVING day.cnt >= 5 AND day.cnt * sum(past.rows_total) > 2 * sum(past.cnt) * day.rows_total
"""

DQ_RUNNING_TOTALS = f"""{MODELS}
SELECT dt, rows_total, invalid_event_name_cnt, purchase_without_price_cnt,
       (sum(rows_total) OVER so_far)::BIGINT AS rows_to_date,
       (sum(invalid_event_name_cnt) OVER so_far)::BIGINT AS invalid_to_date,
       (sum(purchase_without_price_cnt) OVER so_far)::BIGINT AS without_price_to_date,
       max(dt) FILTER (invalid_event_name_cnt > 0) OVER so_far AS last_failed_dt
FROM all_dates WINDOW so_far AS (ORDER BY dt)
"""

FRESHNESS_LAG = f"""{STAGED},
    build AS (SELECT max(started_at) AS built_at FROM refresh_runs WHERE outcome = 'success'),
    mart AS (
        SELECT max(event_date) FILTER (event_date <= built_at::DATE) AS last_mart_dt,
               count(DISTINCT event_date) FILTER (event_date > built_at::DATE) AS future_dates
        FROM staged JOIN build ON ingested_at <= built_at AND event_date >= built_at::DATE - 30
    ),
    log AS (
        SELECT max(ingested_at) AS last_ingested_at,
               count(*) FILTER (coalesce(ingested_at > (FROM build), true)) AS pending_rows
        FROM raw_events
    )
SELECT built_at, last_mart_dt, future_dates, last_ingested_at,
       (epoch(date_trunc('second', last_ingested_at)) - epoch(last_mart_dt))::BIGINT AS lag_seconds, pending_rows
FROM build POSITIONAL JOIN mart POSITIONAL JOIN log
"""

INGEST_LATENCY_DAILY = f"""{STAGED},
    delays AS (
        SELECT ingested_at::DATE AS ingest_date, platform, epoch_us(ingested_at) - epoch_us(event_time) AS delay
        FROM staged
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY ingest_date, platform ORDER BY delay) AS place,
               count(*) OVER (PARTITION BY ingest_date, platform) AS n
        FROM delays
    )
SELECT ingest_date, platform, count(*) AS event_cnt, count(*) FILTER (delay < 0) AS early_cnt,
       count(*) FILTER (delay > 600000000) AS over_10m_cnt, min(delay) FILTER (100 * place >= 50 * n) AS p50_us,
       min(delay) FILTER (100 * place >= 95 * n) AS p95_us, min(delay) FILTER (100 * place >= 99 * n) AS p99_us,
       max(delay) AS max_us
FROM placed GROUP BY ALL
"""

MART_VISIBILITY_SLA = """WITH
    usable AS (FROM refresh_runs WHERE outcome = 'success' AND finished_at >= started_at),
    waits AS (
        SELECT ingested_at, (epoch_us(min(finished_at)) - epoch_us(ingested_at)) / 1e6 AS wait
        FROM (SELECT DISTINCT ingested_at FROM raw_events) LEFT JOIN usable ON started_at >= ingested_at
        GROUP BY ingested_at
    )
SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(*) FILTER (wait IS NULL) AS pending_rows,
       count(*) FILTER (wait <= 300) AS on_time_rows, avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM raw_events JOIN waits USING (ingested_at) GROUP BY ALL
"""
