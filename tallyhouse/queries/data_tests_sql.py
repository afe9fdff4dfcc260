"""DuckDB reference SQL for the ``data_tests`` queries."""

from tallyhouse.queries.shared_sql import (
    KPIS,
    MODELS,
    STAGED,
    STAGED_COLUMNS,
    STEP_RATIOS,
    STEP_USERS,
    VALID_NAMES,
)


def _cells(table_name: str, relation: str, columns: str) -> str:
    """Return SQL that unpivots a relation to one row per cell, with values cast to strings."""
    return f"""
        SELECT '{table_name}' AS table_name, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT {columns} FROM {relation}))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""


def suite_results_sql(
    model_ctes: str, log_table: str = "raw_events", extra_columns: str = ""
) -> str:
    """Return SQL for the declared tests. ``model_ctes`` must define ``staged``, ``windowed`` and ``snapshots``."""
    return f"""{model_ctes},
    cells AS (
        {_cells("raw_events", log_table, "event_time, user_id, event_name")}
        UNION ALL {_cells("stg_events", "staged", "event_time, event_date, user_id, event_name, platform")}
        UNION ALL {_cells("mart_daily_metrics", "windowed", "*")}
        UNION ALL {_cells("mart_funnel_daily", "windowed", "*")}
        UNION ALL {_cells("dq_daily", "windowed", "*")}
        UNION ALL {_cells("dq_status_snapshots", "snapshots", "*")}
    ),
    counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
    declared (table_name, test_kind, names, accepted) AS (VALUES
        ('raw_events', 'not_null', 'event_time, user_id, event_name', NULL),
        ('raw_events', 'accepted_values', 'event_name', list_value{VALID_NAMES}),
        ('stg_events', 'not_null', 'event_time, event_date, user_id, event_name', NULL),
        ('stg_events', 'accepted_values', 'event_name', list_value{VALID_NAMES}),
        ('stg_events', 'accepted_values', 'platform', ['web', 'ios', 'android', 'unknown']),
        ('mart_daily_metrics', 'unique', 'dt', NULL),
        ('mart_daily_metrics', 'not_null', 'dt, {KPIS}', NULL),
        ('mart_funnel_daily', 'unique', 'dt', NULL),
        ('mart_funnel_daily', 'not_null', 'dt, {STEP_USERS}, {STEP_RATIOS}', NULL),
        ('dq_daily', 'unique', 'dt', NULL),
        ('dq_daily', 'not_null', 'dt, rows_total, day_pass', NULL),
        ('dq_status_snapshots', 'unique', 'check_ts', NULL),
        ('dq_status_snapshots', 'not_null', 'check_ts, events_last_10m, overall_pass', NULL)
    ),
    tests AS (SELECT *, unnest(string_split(names, ', ')) AS column_name FROM declared)
SELECT table_name, column_name, test_kind,
       coalesce(sum(CASE WHEN value IS NULL THEN if(test_kind = 'not_null', n, 0)
                         WHEN test_kind = 'unique' THEN if(n > 1, 1, 0)
                         WHEN test_kind = 'accepted_values' THEN if(value IN accepted, 0, 1)
                    END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status {extra_columns}
FROM tests LEFT JOIN counted USING (table_name, column_name) GROUP BY table_name, column_name, test_kind
"""


DATA_TEST_SUITE = suite_results_sql(MODELS)

NOT_NULL_FAILURES = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM raw_events WHERE {column} IS NULL"
    for column in ("event_time", "user_id", "event_name")
)

ACCEPTED_VALUES_FAILURES = f"""{STAGED}
SELECT 'raw_events' AS table_name, 'event_name' AS column_name, event_name AS value_field, count(*) AS n_records
FROM raw_events WHERE event_name NOT IN {VALID_NAMES} GROUP BY event_name
UNION ALL
SELECT 'stg_events', 'event_name', event_name, count(*)
FROM staged WHERE event_name NOT IN {VALID_NAMES} GROUP BY event_name
UNION ALL
SELECT 'stg_events', 'platform', platform, count(*)
FROM staged WHERE platform NOT IN ('web', 'ios', 'android', 'unknown') GROUP BY platform
"""

UNIQUE_FAILURES = f"""
SELECT table_name, column_name, value AS unique_field, count(*) AS n_records
FROM ({_cells("raw_events", "raw_events", "event_id, session_id")}
      UNION ALL {_cells("producer_rows", "producer_rows", "message_id")})
WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

RULE_DRIVEN_TESTS = f"""{STAGED},
    cells AS ({_cells("raw_events", "raw_events", "*")} UNION ALL {_cells("stg_events", "staged", STAGED_COLUMNS)}),
    counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
    known (table_name, column_name, is_text) AS (
        SELECT 'raw_events', unnest(['event_id', 'event_time', 'user_id', 'item_id', 'price', 'ingested_at']), false
        UNION ALL SELECT 'raw_events', unnest(['session_id', 'event_name', 'currency', 'platform', 'region', 'source',
                                               'experiment_id', 'payload']), true
        UNION ALL SELECT 'stg_events', unnest(['event_time', 'event_date', 'user_id', 'item_id', 'price',
                                               'ingested_at']), false
        UNION ALL SELECT 'stg_events', unnest(['session_id', 'event_name', 'platform', 'region', 'source']), true
    ),
    runnable AS (
        FROM test_rules JOIN known USING (table_name, column_name)
        WHERE test_kind IN ('not_null', 'unique')
           OR (test_kind = 'accepted_values' AND is_text AND accepted IS NOT NULL)
    ),
    judged AS (
        SELECT rule_id, test_kind, n,
               CASE test_kind WHEN 'not_null' THEN value IS NULL
                              WHEN 'unique' THEN value IS NOT NULL AND n > 1
                              ELSE value IS NOT NULL AND NOT list_contains(accepted, value) END AS fails
        FROM runnable LEFT JOIN counted USING (table_name, column_name)
    ),
    results AS (
        SELECT rule_id, coalesce(sum(if(test_kind = 'not_null', n, 1)) FILTER (fails), 0)::BIGINT AS failures,
               coalesce(sum(n) FILTER (fails), 0)::BIGINT AS failing_rows
        FROM judged GROUP BY rule_id
    )
SELECT rule_id, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status,
       failures, failing_rows
FROM test_rules LEFT JOIN results USING (rule_id)
"""
