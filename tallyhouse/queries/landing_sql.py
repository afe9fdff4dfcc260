"""DuckDB reference SQL for the ``landing`` queries."""

from tallyhouse.queries.shared_sql import (
    AFTER_LANDING,
    KPIS,
    STEP_USERS,
    daily_measures_sql,
    staging_ctes,
)

EVENT_FIELDS = "event_time, user_id, session_id, event_name, item_id, price, currency, platform, region, source"

# ``messages`` has one row per message, with any message-level validation error in ``fault``.
# ``live`` and ``backfill`` hold the accepted messages for each load mode.
MESSAGES = """WITH
    delivered AS (SELECT *, count(*) AS deliveries FROM producer_rows GROUP BY ALL),
    priced AS (SELECT *, TRY_CAST(price::VARCHAR AS DECIMAL(12, 2)) AS cents FROM delivered),
    messages AS (
        SELECT * REPLACE (cents AS price), 'RUB' AS currency,
               CASE WHEN load_mode NOT IN ('live', 'backfill') THEN 'unknown_mode'
                    WHEN event_time IS NULL THEN 'null_event_time'
                    WHEN price IS NOT NULL AND (cents IS NULL OR abs(cents::DOUBLE) >= 1e10) THEN 'bad_price'
               END AS fault
        FROM priced
    ),
    live AS (
        SELECT *, min(sent_at) OVER batch AS ingested_at FROM messages WHERE load_mode = 'live'
        WINDOW batch AS (PARTITION BY batch_id) QUALIFY count(fault) OVER batch = 0
    ),
    backfill AS (
        SELECT *, min(sent_at) OVER () AS ingested_at FROM messages WHERE load_mode = 'backfill' QUALIFY fault IS NULL
    )"""

# ``lines`` has each line's typed fields and its rejection ``reason``, if any.
LINES = r"""WITH
    parsed AS (
        SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc FROM event_lines
    ),
    typed AS (
        SELECT *, received_at AS ingested_at,
               CASE WHEN regexp_full_match(doc ->> 'event_time',
                                           '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
               if(regexp_full_match(doc -> 'user_id', '-?\d+'), TRY_CAST(doc ->> 'user_id' AS BIGINT), NULL) AS user_id,
               if(regexp_full_match(doc -> 'item_id', '-?\d+'), TRY_CAST(doc ->> 'item_id' AS BIGINT), NULL) AS item_id,
               if(regexp_matches(doc -> 'price', '^-?\d'), TRY_CAST(doc ->> 'price' AS DECIMAL(12, 2)), NULL) AS price,
               doc ->> 'session_id' AS session_id, doc ->> 'event_name' AS event_name,
               coalesce(doc ->> 'currency', 'RUB') AS currency,
               doc ->> 'platform' AS platform, doc ->> 'region' AS region, doc ->> 'source' AS source
        FROM parsed
    ),
    lines AS (
        SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                       WHEN (event_time IS NULL AND (doc ->> 'event_time') IS NOT NULL)
                         OR (user_id IS NULL AND (doc ->> 'user_id') IS NOT NULL)
                         OR (item_id IS NULL AND (doc ->> 'item_id') IS NOT NULL)
                         OR (price IS NULL AND (doc ->> 'price') IS NOT NULL)
                         OR abs(price::DOUBLE) >= 1e10 THEN 'bad_value'
                       WHEN event_time IS NULL THEN 'null_event_time' END AS reason
        FROM typed
    )"""

RELOAD_RAW_BACKFILL = f"""{MESSAGES}
SELECT event_time::DATE AS dt, count(*) AS row_count, count(*) AS distinct_ids, count(DISTINCT user_id) AS users,
       coalesce(sum(price), 0) AS price_sum, ingested_at
FROM backfill GROUP BY ALL
"""

COLD_START_TO_MARTS = f"""{MESSAGES},
    log AS (SELECT *, [0, message_id] AS event_id FROM backfill UNION ALL SELECT *, [1, message_id] FROM live),
    {staging_ctes("log")}
SELECT dt, {KPIS}, {STEP_USERS}, rows_total, day_pass FROM {daily_measures_sql()} WHERE dt >= {AFTER_LANDING}::DATE - 30
"""

LANDING_REJECTS = f"""{MESSAGES}
SELECT message_id, batch_id, load_mode, sent_at, coalesce(fault, 'batch_rolled_back') AS reason, deliveries
FROM messages ANTI JOIN (FROM live UNION ALL FROM backfill) USING (message_id)
"""

LOAD_EVENT_FILES = f"{LINES} SELECT line_id, {EVENT_FIELDS}, ingested_at FROM lines WHERE reason IS NULL"

EVENT_FILE_AUDIT = f"""{LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'bad_value') AS bad_value,
       count(*) FILTER (reason = 'null_event_time') AS null_event_time,
       count(*) FILTER (reason IS NULL AND line_id > first_line) AS repeated,
       min(event_time) FILTER (reason IS NULL) AS first_event_time,
       max(event_time) FILTER (reason IS NULL) AS last_event_time, max(received_at) AS received_at
FROM (SELECT *, min(line_id) OVER (PARTITION BY body) AS first_line FROM lines) GROUP BY file_name
"""

PARTITION_RAW_LOG = """
SELECT event_time::DATE AS event_date, count(*) AS row_count, min(event_id) AS min_event_id,
       max(event_id) AS max_event_id, count(DISTINCT user_id) AS users, coalesce(sum(price), 0) AS price_sum,
       coalesce(sum(length(payload)), 0)::BIGINT AS payload_chars
FROM raw_events GROUP BY ALL
"""
