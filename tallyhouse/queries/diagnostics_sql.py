"""DuckDB reference SQL for the ``diagnostics`` queries."""

from tallyhouse.queries.shared_sql import (
    INVALID_NAMES,
    ORDERS,
    REVENUE,
    STAGED,
    UNPRICED_PURCHASES,
    VALID_NAMES,
    ratio,
)

UNKNOWN_PLATFORM_TOP_SOURCES = f"""{STAGED},
    sources AS (
        SELECT source, count(*) FILTER (platform = 'unknown') AS unknown_cnt, count(*) AS rows_total
        FROM staged GROUP BY source
    )
SELECT source, (row_number() OVER (ORDER BY unknown_cnt DESC, source))::INT AS place, unknown_cnt, rows_total,
       {ratio("unknown_cnt", "rows_total")} AS unknown_rate
FROM sources WHERE unknown_cnt > 0 QUALIFY place <= 10
"""

FAILING_ROWS_BY_RULE = STAGED + " UNION ALL ".join(
    f"""
    SELECT event_id, '{rule}' AS rule_name, event_date AS dt, staged.user_id, raw_events.{column}::VARCHAR AS raw_value
    FROM staged JOIN raw_events USING (event_id) WHERE {condition}"""
    for rule, column, condition in (
        ("invalid_event_name", "event_name", f"staged.event_name NOT IN {VALID_NAMES}"),
        (
            "purchase_without_price",
            "price",
            "staged.event_name = 'purchase' AND staged.price IS NULL",
        ),
        ("negative_price", "price", "raw_events.price < 0"),
        ("unknown_platform", "platform", "staged.platform = 'unknown'"),
        ("unknown_region", "region", "staged.region = 'unknown'"),
        ("unknown_source", "source", "staged.source = 'unknown'"),
    )
)

DQ_ERROR_CUBE = f"""{STAGED}
SELECT platform, region, source, count(*) AS rows_total, {INVALID_NAMES} AS invalid_event_name_cnt,
       {UNPRICED_PURCHASES} AS purchase_without_price_cnt,
       count(*) FILTER (platform = 'unknown') AS unknown_platform_cnt,
       count(*) FILTER (region = 'unknown') AS unknown_region_cnt,
       count(*) FILTER (source = 'unknown') AS unknown_source_cnt,
       count(*) FILTER (event_name NOT IN {VALID_NAMES} OR (event_name = 'purchase' AND price IS NULL)
                        OR 'unknown' IN (platform, region, source)) AS faulty_rows,
       {ratio("faulty_rows", "rows_total")} AS fault_rate
FROM staged GROUP BY CUBE (platform, region, source) HAVING count(*) > 0
"""

RAW_DQ_DAILY = """WITH
    flagged AS (
        SELECT event_time::DATE AS dt, user_id IS NULL AS no_user, event_name IS NULL AS no_name,
               event_name != lower(trim(event_name, ' ')) AS respelled, price < 0 AS negative,
               coalesce(trim(session_id, ' '), '') = '' AS no_session, event_time > ingested_at AS future,
               price IS NOT NULL AND currency IS DISTINCT FROM 'RUB' AS other_currency
        FROM raw_events
    )
SELECT dt, count(*) AS rows_total, count(*) FILTER (no_user) AS null_user_cnt,
       count(*) FILTER (no_name) AS null_name_cnt, count(*) FILTER (respelled) AS respelled_name_cnt,
       count(*) FILTER (negative) AS negative_price_cnt, count(*) FILTER (no_session) AS missing_session_cnt,
       count(*) FILTER (future) AS future_event_cnt, count(*) FILTER (other_currency) AS other_currency_cnt,
       count(*) FILTER ((no_user OR no_name OR respelled OR negative OR no_session OR future OR other_currency)
                        IS NOT TRUE) AS clean_rows
FROM flagged GROUP BY dt
"""

LAYER_RECONCILIATION = f"""{STAGED},
    fates AS (
        SELECT event_time::DATE AS dt, coalesce(if(lower(trim(event_name, ' ')) = 'purchase', price, 0), 0) AS amount,
               CASE WHEN event_id IN (SELECT event_id FROM staged) THEN 'staged'
                    WHEN user_id IS NULL OR event_name IS NULL THEN 'dropped' ELSE 'duplicate' END AS fate
        FROM raw_events
    )
SELECT dt, count(*) AS raw_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'staged') AS staged_rows,
       sum(amount) AS raw_amount, sum(if(fate = 'dropped', amount, 0)) AS dropped_amount,
       sum(if(fate = 'duplicate', amount, 0)) AS duplicate_amount,
       sum(if(fate = 'staged', least(amount, 0), 0)) AS negative_amount,
       sum(if(fate = 'staged', greatest(amount, 0), 0)) AS revenue
FROM fates GROUP BY dt
"""

DUPLICATE_AUDIT = f"""{STAGED},
    arrivals AS (
        SELECT *, rank() OVER (PARTITION BY user_id, session_key, event_time, event_name, item_key
                               ORDER BY ingested_at) = 1 AS came_first
        FROM keyed
    )
SELECT min(event_id) FILTER (came_first) AS kept_event_id, user_id, event_time, event_name, count(*) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) FILTER (came_first) > 1 AS tied, count(DISTINCT [price]) > 1 AS price_differs,
       count(DISTINCT [platform, region, source]) > 1 AS category_differs
FROM arrivals GROUP BY user_id, session_key, event_time, event_name, item_key HAVING count(*) > 1
"""

LATE_DATA_RESTATEMENT = f"""{STAGED}
SELECT event_date AS dt, count(DISTINCT user_id) AS dau, {ORDERS} AS orders, {REVENUE} AS revenue,
       count(DISTINCT user_id) FILTER (NOT late) AS dau_at_close,
       count(*) FILTER (event_name = 'purchase' AND NOT late) AS orders_at_close,
       coalesce(sum(price) FILTER (event_name = 'purchase' AND NOT late), 0) AS revenue_at_close,
       count(*) FILTER (late) AS late_rows,
       coalesce(max(ingested_at::DATE - event_date) FILTER (late), 0)::INT AS days_to_settle
FROM (SELECT *, ingested_at::DATE > event_date AS late FROM staged) GROUP BY event_date
"""

INGEST_GAP_BUCKETS = """WITH
    buckets AS (SELECT range AS no, TIMESTAMPTZ '2024-01-12 00:00:00+00' + to_minutes(5 * range) AS bucket_start
                FROM range(29 * 288)),
    empty AS (
        SELECT *, no - row_number() OVER (ORDER BY no) AS gap FROM buckets
        WHERE bucket_start NOT IN (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) FROM raw_events)
    )
SELECT bucket_start, bucket_start::DATE AS dt, (no % 288)::INT AS bucket_index,
       min(bucket_start) OVER (PARTITION BY gap) AS gap_start, count(*) OVER (PARTITION BY gap) AS gap_buckets
FROM empty
"""

CATEGORY_MIX_DRIFT = f"""{STAGED},
    expected (dimension, category, expected_share) AS (
        SELECT 'event_name', unnest(list_value{VALID_NAMES}), unnest([0.62, 0.22, 0.10, 0.04, 0.02])
        UNION ALL SELECT 'source', unnest(['organic', 'ads', 'referral']), unnest([0.65, 0.25, 0.10])
        UNION ALL SELECT 'platform', unnest(['web', 'ios', 'android']), 0.333333
        UNION ALL SELECT 'region', unnest(['msk', 'spb', 'kzn', 'nsk', 'ekb']), 0.2
        UNION ALL SELECT unnest(['event_name', 'source', 'platform', 'region']), 'other', 0
    ),
    cells AS (FROM staged UNPIVOT (category FOR dimension IN (event_name, source, platform, region))),
    seen AS (
        SELECT event_date AS dt, dimension, if(expected_share IS NULL, 'other', category) AS seen_as, count(*) AS n
        FROM cells LEFT JOIN expected USING (dimension, category) GROUP BY ALL
    )
SELECT dt, dimension, category, sum(if(seen_as = category, n, 0))::BIGINT AS cnt,
       {ratio("cnt", "sum(n)")} AS observed_share, expected_share, abs(observed_share - expected_share) AS abs_diff
FROM seen JOIN expected USING (dimension) GROUP BY dt, dimension, category, expected_share
"""

ROW_CONFORMANCE = STAGED + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS checked, count(*) FILTER (NOT ({constraint})) AS violations
    FROM staged WHERE {row_filter}"""
    for rule, row_filter, constraint in (
        ("signup_bare", "event_name = 'signup'", "item_id IS NULL AND price IS NULL"),
        (
            "purchase_complete",
            "event_name = 'purchase'",
            "item_id IS NOT NULL AND price IS NOT NULL",
        ),
        ("price_needs_item", "price IS NOT NULL", "item_id IS NOT NULL"),
        (
            "purchase_price_range",
            "event_name = 'purchase' AND price IS NOT NULL",
            "price BETWEEN 199 AND 15999",
        ),
        (
            "other_price_range",
            "event_name IN ('view', 'click', 'add_to_cart') AND price IS NOT NULL",
            "price BETWEEN 99 AND 29999",
        ),
        ("user_range", "true", "user_id BETWEEN 1 AND 200000"),
        ("item_range", "item_id IS NOT NULL", "item_id BETWEEN 1 AND 2000000"),
    )
)

NULL_RATES = f"""
SELECT event_time::DATE AS dt, column_name, count(*) AS rows_total, count(*) - count(value) AS null_cnt,
       {ratio("null_cnt", "rows_total")} AS null_rate, 100 * null_cnt > rows_total AS exceeded
FROM raw_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (platform, region, source)) GROUP BY 1, 2
"""

_TEXT_COLUMNS = (
    "session_id",
    "event_name",
    "currency",
    "platform",
    "region",
    "source",
    "experiment_id",
    "payload",
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_cnt,
           count(DISTINCT {column}) AS distinct_cnt,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM raw_events GROUP BY {column}))
               AS top_value_cnt,
           if({column in _TEXT_COLUMNS}, count(*) FILTER (trim({column}::VARCHAR, ' ') = ''), NULL) AS blank_cnt,
           if({column in _TEXT_COLUMNS}, max(length({column}::VARCHAR)), NULL)::INT AS max_length
    FROM raw_events"""
    for column in (
        "event_id",
        "event_time",
        "user_id",
        "item_id",
        "price",
        "ingested_at",
        *_TEXT_COLUMNS,
    )
)

PAYLOAD_KEY_PROFILE = """WITH
    objects AS (FROM raw_events WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
    fields AS (
        SELECT user_id, event_time::DATE AS dt, field.key AS payload_key,
               CASE WHEN field.type = 'VARCHAR' THEN 'string'
                    WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(field.type) END AS json_type
        FROM objects, LATERAL json_each(payload) AS field
    )
SELECT payload_key, json_type, count(*) AS row_count, count(DISTINCT user_id) AS users, min(dt) AS first_dt,
       max(dt) AS last_dt, count(*) FILTER (json_type != 'null') OVER (PARTITION BY payload_key) > 1 AS mixed
FROM fields GROUP BY payload_key, json_type
"""
