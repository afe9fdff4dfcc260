"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries are deliberately simple and reuse nothing from the Spark code, not even its
constants, so the two implementations can be validated against each other. They expect a UTC session
with the input tables registered as views.
"""

VALID_NAMES = "('view', 'click', 'add_to_cart', 'purchase', 'signup')"
AS_OF = "TIMESTAMPTZ '2024-02-10 12:00:00+00'"
AFTER_LANDING = "TIMESTAMPTZ '2024-02-13 00:00:00+00'"

ORDERS = "count(*) FILTER (event_name = 'purchase')"
REVENUE = "coalesce(sum(price) FILTER (event_name = 'purchase'), 0)"
INVALID_NAMES = f"count(*) FILTER (event_name NOT IN {VALID_NAMES})"
UNPRICED_PURCHASES = "count(*) FILTER (event_name = 'purchase' AND price IS NULL)"

KPIS = "dau, sessions, orders, revenue, conversion_rate"
STEP_USERS = "users_view, users_click, users_cart, users_purchase"
STEP_RATIOS = "view_to_click, click_to_cart, cart_to_purchase"
COUNTERS = """invalid_event_name_cnt, purchase_without_price_cnt, negative_price_cnt,
    unknown_platform_cnt, unknown_region_cnt, unknown_source_cnt"""
STAGED_COLUMNS = """event_time, event_date, user_id, session_id, event_name, item_id, price,
    platform, region, source, ingested_at"""


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a ratio rounded half up to six decimals, or 0 if the denominator is 0.

    Uses integer arithmetic because DuckDB's floating-point division is inexact.
    """
    millionths = f"(({numerator})::HUGEINT * 2000000 + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"coalesce({millionths}, 0)::DECIMAL(24, 0) * 0.000001"


def staging_ctes(raw_relation: str = "raw_events") -> str:
    """Build the staging CTEs: ``cleaned`` rows, ``keyed`` with deduplication keys, and deduplicated ``staged``."""
    return f"""
    cleaned AS (
        SELECT event_id, event_time, event_time::DATE AS event_date, user_id, item_id, ingested_at,
               nullif(trim(session_id, ' '), '') AS session_id,
               lower(trim(event_name, ' ')) AS event_name,
               CASE WHEN price < 0 THEN NULL ELSE price END AS price,
               coalesce(nullif(lower(trim(COLUMNS('^(platform|region|source)$'), ' ')), ''), 'unknown')
        FROM {raw_relation}
        WHERE COLUMNS('^(event_time|user_id|event_name)$') IS NOT NULL
    ),
    keyed AS (SELECT *, ifnull(session_id, 'no_session') AS session_key, ifnull(item_id, -1) AS item_key FROM cleaned),
    staged AS (
        SELECT DISTINCT ON (user_id, session_key, event_time, event_name, item_key) *
        FROM keyed ORDER BY ingested_at, event_id
    )"""


def daily_measures_sql(staged_relation: str = "staged") -> str:
    """Build a subquery that aggregates staged rows by date into all measures of the three daily tables."""
    return f"""(
        SELECT event_date AS dt,
               count(DISTINCT user_id) AS dau,
               count(DISTINCT session_id) AS sessions,
               {ORDERS} AS orders,
               {REVENUE} AS revenue,
               {ratio("orders", "sessions")} AS conversion_rate,
               count(DISTINCT if(event_name = 'view', user_id, NULL)) AS users_view,
               count(DISTINCT if(event_name = 'click', user_id, NULL)) AS users_click,
               count(DISTINCT if(event_name = 'add_to_cart', user_id, NULL)) AS users_cart,
               count(DISTINCT if(event_name = 'purchase', user_id, NULL)) AS users_purchase,
               {ratio("users_click", "users_view")} AS view_to_click,
               {ratio("users_cart", "users_click")} AS click_to_cart,
               {ratio("users_purchase", "users_cart")} AS cart_to_purchase,
               count(*) AS rows_total,
               {INVALID_NAMES} AS invalid_event_name_cnt,
               {UNPRICED_PURCHASES} AS purchase_without_price_cnt,
               count(*) FILTER (price < 0) AS negative_price_cnt,
               count(*) FILTER (platform = 'unknown') AS unknown_platform_cnt,
               count(*) FILTER (region = 'unknown') AS unknown_region_cnt,
               count(*) FILTER (source = 'unknown') AS unknown_source_cnt,
               invalid_event_name_cnt + negative_price_cnt = 0 AS day_pass
        FROM {staged_relation} GROUP BY event_date
    )"""


def health_snapshot_sql(as_of: str, staged_relation: str = "staged") -> str:
    """Build a subquery that aggregates staged rows into a single-row health snapshot."""
    return f"""(
        SELECT {as_of} AS check_ts,
               count(*) FILTER (event_time >= {as_of} - INTERVAL 10 MINUTE) AS events_last_10m,
               {INVALID_NAMES} AS invalid_event_name_cnt,
               {UNPRICED_PURCHASES} AS purchase_without_price_cnt,
               count(*) FILTER (price < 0) AS negative_price_cnt,
               events_last_10m > 0 AND invalid_event_name_cnt + negative_price_cnt = 0 AS overall_pass
        FROM {staged_relation}
    )"""


def staged_as_of_sql(as_of: str) -> str:
    """Build a subquery that stages the raw events ingested at or before ``as_of``."""
    return f"(WITH {staging_ctes(f'(FROM raw_events WHERE ingested_at <= {as_of})')} FROM staged)"


STAGED = f"WITH {staging_ctes()}"

# Adds ``all_dates`` and ``windowed`` (the daily measures) and ``snapshots`` (the merged history).
MODELS = f"""{STAGED},
    all_dates AS {daily_measures_sql()},
    windowed AS (FROM all_dates WHERE dt >= {AS_OF}::DATE - 30),
    snapshots AS (FROM snapshot_history WHERE check_ts != {AS_OF} UNION ALL BY NAME FROM {health_snapshot_sql(AS_OF)})"""
