"""DuckDB reference SQL for the ``behaviour`` queries."""

from tallyhouse.queries.shared_sql import AS_OF, ORDERS, REVENUE, STAGED, ratio

ROLLING_ACTIVE_USERS = f"""{STAGED},
    active AS (
        SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_date
        FROM (SELECT DISTINCT user_id, event_date FROM staged)
    )
SELECT dt, count(DISTINCT user_id) FILTER (event_date = dt) AS dau,
       count(DISTINCT user_id) FILTER (event_date >= dt - 6) AS wau, count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (first_date = dt) AS new_users, {ratio("dau", "mau")} AS stickiness
FROM (SELECT DISTINCT event_date AS dt FROM active) JOIN active ON event_date BETWEEN dt - 29 AND dt GROUP BY dt
"""

SIGNUP_COHORT_RETENTION = f"""{STAGED},
    signups AS (
        SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
        FROM staged WHERE event_name = 'signup' GROUP BY user_id
    ),
    members AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM signups)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
       {REVENUE} AS revenue, {ratio("active_users", "cohort_size")} AS retention
FROM staged JOIN members USING (user_id) WHERE event_date >= cohort_week GROUP BY 1, 2, 3
"""

EXPERIMENT_METRICS = f"""{STAGED},
    arms AS (SELECT event_id, lower(trim(experiment_id, ' ')) AS arm FROM raw_events WHERE arm != ''),
    members AS (
        SELECT arm, user_id, {ORDERS} AS bought, {REVENUE} AS spent FROM staged JOIN arms USING (event_id) GROUP BY ALL
    )
SELECT arm AS experiment_id, count(*) AS users,
       count(*) FILTER (user_id IN (SELECT user_id FROM members GROUP BY ALL HAVING count(*) > 1)) AS shared_users,
       count(*) FILTER (bought > 0) AS buyers, sum(bought)::BIGINT AS orders, sum(spent) AS revenue,
       avg(spent) AS revenue_per_user, stddev_samp(spent) AS revenue_stddev
FROM members GROUP BY arm
"""

USER_EVENT_TIMELINE = f"""{STAGED}
SELECT event_id, user_id, event_time, event_name, row_number() OVER timeline AS seq,
       lag(event_name) OVER timeline AS previous_name,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS pause_us,
       coalesce(sum(price) FILTER (event_name = 'purchase') OVER timeline, 0) AS spent_so_far
FROM staged WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, event_id)
"""

SESSION_SUMMARY = f"""{STAGED}
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_cnt,
       count(DISTINCT user_id) AS users, first(source ORDER BY event_time, event_id) AS entry_source,
       first(platform ORDER BY event_time, event_id) AS entry_platform,
       coalesce(max(list_position(['view', 'click', 'add_to_cart', 'purchase'], event_name)), 0) AS deepest_step,
       {ORDERS} AS orders, {REVENUE} AS revenue
FROM staged WHERE session_id IS NOT NULL GROUP BY session_id
"""

INACTIVITY_SESSIONS = f"""{STAGED},
    paused AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM staged
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
        FROM paused
    )
SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_cnt,
       count(DISTINCT session_id) AS reported_sessions, {ORDERS} AS orders, {REVENUE} AS revenue
FROM numbered GROUP BY ALL
"""

_FUNNEL_STEP_TEMPLATE = """(
        SELECT event_date, user_id, min(event_time) AS reached_at FROM staged JOIN {after} USING (event_date, user_id)
        WHERE event_name = '{step}' AND event_time >= {after}.reached_at GROUP BY ALL
    )"""

ORDERED_FUNNEL_DAILY = f"""{STAGED},
    active AS (SELECT event_date, user_id, min(event_time) AS reached_at FROM staged GROUP BY ALL),
    viewed AS {_FUNNEL_STEP_TEMPLATE.format(step="view", after="active")},
    clicked AS {_FUNNEL_STEP_TEMPLATE.format(step="click", after="viewed")},
    carted AS {_FUNNEL_STEP_TEMPLATE.format(step="add_to_cart", after="clicked")},
    bought AS {_FUNNEL_STEP_TEMPLATE.format(step="purchase", after="carted")}
SELECT event_date AS dt, count(viewed.reached_at) AS users_view, count(clicked.reached_at) AS users_click,
       count(carted.reached_at) AS users_cart, count(bought.reached_at) AS users_purchase,
       {ratio("users_purchase", "users_view")} AS view_to_purchase
FROM active LEFT JOIN viewed USING (event_date, user_id) LEFT JOIN clicked USING (event_date, user_id)
LEFT JOIN carted USING (event_date, user_id) LEFT JOIN bought USING (event_date, user_id) GROUP BY event_date
"""

ABANDONED_CARTS = f"""{STAGED}
SELECT cart.event_id, cart.user_id, cart.item_id, cart.event_time AS added_at,
       if(sale.event_time <= added_at + INTERVAL 24 HOUR, sale.event_time, NULL) AS purchased_at,
       CASE WHEN purchased_at IS NOT NULL THEN 'purchased'
            WHEN added_at + INTERVAL 24 HOUR > {AS_OF} THEN 'open' ELSE 'abandoned' END AS status
FROM (FROM staged WHERE event_name = 'add_to_cart' AND item_id != -1) AS cart
ASOF LEFT JOIN (FROM staged WHERE event_name = 'purchase') AS sale
    ON sale.user_id = cart.user_id AND sale.item_id = cart.item_id AND cart.event_time <= sale.event_time
"""

TOP_ITEMS_DAILY = f"""{STAGED},
    items AS (
        SELECT event_date AS dt, item_id, {ORDERS} AS orders, {REVENUE} AS revenue,
               count(DISTINCT user_id) FILTER (event_name = 'view') AS viewers
        FROM staged WHERE item_id != -1 GROUP BY ALL
    )
SELECT dt, item_id, (row_number() OVER (PARTITION BY dt ORDER BY revenue DESC, orders DESC, item_id))::INT AS place,
       orders, revenue, viewers
FROM items WHERE orders > 0 QUALIFY place <= 10
"""
