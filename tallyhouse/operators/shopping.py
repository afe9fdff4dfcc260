"""Purchase conversion analytics: the ordered funnel, cart outcomes and best-selling items."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    unix_micros,
    when,
)

from tallyhouse.functions.events import has_item, event_name_in, sales_aggregates
from tallyhouse.functions.instants import (
    DAY,
    timestamp_literal,
    to_micros,
    micros_between,
)
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.running import running_min, with_running_measures
from tallyhouse.operators.skew import compute_balanced_slices, lookup_join, salted_join
from tallyhouse.operators.staging import deduplicate_events
from tallyhouse.sources.scratch import materialize


def ordered_funnel(cleaned: DataFrame) -> DataFrame:
    """Count the users per date who viewed, then clicked, then added to the cart, then purchased.

    No per-user sort is needed: a user completes the funnel if and only if the earliest click after the first
    view is no later than the latest cart addition before the last purchase. Duplicates do not affect the result.
    """
    event_time = col("event_time")

    def get_step_time(name: str, condition: Column | None = None) -> Column:
        return when(
            (
                event_name_in(name)
                if condition is None
                else event_name_in(name) & condition
            ),
            event_time,
        )

    keys = ["event_date", "user_id"]
    bounds_aggs = F.min(get_step_time("view")).alias("first_view"), F.max(
        get_step_time("purchase")
    ).alias("last_purchase")
    funnel_bounds = materialize(cleaned.groupBy(*keys).agg(*bounds_aggs), "funnel-ends")
    mid_funnel_events = cleaned.filter(event_name_in("click", "add_to_cart")).select(
        *keys, "event_name", event_time, "event_id"
    )
    mid_funnel_times = (
        salted_join(mid_funnel_events, funnel_bounds, keys)
        .groupBy(*keys)
        .agg(
            F.min(get_step_time("click", event_time >= col("first_view"))).alias(
                "click"
            ),
            F.max(get_step_time("add_to_cart")).alias("last_cart"),
            F.max(
                get_step_time("add_to_cart", event_time <= col("last_purchase"))
            ).alias("bought_cart"),
        )
    )
    return (
        funnel_bounds.unionByName(mid_funnel_times, allowMissingColumns=True)
        .groupBy(col("event_date").alias("dt"))
        .agg(
            count("first_view").alias("users_view"),
            count("click").alias("users_click"),
            count_if(col("click") <= col("last_cart")).alias("users_cart"),
            count_if(col("click") <= col("bought_cart")).alias("users_purchase"),
        )
        .withColumn("view_to_purchase", ratio("users_purchase", "users_view"))
    )


def cart_outcomes(
    cleaned: DataFrame, as_of: datetime, horizon: timedelta = DAY
) -> DataFrame:
    """Return each cart addition with the user's next purchase of that item within ``horizon``, if any.

    An unmatched addition is ``open`` until the horizon has passed, and ``abandoned`` afterwards.
    To avoid joining additions to purchases, the next purchase is computed as a running minimum in
    reverse chronological order, with purchases sorted first on ties.
    """
    keys = ["user_id", "item_id"]
    order_by = ["latest_first", "is_addition", "event_id"]
    sort_columns = {
        "latest_first": -unix_micros("event_time"),
        "is_addition": event_name_in("add_to_cart").cast("int"),
    }
    events = cleaned.filter(has_item() & event_name_in("add_to_cart", "purchase"))
    with_next_purchase = with_running_measures(
        deduplicate_events(events).withColumns(sort_columns),
        keys,
        order_by,
        compute_balanced_slices(events.withColumns(sort_columns), keys, order_by),
        next_purchase=running_min(when(event_name_in("purchase"), col("event_time"))),
    )
    within_horizon = micros_between("event_time", "next_purchase") <= to_micros(horizon)
    status = when(within_horizon, "purchased").when(
        col("event_time") > timestamp_literal(as_of - horizon), "open"
    )
    return with_next_purchase.filter(col("is_addition") == 1).select(
        "event_id",
        *keys,
        col("event_time").alias("added_at"),
        when(within_horizon, col("next_purchase")).alias("purchased_at"),
        status.otherwise("abandoned").alias("status"),
    )


def best_sellers(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by revenue for each date, with their distinct viewer counts.

    Items are ranked first, so that viewers are counted only for the top items.
    """
    keys = ["dt", "item_id"]
    events = cleaned.filter(has_item()).withColumnRenamed("event_date", "dt")
    rank_window = Window.partitionBy("dt").orderBy(
        desc("revenue"), desc("orders"), "item_id"
    )
    top_items = materialize(
        deduplicate_events(events.filter(event_name_in("purchase")))
        .groupBy(*keys)
        .agg(*sales_aggregates())
        .select(
            *keys, row_number().over(rank_window).alias("place"), "orders", "revenue"
        )
        .filter(col("place") <= k),
        "best-sellers",
    )
    views = lookup_join(
        events.filter(event_name_in("view")).select(*keys, "user_id"),
        top_items.select(*keys),
        keys,
    )
    viewer_counts = views.groupBy(*keys).agg(count_distinct("user_id").alias("viewers"))
    return top_items.join(viewer_counts, keys, "left").fillna(0, "viewers")
