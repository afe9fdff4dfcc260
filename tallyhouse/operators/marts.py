"""Product marts: daily KPIs and the daily funnel.

Both are derived from *daily facts*, one row of totals per date. The facts are summed from partial
aggregates that each read only the columns they need. Duplicates cannot affect distinct user or
session counts, so those aggregates skip the expensive deduplication step.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from tallyhouse.domain import FUNNEL_COLUMNS, NO_SESSION, SEGMENT_COLUMNS
from tallyhouse.functions.events import event_name_in, sales_aggregates
from tallyhouse.functions.instants import timestamp_literal
from tallyhouse.functions.numbers import (
    DAILY_AMOUNT_TYPE,
    ratio,
    strict_cast,
    sum_columns,
    total,
)
from tallyhouse.operators.staging import (
    ARRIVAL_ORDER,
    deduplicate_events,
    deduplicate_and_apply,
)

KPI_COLUMNS = ("dau", "sessions", "orders", "revenue", "conversion_rate")

# Maps each funnel step ratio to its (numerator, denominator) columns.
STEP_RATIOS = {
    "view_to_click": ("users_click", "users_view"),
    "click_to_cart": ("users_cart", "users_click"),
    "cart_to_purchase": ("users_purchase", "users_cart"),
}


def daily_user_facts(cleaned: DataFrame) -> DataFrame:
    """Return partial facts with one row per date and user, counting 1 for ``dau`` and each funnel step taken."""
    step_flags = [
        F.max(event_name_in(step).cast("int")).alias(column)
        for step, column in FUNNEL_COLUMNS.items()
    ]
    by_date_and_user = cleaned.groupBy(col("event_date").alias("dt"), "user_id")
    return by_date_and_user.agg(lit(1).alias("dau"), *step_flags).drop("user_id")


def daily_session_facts(cleaned: DataFrame) -> DataFrame:
    """Return partial facts with one row per date and session, excluding nulls and the ``no_session`` placeholder."""
    sessions = (
        cleaned.filter(_has_real_session())
        .select("event_date", "session_id")
        .distinct()
    )
    return sessions.select(col("event_date").alias("dt"), lit(1).alias("real_sessions"))


def staged_kpi_totals() -> list[Column]:
    """Return the KPI aggregates that must be computed on deduplicated rows.

    The retained record determines the price and whether the session id is null or the literal ``no_session``.
    """
    return [
        *sales_aggregates(),
        count_if(col("session_id") == NO_SESSION).alias("placeholder_rows"),
    ]


def daily_sales_facts(
    cleaned: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return partial facts with ``staged_kpi_totals`` per date, deduplicating only the rows that affect them."""
    staged = deduplicate_events(
        cleaned.filter(event_name_in("purchase") | ~_has_real_session()), order_by
    )
    return staged.groupBy(col("event_date").alias("dt")).agg(*staged_kpi_totals())


def sum_daily_facts(*partial_facts: DataFrame) -> DataFrame:
    """Union the partial facts and sum every column per ``dt``."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_facts
    )
    return combined.groupBy("dt").agg(
        *(total(name).alias(name) for name in combined.columns if name != "dt")
    )


def daily_metrics(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute active users, sessions, orders, revenue and orders per session for each date."""
    with_sessions = facts.withColumn(
        "sessions", expr("real_sessions + least(placeholder_rows, 1)")
    )
    return with_sessions.select(
        "dt", *_kpi_columns(), timestamp_literal(as_of).alias("updated_at")
    )


def funnel_daily(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return user counts per funnel step and date, with the ratio of each step to the previous one.

    Steps are counted independently, so a ratio may exceed 1.
    """
    ratios = [ratio(*counts).alias(name) for name, counts in STEP_RATIOS.items()]
    return facts.select(
        "dt",
        *FUNNEL_COLUMNS.values(),
        *ratios,
        timestamp_literal(as_of).alias("updated_at"),
    )


def metrics_by_segment(cleaned: DataFrame) -> DataFrame:
    """Compute the daily KPIs for each platform, region and source, and for ``all`` traffic.

    Events are pre-aggregated per visit before being expanded for each breakdown. Users and sessions
    use separate grouping sets, which turns both distinct counts into plain counts.
    """
    visit_keys = [
        col("event_date").alias("dt"),
        "user_id",
        "session_id",
        *SEGMENT_COLUMNS,
    ]
    visits = deduplicate_and_apply(
        cleaned,
        "user_id",
        lambda staged, _slices: staged.groupBy(*visit_keys).agg(*sales_aggregates()),
    )
    breakdowns = [[column] for column in SEGMENT_COLUMNS] + [[]]
    entity_totals = visits.groupingSets(
        [
            ["dt", entity_key, *breakdown]
            for entity_key in ("user_id", "session_id")
            for breakdown in breakdowns
        ],
        *("dt", "user_id", "session_id", *SEGMENT_COLUMNS),
    ).agg(*sum_columns("orders", "revenue"))

    dimension = coalesce(
        *(when(isnotnull(column), column) for column in SEGMENT_COLUMNS), lit("all")
    )
    is_user_row = isnotnull("user_id")
    return (
        entity_totals.groupBy(
            "dt",
            dimension.alias("dimension"),
            coalesce(*SEGMENT_COLUMNS, lit("all")).alias("segment"),
        )
        .agg(
            count("user_id").alias("dau"),
            count("session_id").alias("sessions"),
            F.sum(when(is_user_row, col("orders"))).alias("orders"),
            F.sum(when(is_user_row, col("revenue"))).alias("revenue"),
        )
        .select("dt", "dimension", "segment", *_kpi_columns())
    )


def _has_real_session() -> Column:
    return coalesce(col("session_id") != NO_SESSION, lit(False))


def _kpi_columns() -> list[Column | str]:
    return [
        "dau",
        "sessions",
        "orders",
        strict_cast("revenue", DAILY_AMOUNT_TYPE).alias("revenue"),
        ratio("orders", "sessions").alias("conversion_rate"),
    ]
