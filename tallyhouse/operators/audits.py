"""Audits of issues masked by staging: dropped rows, corrected values, duplicates and late-arriving events."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.domain import DEFAULT_CURRENCY, SEGMENT_COLUMNS
from tallyhouse.functions.events import event_name_in, purchase_price, sales_aggregates
from tallyhouse.functions.instants import utc_date
from tallyhouse.functions.numbers import AMOUNT_TYPE, sum_amount
from tallyhouse.operators.staging import (
    VALID_ROW_PREDICATE,
    cleaned_column,
    dedup_key_columns,
    deduplicate_events,
    stage_events,
)


def daily_raw_error_counts(raw_events: DataFrame) -> DataFrame:
    """Count raw rows per date for each type of error that staging drops, corrects or ignores."""
    error_conditions = {
        "null_user_cnt": isnull("user_id"),
        "null_name_cnt": isnull("event_name"),
        "respelled_name_cnt": col("event_name") != cleaned_column("event_name"),
        "negative_price_cnt": col("price") < 0,
        "missing_session_cnt": cleaned_column("session_id").isNull(),
        "future_event_cnt": col("event_time") > col("ingested_at"),
        "other_currency_cnt": isnotnull("price")
        & ~col("currency").eqNullSafe(DEFAULT_CURRENCY),
    }
    error_flags = raw_events.select(
        utc_date("event_time").alias("dt"),
        *(condition.alias(name) for name, condition in error_conditions.items()),
    )
    return error_flags.groupBy("dt").agg(
        count("*").alias("rows_total"),
        *(count_if(name).alias(name) for name in error_conditions),
        (count("*") - count_if(reduce(or_, map(col, error_conditions)))).alias(
            "clean_rows"
        ),
    )


def reconcile_layers(raw_events: DataFrame) -> DataFrame:
    """Reconcile daily raw row counts and purchase amounts with staging, accounting for drops and duplicates."""
    is_dropped = ~expr(VALID_ROW_PREDICATE)
    raw_totals = (
        raw_events.select(
            utc_date("event_time").alias("dt"),
            is_dropped.alias("dropped"),
            cleaned_column("event_name"),
            "price",
        )
        .groupBy("dt")
        .agg(
            count("*").alias("raw_rows"),
            count_if("dropped").alias("dropped_rows"),
            sum_amount(purchase_price()).alias("raw_amount"),
            sum_amount(when(col("dropped"), purchase_price())).alias("dropped_amount"),
        )
    )
    staged_totals = (
        stage_events(raw_events, "IF(price < 0, price, NULL) AS negative_price")
        .groupBy(col("event_date").alias("dt"))
        .agg(
            count("*").alias("staged_rows"),
            sum_amount(when(event_name_in("purchase"), col("negative_price"))).alias(
                "negative_amount"
            ),
            sum_amount(purchase_price()).alias("revenue"),
        )
    )
    return (
        raw_totals.join(staged_totals, "dt", "left")
        .fillna(0)
        .select(
            "dt",
            "raw_rows",
            "dropped_rows",
            expr("raw_rows - dropped_rows - staged_rows").alias("duplicate_rows"),
            "staged_rows",
            "raw_amount",
            "dropped_amount",
            expr("raw_amount - dropped_amount - negative_amount - revenue")
            .cast(AMOUNT_TYPE)
            .alias("duplicate_amount"),
            "negative_amount",
            "revenue",
        )
    )


def find_duplicate_events(cleaned_events: DataFrame) -> DataFrame:
    """Return one row per duplicated event, with the retained event ID and flags for conflicting values.

    Both are derived from min and max, which support partial aggregation before the shuffle.
    """

    def has_multiple_values(value: Column) -> Column:
        return F.min(value) != F.max(value)

    def first_ingested_value(tie_breaker: Column) -> Column:
        return F.min(struct("ingested_at", tie_breaker.alias("winner")))["winner"]

    retained_id = first_ingested_value(col("event_id"))
    max_tied_id = bitwise_not(first_ingested_value(bitwise_not("event_id")))
    # Cleaned prices are never negative, so -1 is a safe sentinel for null.
    price = coalesce("price", lit(-1))
    return (
        cleaned_events.groupBy(*dedup_key_columns())
        .agg(
            retained_id.alias("kept_event_id"),
            count("*").alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (retained_id != max_tied_id).alias("tied"),
            has_multiple_values(price).alias("price_differs"),
            has_multiple_values(struct(*SEGMENT_COLUMNS)).alias("category_differs"),
        )
        .filter(col("copies") > 1)
        .select(
            *("kept_event_id", "user_id", "event_time", "event_name", "copies"),
            *(
                "first_ingested_at",
                "last_ingested_at",
                "tied",
                "price_differs",
                "category_differs",
            ),
        )
    )


def kpi_restatements(cleaned_events: DataFrame) -> DataFrame:
    """Compare each day's KPIs at day close with their current values, which include late-arriving events.

    A user counts at day close if any of their rows had been ingested by then, duplicate or not, so
    user counts do not require deduplication.
    """
    days_late = datediff(utc_date("ingested_at"), "event_date")
    events_with_lateness = cleaned_events.withColumns(
        {"dt": col("event_date"), "days_late": days_late}
    )
    is_on_time = col("days_late") <= 0
    user_metrics = (
        events_with_lateness.groupBy("dt", "user_id")
        .agg(F.min("days_late").alias("days_late"))
        .groupBy("dt")
        .agg(count("*").alias("dau"), count_if(is_on_time).alias("dau_at_close"))
    )
    event_metrics = (
        deduplicate_events(events_with_lateness)
        .groupBy("dt")
        .agg(
            *sales_aggregates(),
            count_if(is_on_time & event_name_in("purchase")).alias("orders_at_close"),
            sum_amount(when(is_on_time, purchase_price())).alias("revenue_at_close"),
            count_if(~is_on_time).alias("late_rows"),
            greatest(F.max("days_late"), lit(0)).alias("days_to_settle"),
        )
    )
    return user_metrics.join(event_metrics, "dt").select(
        *("dt", "dau", "orders", "revenue"),
        *(
            "dau_at_close",
            "orders_at_close",
            "revenue_at_close",
            "late_rows",
            "days_to_settle",
        ),
    )
