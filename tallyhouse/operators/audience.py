"""Audience metrics: active users, signup cohort retention and experiment arms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    lower,
    sequence,
    stddev_samp,
    trim,
    weekday,
    when,
)

from tallyhouse.functions.events import event_name_in, sales_aggregates
from tallyhouse.functions.numbers import sum_amount, ratio, total
from tallyhouse.operators.staging import deduplicate_events

# Rolling window length for each active-user metric, in calendar days including the current day.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def active_users(cleaned_events: DataFrame) -> DataFrame:
    """Compute exact DAU, 7-day WAU, 30-day MAU, new users and stickiness for each date with events.

    Each user is counted once per window, on their first active day in it. The gap since their
    previous active day determines whether a day is the first, so users are pre-aggregated by date
    and gap before the rows are exploded across the following days.
    """
    max_window_days = max(ACTIVITY_WINDOWS.values())
    gap_days = datediff(
        "event_date",
        lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date")),
    )
    activity_counts = (
        cleaned_events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            least(gap_days, lit(max_window_days)).alias("pause"),
            gap_days.isNull().alias("is_new"),
        )
        .groupBy("event_date", "pause", "is_new")
        .agg(count("*").alias("users"))
    )
    days_ago = col("days_ago")
    return (
        activity_counts.withColumn(
            "days_ago", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("event_date", days_ago).alias("dt"))
        .agg(
            *(
                total(
                    "users", (days_ago < days) & (days_ago + col("pause") >= days)
                ).alias(name)
                for name, days in ACTIVITY_WINDOWS.items()
            ),
            total("users", (days_ago == 0) & col("is_new")).alias("new_users"),
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def cohort_retention(cleaned_events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers, revenue and retention, with cohorts defined by first signup week."""
    events = deduplicate_events(
        cleaned_events.filter(event_name_in("purchase"))
    ).unionByName(cleaned_events.filter(~event_name_in("purchase")))
    user_weeks = events.groupBy(
        "user_id", date_sub("event_date", weekday("event_date")).alias("week")
    ).agg(bool_or(event_name_in("signup")).alias("signed_up"), *sales_aggregates())
    cohort_week = F.min(when(col("signed_up"), col("week"))).over(
        Window.partitionBy("user_id")
    )
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            count_if(col("orders") > 0).alias("buyers"),
            sum_amount("revenue").alias("revenue"),
        )
        # Every user is active in their signup week, so the maximum weekly count is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .select(
            "cohort_week", "week_no", "cohort_size", "active_users", "buyers", "revenue"
        )
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )


def experiment_arm_metrics(staged_events: DataFrame) -> DataFrame:
    """Compute buyers and revenue per user for each experiment arm, from staged events with an ``experiment_id``.

    ``shared_users`` counts users who also appear in another arm and therefore contaminate the comparison.
    """
    arm_users = (
        staged_events.withColumn("experiment_id", lower(trim("experiment_id")))
        .filter(col("experiment_id") != "")
        .groupBy("experiment_id", "user_id")
        .agg(*sales_aggregates())
        .withColumn("arms", count("*").over(Window.partitionBy("user_id")))
    )
    return arm_users.groupBy("experiment_id").agg(
        count("*").alias("users"),
        count_if(col("arms") > 1).alias("shared_users"),
        count_if(col("orders") > 0).alias("buyers"),
        F.sum("orders").alias("orders"),
        sum_amount("revenue").alias("revenue"),
        (F.sum("revenue").cast("double") / count("*")).alias("revenue_per_user"),
        stddev_samp("revenue").alias("revenue_stddev"),
    )
