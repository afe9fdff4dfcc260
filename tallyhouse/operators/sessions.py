"""User event timelines, client-reported sessions and inactivity-based sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.functions.events import funnel_step, purchase_price, sales_aggregates
from tallyhouse.functions.instants import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
)
from tallyhouse.functions.numbers import AMOUNT_TYPE, sum_amount, sum_columns
from tallyhouse.operators.running import (
    previous_value,
    running_sum,
    with_running_measures,
)
from tallyhouse.operators.skew import Slices, lookup_join
from tallyhouse.operators.staging import DEDUP_KEY, deduplicate_and_apply
from tallyhouse.sources.scratch import materialize

_EVENT_ORDER = ("event_time", "event_id")


def timelines(cleaned: DataFrame) -> DataFrame:
    """Return each event with its per-user sequence number, time since the previous event and cumulative spend."""
    return deduplicate_and_apply(cleaned, "user_id", _build_timelines, _EVENT_ORDER)


def reported_sessions(cleaned: DataFrame) -> DataFrame:
    """Return one row per client-reported session ID, with its time range, entry point, funnel depth and sales."""
    return deduplicate_and_apply(
        cleaned,
        "session_key",
        lambda staged, _slices: _aggregate_reported_sessions(staged),
    )


def visits(cleaned: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's events into visits, starting a new visit after inactivity longer than ``gap``."""
    if gap < SECOND:
        raise ValueError(f"the gap between visits must be at least a second, not {gap}")
    return deduplicate_and_apply(
        cleaned,
        "user_id",
        lambda staged, slices: _sessionize_by_inactivity(
            staged, gap, is_busy=slices is not None
        ),
    )


def _build_timelines(staged: DataFrame, slices: Slices | None) -> DataFrame:
    sequenced_events = with_running_measures(
        staged,
        ["user_id"],
        _EVENT_ORDER,
        slices,
        seq=running_sum(lit(1)),
        spent=running_sum(purchase_price()),
        previous_name=previous_value(col("event_name")),
        previous_time=previous_value(col("event_time")),
    )
    return sequenced_events.select(
        *("event_id", "user_id", "event_time", "event_name", "seq", "previous_name"),
        micros_between("previous_time", "event_time").alias("pause_us"),
        col("spent").cast(AMOUNT_TYPE).alias("spent_so_far"),
    )


def _aggregate_reported_sessions(staged: DataFrame) -> DataFrame:
    first_event = F.min(struct(*_EVENT_ORDER, "source", "platform"))
    return (
        staged.filter(isnotnull("session_id"))
        .groupBy(expr(DEDUP_KEY["session_key"]).alias("session_id"))
        .agg(
            first_event["event_time"].alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("event_cnt"),
            count_distinct("user_id").alias("users"),
            first_event["source"].alias("entry_source"),
            first_event["platform"].alias("entry_platform"),
            F.max(funnel_step()).alias("deepest_step"),
            *sales_aggregates(),
        )
    )


def _sessionize_by_inactivity(
    staged: DataFrame, gap: timedelta, is_busy: bool
) -> DataFrame:
    """Group events into visits without sorting a user's individual events.

    Events are pre-aggregated by session and time bucket. Buckets are no longer than the gap, so a bucket
    never spans two visits. For hot keys, the window processes only one row per bucket, which bounds its
    input by the time range, and the visit numbers are joined back.
    """
    keys = ["user_id", "cell"]
    session_buckets = staged.groupBy(
        "user_id", "session_id", period_index("event_time", gap).alias("cell")
    ).agg(
        *_time_bounds_aggs("event_time", "event_time"),
        count("*").alias("event_cnt"),
        *sales_aggregates(),
    )
    if is_busy:
        session_buckets = materialize(session_buckets, "session-cells")
        visit_lookup = _with_visit_no(
            session_buckets.groupBy(*keys).agg(*_time_bounds_aggs()), gap
        ).select(*keys, "visit_no")
        visit_buckets = lookup_join(
            session_buckets, materialize(visit_lookup, "visit-cells"), keys
        )
    else:
        visit_buckets = _with_visit_no(session_buckets, gap)
    return visit_buckets.groupBy("user_id", "visit_no").agg(
        *_time_bounds_aggs(),
        *sum_columns("event_cnt"),
        count_distinct("session_id").alias("reported_sessions"),
        *sum_columns("orders"),
        sum_amount("revenue").alias("revenue"),
    )


def _with_visit_no(spans: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    inactivity_us = micros_between(
        F.max("ended_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    visit_no = count_if("opens_visit").over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_spans = spans.withColumn(
        "opens_visit", coalesce(inactivity_us > to_micros(gap), lit(True))
    )
    return flagged_spans.withColumn("visit_no", visit_no)


def _time_bounds_aggs(start: str = "started_at", end: str = "ended_at") -> list[Column]:
    return [F.min(start).alias("started_at"), F.max(end).alias("ended_at")]
