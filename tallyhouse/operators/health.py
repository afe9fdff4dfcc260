"""Event pipeline health snapshots, historical replay from the log, and alerts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.domain import FRESHNESS_WINDOW
from tallyhouse.functions.events import (
    breaks,
    counter_name,
    event_name_in,
    rule_violation_counts,
)
from tallyhouse.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    DateFilter,
    timestamp_literal,
    to_micros,
    period_index,
    period_start,
    seconds_between,
    utc,
)
from tallyhouse.functions.numbers import total
from tallyhouse.operators.quality import no_blocking_violations
from tallyhouse.operators.running import (
    previous_value,
    running_sum,
    cumulative_totals_at,
    with_running_measures,
)
from tallyhouse.operators.skew import calendar_slices
from tallyhouse.operators.staging import (
    cleaned_column,
    deduplicate_events,
    filter_as_of,
)

SNAPSHOT_RULES = ("invalid_event_name", "purchase_without_price", "negative_price")


def health_snapshot(cleaned: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single-row snapshot of event freshness and data quality.

    Violations are counted over all history, so one invalid name fails every later snapshot. Only fresh
    events, purchases and invalid names affect the counters, so only those rows are deduplicated.
    """
    relevant_events = deduplicate_events(
        cleaned.filter(_is_fresh(as_of) | _may_violate_rules())
    )
    counters = relevant_events.agg(
        fresh_event_counter(as_of), *rule_violation_counts(SNAPSHOT_RULES)
    )
    return counters.select(
        timestamp_literal(as_of).alias("check_ts"), "*", _overall_pass()
    )


def recent_health_snapshot(
    cleaned: DataFrame, as_of: datetime, window: timedelta
) -> DataFrame:
    """Return a single-row snapshot of the ``window`` ending at ``as_of``, so old violations expire.

    Both event time and ingestion time must be at or before ``as_of``. Events that are future-dated by
    clock skew therefore can neither fail the check nor mask a stalled feed.
    """
    start, end = utc(as_of) - window, utc(as_of)
    in_window = col("event_time").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    recent = deduplicate_events(
        filter_as_of(DateFilter(start.date(), end.date()).select(cleaned), end).filter(
            in_window
        )
    )
    counters = recent.agg(
        count("*").alias("event_cnt"), *rule_violation_counts(SNAPSHOT_RULES[:2])
    )
    return counters.select(
        timestamp_literal(end).alias("check_ts"), "*", _window_overall_pass()
    )


def fresh_event_counter(as_of: datetime) -> Column:
    """Build the ``events_last_10m`` count of staged rows that are fresh at ``as_of``, including future-dated ones."""
    return count_if(_is_fresh(as_of)).alias("events_last_10m")


def count_fresh_events(cleaned: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``fresh_event_counter`` as a single row, scanning only the most recent dates."""
    recent = DateFilter(first=(utc(as_of) - FRESHNESS_WINDOW).date()).select(cleaned)
    return deduplicate_events(recent.filter(_is_fresh(as_of))).agg(
        fresh_event_counter(as_of)
    )


def snapshot_from_counters(counters: DataFrame, as_of: datetime) -> DataFrame:
    """Build the ``health_snapshot`` row from partial quality and freshness counters that sum to the log's totals."""
    counter_names = ("events_last_10m", *map(counter_name, SNAPSHOT_RULES))
    totals = counters.agg(*(total(name).alias(name) for name in counter_names))
    return totals.select(
        timestamp_literal(as_of).alias("check_ts"), "*", _overall_pass()
    )


def _is_fresh(as_of: datetime) -> Column:
    return col("event_time") >= timestamp_literal(as_of - FRESHNESS_WINDOW)


def _may_violate_rules() -> Column:
    """Return whether the event or any of its duplicates could violate one of the ``SNAPSHOT_RULES``."""
    return event_name_in("purchase") | breaks("invalid_event_name")


def _overall_pass() -> Column:
    return ((col("events_last_10m") > 0) & no_blocking_violations()).alias(
        "overall_pass"
    )


def _window_overall_pass() -> Column:
    return ((col("event_cnt") > 0) & (col("invalid_event_name_cnt") == 0)).alias(
        "overall_pass"
    )


def successful_checks(runs: DataFrame) -> DataFrame:
    """Return the start time of each successful refresh run as ``check_ts``."""
    return runs.filter(col("outcome") == "success").select(
        col("started_at").alias("check_ts")
    )


def replay_snapshots(cleaned: DataFrame, checks: DataFrame) -> DataFrame:
    """Reconstruct the point-in-time health snapshot for each ``check_ts``.

    Deduplication keeps an event's earliest record, so a past check saw exactly the currently staged
    rows that had been ingested by then. An event is added to the counters at ingestion and subtracted
    from the freshness counter when it expires.
    """
    expires_at = _expiry_timestamp(FRESHNESS_WINDOW)
    is_fresh_on_arrival = col("ingested_at") < expires_at
    freshness_delta = _indicator(is_fresh_on_arrival)
    violation_deltas = {
        counter_name(rule): _indicator(breaks(rule)) for rule in SNAPSHOT_RULES
    }
    deltas = _counter_deltas(
        # Safe to filter first: if any duplicate is fresh on arrival, so is the earliest record.
        deduplicate_events(cleaned.filter(is_fresh_on_arrival | _may_violate_rules())),
        (col("ingested_at"), {"events_last_10m": freshness_delta, **violation_deltas}),
        (expires_at, {"events_last_10m": -freshness_delta}),
    )
    return cumulative_totals_at(deltas, checks).select("*", _overall_pass())


def replay_windows(
    cleaned: DataFrame, checks: DataFrame, window_minutes: Sequence[int] = (10, 30)
) -> DataFrame:
    """Evaluate the health check at each ``check_ts`` over each lookback window.

    An event is counted from the later of its event time and ingestion time until it ages out of the window.
    """
    counted_from = greatest("ingested_at", "event_time")
    staged = deduplicate_events(
        cleaned.filter(counted_from < _expiry_timestamp(max(window_minutes) * MINUTE))
    )
    conditions = {
        "event_cnt": lit(True),
        "invalid_event_name_cnt": breaks("invalid_event_name"),
        "purchase_without_price_cnt": breaks("purchase_without_price"),
    }
    increments, decrements = {}, []
    for minutes in window_minutes:
        expires_at = _expiry_timestamp(minutes * MINUTE)
        deltas = {
            f"{name}_{minutes}": _indicator((counted_from < expires_at) & cond)
            for name, cond in conditions.items()
        }
        increments |= deltas
        decrements.append(
            (expires_at, {name: -delta for name, delta in deltas.items()})
        )

    window_structs = [
        struct(
            lit(minutes).alias("window_minutes"),
            *(col(f"{name}_{minutes}").alias(name) for name in conditions),
        )
        for minutes in window_minutes
    ]
    return (
        cumulative_totals_at(
            _counter_deltas(staged, (counted_from, increments), *decrements), checks
        )
        .select("check_ts", inline(array(*window_structs)))
        .select("*", _window_overall_pass())
    )


def _expiry_timestamp(max_age: timedelta) -> Column:
    return timestamp_micros(unix_micros("event_time") + (to_micros(max_age) + 1))


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _counter_deltas(
    staged: DataFrame, *updates: tuple[Column, dict[str, Column]]
) -> DataFrame:
    """Explode each event into one row per ``(timestamp, deltas)`` update, defaulting missing deltas to 0."""
    counters = reduce(dict.__or__, (deltas for _, deltas in updates))
    delta_structs = [
        struct(
            timestamp.alias("at"),
            *(deltas.get(name, lit(0)).alias(name) for name in counters),
        )
        for timestamp, deltas in updates
    ]
    return staged.select(inline(array(*delta_structs)))


def pass_to_fail_alerts(snapshots: DataFrame) -> DataFrame:
    """Return an alert for each pass-to-fail transition in ``health_snapshot`` or ``recent_health_snapshot`` rows."""
    event_count_column = (
        "event_cnt" if "event_cnt" in snapshots.columns else "events_last_10m"
    )
    cause = when(col(event_count_column) == 0, "no_fresh_events")
    for rule in ("invalid_event_name", "negative_price"):
        if counter_name(rule) in snapshots.columns:
            cause = cause.when(col(counter_name(rule)) > 0, rule)
    return (
        with_running_measures(
            snapshots,
            [],
            ["check_ts"],
            calendar_slices("check_ts", DAY),
            previous_check_ts=previous_value(col("check_ts")),
            previous_pass=previous_value(col("overall_pass")),
        )
        .filter(col("previous_pass") & ~col("overall_pass"))
        .select(
            "check_ts", "previous_check_ts", cause.otherwise("other").alias("cause")
        )
    )


def find_incidents(check_results: DataFrame) -> DataFrame:
    """Group consecutive failed checks into incidents, given the ``replay_windows`` rows for one window.

    Uses gaps and islands: an incident's failed checks and the passing check that ends it all have the
    same number of preceding passes.
    """
    passed = col("overall_pass")
    with_pass_count = with_running_measures(
        check_results,
        [],
        ["check_ts"],
        calendar_slices("check_ts", DAY),
        passes=running_sum(_indicator(passed)),
    )
    started_at = F.min(when(~passed, col("check_ts")))
    recovered_at = F.max(when(passed, col("check_ts")))
    return (
        with_pass_count.groupBy(
            (col("passes") - _indicator(passed)).alias("passes_before")
        )
        .agg(
            started_at.alias("started_at"),
            F.max(when(~passed, col("check_ts"))).alias("last_failed_at"),
            recovered_at.alias("recovered_at"),
            seconds_between(started_at, recovered_at).alias("duration_seconds"),
            count_if(~passed).alias("failed_checks"),
            count_if(col("event_cnt") == 0).alias("silent_checks"),
            count_if(col("invalid_event_name_cnt") > 0).alias("invalid_name_checks"),
        )
        .filter(col("failed_checks") > 0)
        .drop("passes_before")
    )


def platform_hours(raw: DataFrame) -> DataFrame:
    """Count rows and invalid event names per platform and ingestion hour. Also supports streaming DataFrames."""
    hour_start = period_start(period_index("ingested_at", HOUR), HOUR)
    return (
        raw.select(
            cleaned_column("platform"),
            hour_start.alias("hour_start"),
            cleaned_column("event_name"),
        )
        .groupBy("platform", "hour_start")
        .agg(
            count("*").alias("row_count"),
            *rule_violation_counts(["invalid_event_name"]),
        )
    )


def platform_alerts(hourly_counts: DataFrame) -> DataFrame:
    """Return the ``platform_hours`` rows with invalid names where the platform's previous active hour had none."""
    platform_window = Window.partitionBy("platform").orderBy("hour_start")
    return (
        hourly_counts.withColumns(
            {
                "previous_hour": lag("hour_start").over(platform_window),
                "previous_invalid": lag("invalid_event_name_cnt").over(platform_window),
            }
        )
        .filter((col("previous_invalid") == 0) & (col("invalid_event_name_cnt") > 0))
        .select(
            "platform",
            "hour_start",
            "previous_hour",
            "row_count",
            "invalid_event_name_cnt",
        )
    )
