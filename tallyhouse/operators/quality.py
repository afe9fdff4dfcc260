"""Daily data quality counters and drill-down views for diagnosing rule violations."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhouse.domain import SEGMENT_COLUMNS
from tallyhouse.functions.events import (
    QUALITY_RULES,
    breaks,
    counter_name,
    rule_violation_counts,
)
from tallyhouse.functions.instants import timestamp_literal
from tallyhouse.functions.numbers import exceeds_by_factor, ratio, sum_columns, wide
from tallyhouse.operators.staging import stage_events

COUNTER_COLUMNS = ("rows_total", *map(counter_name, QUALITY_RULES))
BASELINE_DAYS = 7


def quality_counters() -> list[Column]:
    """Return the ``COUNTER_COLUMNS`` aggregates: the staged row count and a violation count per rule."""
    return [count("*").alias("rows_total"), *rule_violation_counts()]


def daily_counters(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``quality_counters`` and any ``extra_aggs`` for each date."""
    return staged.groupBy(col("event_date").alias("dt")).agg(
        *quality_counters(), *extra_aggs
    )


def no_blocking_violations() -> Column:
    """Return whether all blocking counters are 0. Missing prices and unknown segments are only warnings."""
    return (col("invalid_event_name_cnt") == 0) & (col("negative_price_cnt") == 0)


def daily_quality(counters: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily counters with a pass/fail flag for each day."""
    day_pass = no_blocking_violations().alias("day_pass")
    return counters.select(
        "dt", *COUNTER_COLUMNS, day_pass, timestamp_literal(as_of).alias("updated_at")
    )


def unpivot_counters(
    counters: DataFrame, id_columns: Sequence[str] = ("dt", "rows_total")
) -> DataFrame:
    """Unpivot the counter columns into rows of ``rule_name`` and ``cnt``."""
    values = [col(counter_name(rule)).alias(rule) for rule in QUALITY_RULES]
    return counters.unpivot(list(id_columns), values, "rule_name", "cnt")


def cumulative_counters(counters: DataFrame) -> DataFrame:
    """Return daily counters with their running totals and the latest failed date.

    The unpartitioned window processes only one row per calendar day, regardless of the size of the log.
    """
    cumulative_window = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    total_names = {
        "rows_total": "rows_to_date",
        "invalid_event_name_cnt": "invalid_to_date",
        "purchase_without_price_cnt": "without_price_to_date",
    }
    return counters.select(
        "dt",
        *total_names,
        *(
            F.sum(counter).over(cumulative_window).alias(name)
            for counter, name in total_names.items()
        ),
        F.max(when(col("invalid_event_name_cnt") > 0, col("dt")))
        .over(cumulative_window)
        .alias("last_failed_dt"),
    )


def with_baseline(counts: DataFrame, *keys: str) -> DataFrame:
    """Add the sums of ``cnt`` and ``rows_total`` over the seven calendar days before each ``dt``."""
    baseline_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("dt"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return counts.withColumns(
        {
            "baseline_cnt": coalesce(F.sum("cnt").over(baseline_window), lit(0)),
            "baseline_rows": coalesce(
                F.sum("rows_total").over(baseline_window), lit(0)
            ),
        }
    )


def detect_error_spikes(
    counters: DataFrame, factor: float = 2, min_count: int = 5
) -> DataFrame:
    """Return the days and rules whose error rate is more than ``factor`` times that of the preceding week.

    Rates are compared by cross-multiplying the counts, so rounding cannot trigger or suppress an alert.
    """
    is_spike = exceeds_by_factor(
        wide("cnt") * wide("baseline_rows"),
        factor,
        wide("baseline_cnt") * wide("rows_total"),
    )
    return (
        with_baseline(unpivot_counters(counters), "rule_name")
        .filter((col("baseline_rows") > 0) & (col("cnt") >= min_count) & is_spike)
        .select("dt", "rule_name", "cnt", "rows_total", "baseline_cnt", "baseline_rows")
    )


def error_cube(staged: DataFrame) -> DataFrame:
    """Compute the counters for every combination of platform, region and source; null means all values.

    Events are pre-aggregated at the finest grain so that the cube does not expand each event eight times.
    """
    rules = [rule for rule in QUALITY_RULES if rule != "negative_price"]
    segment_counts = staged.groupBy(*SEGMENT_COLUMNS).agg(
        count("*").alias("rows_total"),
        *rule_violation_counts(rules),
        count_if(reduce(or_, map(breaks, rules))).alias("faulty_rows"),
    )
    return (
        segment_counts.cube(*SEGMENT_COLUMNS)
        .agg(*sum_columns("rows_total", *map(counter_name, rules), "faulty_rows"))
        .filter(col("rows_total") > 0)
        .withColumn("fault_rate", ratio("faulty_rows", "rows_total"))
    )


def top_unknown_platform_sources(staged: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` traffic sources by number of events with an unknown platform."""
    sort_order = [desc("unknown_cnt"), asc("source")]
    return (
        staged.groupBy("source")
        .agg(
            count_if(breaks("unknown_platform")).alias("unknown_cnt"),
            count("*").alias("rows_total"),
        )
        .filter(col("unknown_cnt") > 0)
        .orderBy(*sort_order)
        .limit(k)
        .select(
            "source",
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "unknown_cnt",
            "rows_total",
            ratio("unknown_cnt", "rows_total").alias("unknown_rate"),
        )
    )


def failing_rows(raw: DataFrame) -> DataFrame:
    """Return one row per staged event and violated rule, with the raw value sent by the client.

    Negative prices are checked on the raw value, since staging has already set them to null.
    """
    columns = dict.fromkeys(rule.column for rule in QUALITY_RULES.values())
    conditions = {
        **{name: breaks(name) for name in QUALITY_RULES},
        "negative_price": col("raw_price") < 0,
    }
    violations = [
        when(
            conditions[name],
            struct(
                lit(name).alias("rule_name"),
                col(f"raw_{rule.column}").cast("string").alias("raw_value"),
            ),
        )
        for name, rule in QUALITY_RULES.items()
    ]
    return (
        stage_events(raw, *(f"{column} AS raw_{column}" for column in columns))
        .filter(reduce(or_, conditions.values()))
        .select(
            "event_id",
            "event_date",
            "user_id",
            inline(array_compact(array(*violations))),
        )
        .select(
            "event_id",
            "rule_name",
            col("event_date").alias("dt"),
            "user_id",
            "raw_value",
        )
    )
