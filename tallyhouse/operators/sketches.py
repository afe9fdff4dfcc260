"""Approximate metrics from fixed-size sketches, for logs where exact results are too expensive.

These aggregations shuffle sketches instead of rows.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tallyhouse.domain import FUNNEL_COLUMNS
from tallyhouse.functions.events import event_name_in, purchase_price
from tallyhouse.functions.instants import DateFilter
from tallyhouse.functions.numbers import sum_amount
from tallyhouse.operators.audience import ACTIVITY_WINDOWS
from tallyhouse.operators.latency import ingestion_delay
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.staging import cleaned_column, deduplicate_events
from tallyhouse.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# A global sketch is merged in a single task from one partial sketch per scan task. Capping the
# number of scan tasks keeps the merge cost bounded as the log grows.
MAX_SCAN_TASKS = 8192


def _hll_sketch(value: Column | str) -> Column:
    return hll_sketch_agg(value, HLL_LG_CONFIG_K)


def estimate_funnel(cleaned: DataFrame) -> DataFrame:
    """Estimate active users and users per funnel step, by date and platform; null means all platforms.

    Duplicates affect the sketches only when their platform differs from the original event's, so events are
    deduplicated only where a user has multiple platforms for the same date and event name.
    """
    keys = ["event_date", "user_id", "event_name"]
    single_platform = when(
        F.min("platform") == F.max("platform"), F.min("platform")
    ).alias("platform")
    user_steps = materialize(cleaned.groupBy(*keys).agg(single_platform), "user-steps")
    multi_platform_events = lookup_join(
        cleaned, user_steps.filter(isnull("platform")).select(*keys), keys
    )
    staged = user_steps.filter(isnotnull("platform")).unionByName(
        deduplicate_events(multi_platform_events).select(user_steps.columns)
    )

    user_exprs = {"dau": col("user_id")}
    user_exprs |= {
        column: when(event_name_in(step), col("user_id"))
        for step, column in FUNNEL_COLUMNS.items()
    }
    return (
        staged.groupBy(col("event_date").alias("dt"), "platform")
        .agg(*(_hll_sketch(expr).alias(name) for name, expr in user_exprs.items()))
        .groupingSets([["dt", "platform"], ["dt"]], "dt", "platform")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in user_exprs
            )
        )
    )


def live_daily_kpis(cleaned: DataFrame) -> DataFrame:
    """Compute daily user and session estimates, and exact totals that include duplicates. Supports streaming."""
    return cleaned.groupBy(col("event_date").alias("dt")).agg(
        hll_sketch_estimate(_hll_sketch("user_id")).alias("dau"),
        hll_sketch_estimate(_hll_sketch("session_id")).alias("sessions"),
        count("*").alias("row_count"),
        count_if(event_name_in("purchase")).alias("purchase_rows"),
        sum_amount(purchase_price()).alias("purchase_amount"),
    )


def daily_user_sketches(cleaned: DataFrame) -> DataFrame:
    """Build one mergeable sketch of the active ``users`` per date."""
    return cleaned.groupBy(col("event_date").alias("dt")).agg(
        _hll_sketch("user_id").alias("users")
    )


def estimate_distinct_users(sketches: DataFrame, dates: DateFilter) -> DataFrame:
    """Merge ``daily_user_sketches`` into one row with the estimated ``users`` active on any of the dates."""
    return sketches.filter(dates.hold("dt")).agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day, 30-day and all-time users per date. The windows process one sketch per calendar day."""
    date_window = Window.orderBy(unix_date("dt"))
    frame_starts = {
        **{name: 1 - days for name, days in ACTIVITY_WINDOWS.items()},
        "users_to_date": Window.unboundedPreceding,
    }
    return sketches.select(
        "dt",
        *(
            hll_sketch_estimate(
                hll_union_agg("users").over(date_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def estimate_delay_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate ingestion delay quantiles per platform; a null platform means all rows."""
    quantiles = percentile_approx(
        "delay", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        raw.select(cleaned_column("platform"), ingestion_delay().alias("delay"))
        .coalesce(MAX_SCAN_TASKS)
        .rollup("platform")
        .agg(
            count("*").alias("row_count"),
            lit(list(percentiles)).alias("pct"),
            quantiles.alias("delay_us"),
        )
        .select("platform", "row_count", inline(arrays_zip("pct", "delay_us")))
        .select("platform", "pct", "row_count", "delay_us")
    )


def find_heavy_hitters(
    raw: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "item_id"),
    share: float = 0.005,
) -> DataFrame:
    """Return each column's values that occur in at least ``share`` of all rows, and none below half that share.

    A frequent-items sketch that tracks ``m`` values has a count error of at most ``3.5 / m`` of the
    rows. The sketch is sized to keep this under a quarter of ``share``, and the threshold is set
    halfway between the two bounds.
    """
    sketch_size = ceil(15 / share)
    top_k_aggs = [
        F.expr(f"approx_top_k({column}, {sketch_size}, {sketch_size})").alias(column)
        for column in columns
    ]
    cast_columns = [
        col(column).cast("array<struct<key_value: string, estimated_rows: bigint>>")
        for column in columns
    ]
    return (
        raw.select(*columns)
        .coalesce(MAX_SCAN_TASKS)
        .agg(count("*").alias("rows_total"), *top_k_aggs)
        .select("rows_total", *cast_columns)
        .unpivot("rows_total", list(columns), "column_name", "keys")
        .select("rows_total", "column_name", inline("keys"))
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("rows_total") * (0.75 * share))
        )
        .drop("rows_total")
    )
