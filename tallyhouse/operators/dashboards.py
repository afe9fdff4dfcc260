"""Datasets for the product and data quality dashboards.

These operators read the marts and quality tables (one row per day or per refresh), never the
events. Window sizes therefore depend on the date range rather than on event volume.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhouse.domain import LOOKBACK_DAYS, FUNNEL_COLUMNS
from tallyhouse.functions.instants import utc, utc_date
from tallyhouse.functions.numbers import ratio, row_weight
from tallyhouse.operators.marts import KPI_COLUMNS, STEP_RATIOS
from tallyhouse.operators.quality import unpivot_counters

_METRIC_TYPE = "decimal(24,6)"
_SHARE_TYPE = "decimal(18,6)"
_MOVING_AVERAGE_DAYS = 7


def join_daily_tables(*daily_tables: DataFrame) -> DataFrame:
    """Inner-join daily tables covering the same dates on ``dt``, dropping their ``updated_at`` columns."""
    return reduce(
        lambda left, right: left.join(right, "dt"),
        (table.drop("updated_at") for table in daily_tables),
    )


def product_overview(
    metrics: DataFrame, funnel: DataFrame, quality: DataFrame, as_of: datetime
) -> DataFrame:
    """Return daily KPIs and funnel metrics, with each day's quality status and whether it has closed."""
    return join_daily_tables(metrics, funnel, quality).select(
        "dt",
        *KPI_COLUMNS,
        *FUNNEL_COLUMNS.values(),
        *STEP_RATIOS,
        "day_pass",
        (col("dt") < _as_of_date(as_of)).alias("day_closed"),
    )


def latest_kpis(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Return each KPI's latest value and day-over-day change, ignoring dates after ``as_of``."""
    latest_two_days = (
        metrics.filter(col("dt") <= _as_of_date(as_of)).orderBy(desc("dt")).limit(2)
    )
    return (
        _unpivot_metrics(latest_two_days)
        .withColumn("previous_value", _previous_day_value("metric_value", "metric"))
        .withColumn("latest", F.max("dt").over(Window.partitionBy("metric")))
        .filter(col("dt") == col("latest"))
        .withColumn(
            "delta", (col("metric_value") - col("previous_value")).cast(_METRIC_TYPE)
        )
        .select("metric", "dt", "metric_value", "previous_value", "delta")
    )


def kpi_trends(
    metrics: DataFrame, as_of: datetime, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build a zero-filled daily series per KPI through ``as_of``, with a 7-day moving average for full windows."""
    date_spine = metrics.sparkSession.range(days_back + 1, numPartitions=1).select(
        date_sub(_as_of_date(as_of), col("id").cast("int")).alias("dt")
    )
    window = (
        Window.partitionBy("metric")
        .orderBy("dt")
        .rowsBetween(1 - _MOVING_AVERAGE_DAYS, 0)
    )
    moving_average = when(
        count("*").over(window) == _MOVING_AVERAGE_DAYS,
        F.sum("metric_value").over(window) / _MOVING_AVERAGE_DAYS,
    )
    return (
        _unpivot_metrics(date_spine.join(metrics, "dt", "left"))
        .withColumn("metric_value", coalesce("metric_value", lit(0).cast(_METRIC_TYPE)))
        .withColumn("avg_7d", moving_average.cast(_METRIC_TYPE))
    )


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Return user counts per day and funnel step, with conversion rates from the previous and first steps."""
    columns = list(FUNNEL_COLUMNS.values())
    steps = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(step).alias("step"),
            col(columns[index]).alias("users"),
            col(columns[max(index - 1, 0)]).alias("users_before"),
        )
        for index, step in enumerate(FUNNEL_COLUMNS)
    ]
    return funnel.select("dt", columns[0], inline(array(*steps))).select(
        "dt",
        "step_no",
        "step",
        "users",
        when(col("step_no") > 1, ratio("users", "users_before", _SHARE_TYPE)).alias(
            "share_of_previous"
        ),
        ratio("users", columns[0], _SHARE_TYPE).alias("share_of_first"),
    )


def error_trends(quality: DataFrame) -> DataFrame:
    """Return each quality rule's daily error count, error rate and day-over-day change in count."""
    return unpivot_counters(quality).select(
        "dt",
        "rule_name",
        "cnt",
        ratio("cnt", "rows_total").alias("rate"),
        (col("cnt") - _previous_day_value("cnt", "rule_name")).alias("cnt_change"),
    )


def latest_snapshots(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` latest health snapshots, ranked by ``recency`` (1 is the newest)."""
    newest_first = desc("check_ts")
    recency = row_number().over(Window.orderBy(newest_first))
    return snapshots.orderBy(newest_first).limit(k).withColumn("recency", recency)


def status_cards(
    snapshots: DataFrame, quality: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with the latest snapshot's event count and status, and the latest daily counters up to ``as_of``."""
    latest_snapshot = latest_snapshots(snapshots, 1).select(
        "check_ts", "events_last_10m", "overall_pass"
    )
    latest_quality = (
        quality.filter(col("dt") <= _as_of_date(as_of))
        .orderBy(desc("dt"))
        .limit(1)
        .drop("updated_at")
    )
    combined = latest_snapshot.unionByName(latest_quality, allowMissingColumns=True)
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def table_extents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the UTC date range of its first date or timestamp column."""

    def select_dates(name: str, table: DataFrame) -> DataFrame:
        column, dtype = next(
            field for field in table.dtypes if field[1] in ("date", "timestamp")
        )
        return table.select(
            lit(name),
            col(column) if dtype == "date" else utc_date(column),
            row_weight(table),
        )

    # Add a zero-weight placeholder row per table so that empty tables appear in the result.
    placeholder_rows = next(iter(tables.values())).sparkSession.sql(
        "SELECT explode(:names) AS relation, date(NULL) AS day, 0L AS weight",
        {"names": list(tables)},
    )
    table_dates = reduce(
        DataFrame.union,
        (select_dates(name, table) for name, table in tables.items()),
        placeholder_rows,
    )
    return table_dates.groupBy("relation").agg(
        F.sum("weight").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def _as_of_date(as_of: datetime) -> Column:
    return lit(utc(as_of).date())


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    values = [col(name).cast(_METRIC_TYPE).alias(name) for name in KPI_COLUMNS]
    return metrics.unpivot("dt", values, "metric", "metric_value")


def _previous_day_value(column: str, partition_column: str) -> Column:
    return F.max(column).over(
        Window.partitionBy(partition_column)
        .orderBy(unix_date("dt"))
        .rangeBetween(-1, -1)
    )
