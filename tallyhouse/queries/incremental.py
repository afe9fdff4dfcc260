"""Incremental refreshes, demonstrated by replaying past runs against point-in-time views of the raw log."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.domain import FUNNEL_COLUMNS
from tallyhouse.functions.instants import DateFilter, timestamp_literal, utc
from tallyhouse.operators.marts import KPI_COLUMNS
from tallyhouse.operators.staging import filter_as_of
from tallyhouse.plans import incremental, models
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.sources.warehouse import Warehouse

UPSERT_RUNS = (utc("2024-01-20 00:00:00"), utc("2024-02-05 00:00:00"), AS_OF)
PREVIOUS_REFRESH = utc("2024-02-10 00:00:00")
BUILT_BEFORE_BACKFILL = utc("2024-01-22 00:00:00")


def upsert_mart_window(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = UPSERT_RUNS
) -> DataFrame:
    """Upsert each run's lookback window into the marts and return the KPI mart, including retained history."""
    raw_df = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    for as_of in runs:
        incremental.upsert_window(filter_as_of(raw_df, as_of), warehouse, as_of)
    return warehouse.read(models.METRICS)


def refresh_touched_dates(
    spark: SparkSession,
    data_dir: str,
    previous: datetime = PREVIOUS_REFRESH,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the daily tables, rebuild only the dates with newly ingested rows, and return the funnel mart.

    ``written_by_run`` is derived from ``updated_at`` and identifies which of the two runs wrote each row.
    """
    log = Dataset(spark, data_dir).log()
    warehouse = Warehouse.scratch(spark)
    incremental.refresh_touched(log, warehouse, previous, replay=True)
    incremental.refresh_touched(log, warehouse, as_of)
    run_number = when(col("updated_at") == timestamp_literal(as_of), 2).otherwise(1)
    return (
        warehouse.read(models.FUNNEL)
        .withColumn("written_by_run", run_number)
        .drop("updated_at")
    )


def incremental_health_snapshots(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = (PREVIOUS_REFRESH, AS_OF),
) -> DataFrame:
    """Refresh only the dates with new rows and compute each run's health snapshot from the stored daily counters."""
    log = Dataset(spark, data_dir).log()
    warehouse = Warehouse.scratch(spark)
    for as_of in runs:
        incremental.refresh_touched(log, warehouse, as_of, replay=True)
        incremental.take_snapshot(filter_as_of(log.read(), as_of), warehouse, as_of)
    return warehouse.read(models.SNAPSHOTS)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 5),
    last: date = date(2024, 1, 18),
    built_at: datetime = BUILT_BEFORE_BACKFILL,
) -> DataFrame:
    """Build the daily tables as of ``built_at``, then backfill a date range to include late-arriving rows."""
    is_backfilled = DateFilter(first, last).hold("dt").alias("backfilled")
    raw_df = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    models.build(filter_as_of(raw_df, built_at), warehouse, DateFilter(), built_at)
    incremental.backfill(raw_df, warehouse, first, last, AS_OF)
    daily_df = models.read_daily_tables(warehouse)
    return daily_df.select(
        "dt",
        *KPI_COLUMNS,
        *FUNNEL_COLUMNS.values(),
        "rows_total",
        "day_pass",
        is_backfilled
    )
