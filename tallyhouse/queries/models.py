"""Queries for the staging view, marts, data quality tables and their refresh cycle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import LOOKBACK_DAYS
from tallyhouse.functions.instants import DateFilter, utc
from tallyhouse.operators.health import health_snapshot
from tallyhouse.plans import models
from tallyhouse.plans.refresh import JournaledRefresh, RefreshCycle
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.sources.warehouse import Warehouse

CYCLES = (utc("2024-02-09 23:55:00"), utc("2024-02-10 00:00:00"), AS_OF)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of cleaned, deduplicated events that all models are built on."""
    return models.publish_staging_view(Dataset(spark, data_dir).log())


def mart_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild the table of daily active users, sessions, orders, revenue and conversion."""
    return _rebuilt(Dataset(spark, data_dir), models.METRICS, as_of, days_back)


def mart_funnel_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild the table of daily users per funnel step."""
    return _rebuilt(Dataset(spark, data_dir), models.FUNNEL, as_of, days_back)


def dq_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild the table of daily data quality issue counts and statuses, and return it ordered by date."""
    return _rebuilt(Dataset(spark, data_dir), models.QUALITY, as_of, days_back).orderBy(
        "dt"
    )


def dq_status_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Take a health snapshot, merge it into the stored history, and return the full history."""
    dataset = Dataset(spark, data_dir)
    return models.store_snapshots(
        health_snapshot(dataset.cleaned(), as_of), dataset.warehouse_with_history()
    ).read()


def refresh_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a complete refresh cycle and return the size, dates and test results of each relation."""
    dataset = Dataset(spark, data_dir)
    cycle = RefreshCycle(dataset.log(), dataset.warehouse_with_history(), as_of)
    cycle.run()
    return cycle.summary()


def scheduled_refresh_restart(
    spark: SparkSession, data_dir: str, cycles: Sequence[datetime] = CYCLES
) -> DataFrame:
    """Simulate a failure midway through the second refresh cycle, restart, and return the history of all cycles."""
    event_log = Dataset(spark, data_dir).log()
    warehouse = Warehouse.scratch(spark)
    initial_refresh = JournaledRefresh(event_log, warehouse)
    initial_refresh.run(cycles[:1])
    interrupted_cycle = initial_refresh.begin(cycles[1])
    interrupted_cycle.take_census()
    interrupted_cycle.take_snapshot()

    restarted_refresh = JournaledRefresh(event_log, warehouse)
    restarted_refresh.run(cycles)
    return restarted_refresh.history()


def _rebuilt(dataset: Dataset, name: str, as_of: datetime, days_back: int) -> DataFrame:
    model_df = models.compute_daily_model(
        name, dataset.raw(), DateFilter.window(as_of, days_back), as_of
    )
    return Warehouse.scratch(dataset.spark).table(name).replace(model_df).read()
