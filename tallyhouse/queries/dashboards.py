"""Product and data quality dashboard widgets, computed directly from the log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import DateFilter
from tallyhouse.operators import dashboards
from tallyhouse.operators.marts import metrics_by_segment
from tallyhouse.plans.models import (
    DAILY_MODELS,
    FUNNEL,
    METRICS,
    QUALITY,
    RAW,
    build,
    compute_daily_model,
    daily_facts,
    latest_dates,
)
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.queries.models import dq_status_snapshots
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def product_overview_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each day's KPIs, funnel metrics and data quality status."""
    return dashboards.product_overview(
        *_compute_all_models(spark, data_dir, as_of).values(), as_of
    )


def kpi_latest_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the KPI cards: the latest day's five metrics with their day-over-day change."""
    return dashboards.latest_kpis(
        _compute_latest_days(spark, data_dir, METRICS, as_of, days=2), as_of
    )


def kpi_trend_long(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the KPI trend charts: a gap-filled daily series per metric, with a 7-day moving average."""
    return dashboards.kpi_trends(_compute_model(spark, data_dir, METRICS, as_of), as_of)


def kpi_by_segment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily KPIs overall and by platform, region and source, for the dashboard filters."""
    return metrics_by_segment(
        DateFilter.window(as_of).select(Dataset(spark, data_dir).cleaned())
    )


def funnel_steps_long(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the funnel chart: users per step and day, with conversion from the previous and first steps."""
    return dashboards.funnel_steps(_compute_model(spark, data_dir, FUNNEL, as_of))


def dq_status_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the data quality cards: recent event count, overall status and the latest day's error counts."""
    snapshots = dq_status_snapshots(spark, data_dir, as_of)
    return dashboards.status_cards(
        snapshots, _compute_latest_days(spark, data_dir, QUALITY, as_of, days=1), as_of
    )


def dq_errors_long(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the error trend chart: daily error count and rate per data quality rule."""
    return dashboards.error_trends(_compute_model(spark, data_dir, QUALITY, as_of))


def snapshots_last5(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five latest health snapshots after a refresh, as a quick freshness check."""
    return dashboards.latest_snapshots(dq_status_snapshots(spark, data_dir, as_of))


def table_row_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the daily tables and return row counts for them and the log, to verify that data was loaded."""
    raw = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    build(raw, warehouse, DateFilter.window(as_of), as_of)
    return dashboards.table_extents(
        {RAW: raw, **{name: warehouse.read(name) for name in DAILY_MODELS}}
    )


def _compute_model(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime
) -> DataFrame:
    return compute_daily_model(
        name, Dataset(spark, data_dir).raw(), DateFilter.window(as_of), as_of
    )


def _compute_latest_days(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime, days: int
) -> DataFrame:
    raw = Dataset(spark, data_dir).raw()
    return compute_daily_model(name, raw, latest_dates(raw, as_of, days), as_of)


def _compute_all_models(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    facts = materialize(
        daily_facts(
            DateFilter.window(as_of).select(Dataset(spark, data_dir).cleaned())
        ),
        "daily-facts",
    )
    return {name: model(facts, as_of) for name, model in DAILY_MODELS.items()}
