"""Streaming queries, each run until all available input has been processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import FUNNEL_COLUMNS
from tallyhouse.operators.marts import KPI_COLUMNS
from tallyhouse.plans.models import METRICS, read_daily_tables
from tallyhouse.queries.dataset import AFTER_LANDING, AS_OF, Dataset
from tallyhouse.sources.schemas import RAW_EVENTS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import dedup, landing, marts, monitors


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally refresh both marts and the daily data quality table from the raw event stream."""
    warehouse = Warehouse.scratch(spark)
    marts.start_daily_tables(
        Dataset(spark, data_dir).stream("raw_events"), warehouse, as_of
    ).awaitTermination()
    quality_columns = ("rows_total", "invalid_event_name_cnt", "day_pass")
    return read_daily_tables(warehouse).select(
        "dt", *KPI_COLUMNS, *FUNNEL_COLUMNS.values(), *quality_columns
    )


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live producer messages into a new raw log exactly once and return its rows."""
    warehouse = Warehouse.scratch(spark)
    landing.start_landing(
        Dataset(spark, data_dir).stream("producer_rows"), warehouse
    ).awaitTermination()
    return (
        warehouse.raw_log.read()
        .select("message_id", *RAW_EVENTS)
        .drop("experiment_id", "payload")
    )


def stream_files_to_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AFTER_LANDING
) -> DataFrame:
    """Stream JSON lines into the existing log and incrementally refresh the KPI mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_log()
    marts.start_lines_to_metrics(
        dataset.stream("event_lines"), warehouse, as_of
    ).awaitTermination()
    return warehouse.read(METRICS).drop("updated_at")


def stream_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per ten-minute window, sliding every five minutes."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_event_rate(
        Dataset(spark, data_dir).stream("raw_events"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.EVENT_RATE)


def stream_daily_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live daily KPIs with approximate distinct user and session counts."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_live_kpis(
        Dataset(spark, data_dir).stream("raw_events"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.LIVE_KPIS)


def stream_dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each platform by hour and alert when it starts sending invalid event names."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_platform_alerts(
        Dataset(spark, data_dir).stream("raw_events"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.PLATFORM_ALERTS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate events, emitting each one when it is first seen."""
    warehouse = Warehouse.scratch(spark)
    dedup.start_feed(
        Dataset(spark, data_dir).stream("raw_events"), warehouse
    ).awaitTermination()
    return warehouse.read(dedup.UNIQUE_EVENTS)


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with bounded state; rows beyond the allowed lateness are returned as rejected."""
    warehouse = Warehouse.scratch(spark)
    dedup.start_expiring_feed(
        Dataset(spark, data_dir).stream("raw_events"), warehouse
    ).awaitTermination()
    return dedup.expiring_feed_outcomes(warehouse)
