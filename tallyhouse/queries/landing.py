"""Ingestion of producer messages and JSON files into the raw log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.domain import FUNNEL_COLUMNS
from tallyhouse.operators.event_lines import audit_files
from tallyhouse.operators.marts import KPI_COLUMNS
from tallyhouse.operators.profiles import profile_dates
from tallyhouse.plans import landing, log_export
from tallyhouse.plans.cold_start import cold_start
from tallyhouse.plans.models import read_daily_tables
from tallyhouse.queries.dataset import AFTER_LANDING, Dataset
from tallyhouse.sources.schemas import RAW_EVENTS
from tallyhouse.sources.warehouse import Warehouse


def land_live_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each of the producer's live batches to the raw log atomically and return the landed rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_log()
    landing.land_batches(dataset.table("producer_rows"), warehouse)
    return warehouse.raw_log.landed().select("message_id", *RAW_EVENTS)


def reload_raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw log with the producer's backfill and return the new log's control totals per date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_log()
    landing.load_backfill(dataset.table("producer_rows"), warehouse, clear=True)
    return profile_dates(warehouse.raw_log.read()).select(
        col("event_date").alias("dt"),
        *("row_count", "distinct_ids", "users", "price_sum"),
        col("last_ingested_at").alias("ingested_at"),
    )


def cold_start_to_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AFTER_LANDING,
    live_only: bool = False,
) -> DataFrame:
    """Ingest producer messages, build and test the marts, and return the daily tables joined on date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_log()
    cold_start(dataset.table("producer_rows"), warehouse, as_of, live_only)
    return read_daily_tables(warehouse).select(
        "dt", *KPI_COLUMNS, *FUNNEL_COLUMNS.values(), "rows_total", "day_pass"
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return rejected messages with their rejection reasons, so they can be fixed and resent."""
    rejects = landing.record_rejects(
        Dataset(spark, data_dir).table("producer_rows"), Warehouse.scratch(spark)
    )
    return rejects.read().select(
        "message_id", "batch_id", "load_mode", "sent_at", "reason", "deliveries"
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines into a new raw log, quarantine invalid lines, and return the loaded rows."""
    warehouse = Warehouse.scratch(spark)
    landing.load_lines(Dataset(spark, data_dir).table("event_lines"), warehouse)
    return (
        warehouse.raw_log.read()
        .select("line_id", *RAW_EVENTS)
        .drop("event_id", "experiment_id", "payload")
    )


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected (by reason) and duplicate lines in each file."""
    return audit_files(Dataset(spark, data_dir).table("event_lines"))


def partition_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log partitioned by date and sorted by user and time, and return the output's control totals."""
    warehouse = Warehouse.scratch(spark)
    landing.write_partitioned_log(Dataset(spark, data_dir).raw(), warehouse)
    return profile_dates(warehouse.raw_log.read()).drop(
        "distinct_ids", "last_ingested_at"
    )


def export_and_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw log as JSON lines and return a new log rebuilt from the exported files alone."""
    warehouse = Warehouse.scratch(spark)
    log_export.export_lines(Dataset(spark, data_dir).raw(), warehouse.path("export"))
    landing.replay_lines(
        log_export.read_lines(spark, warehouse.path("export")), warehouse
    )
    return warehouse.raw_log.read().select(*RAW_EVENTS)
