"""CLI commands for running jobs. Each parameter is populated from the command-line option of the same name.

If a command returns a DataFrame, it is printed or written to ``--output``.
"""

import logging
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import utc
from tallyhouse.plans import (
    cold_start,
    data_tests,
    database_import,
    incremental,
    landing,
    log_export,
    models,
    monitoring,
    serving,
)
from tallyhouse.plans.refresh import JournaledRefresh, RefreshCycle
from tallyhouse.queries.catalog import find_queries
from tallyhouse.sources import schemas
from tallyhouse.sources.database import DatabaseLog
from tallyhouse.sources.inputs import ParquetLog, read_table, stream_table
from tallyhouse.sources.raw_log import Log
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import dedup, marts, monitors
from tallyhouse.streaming.landing import start_landing

logger = logging.getLogger(__name__)

# Streaming job name -> (start function, input schema).
STREAMS = {
    "landing": (start_landing, schemas.PRODUCER_ROWS),
    "daily-tables": (marts.start_daily_tables, schemas.RAW_EVENTS),
    "lines-to-metrics": (marts.start_lines_to_metrics, schemas.EVENT_LINES),
    "event-rate": (monitors.start_event_rate, schemas.RAW_EVENTS),
    "live-kpis": (monitors.start_live_kpis, schemas.RAW_EVENTS),
    "platform-alerts": (monitors.start_platform_alerts, schemas.RAW_EVENTS),
    "feed": (dedup.start_feed, schemas.RAW_EVENTS),
    "expiring-feed": (dedup.start_expiring_feed, schemas.RAW_EVENTS),
}


def start_cold(
    warehouse: Warehouse, messages: str, as_of: datetime | None, live_only: bool
) -> DataFrame:
    """Overwrite the log with the producer's backfill, ingest the live batches, then build and test all models."""
    return cold_start.cold_start(
        _read_deliveries(warehouse, messages), warehouse, as_of, live_only
    )


def land_batches(warehouse: Warehouse, messages: str) -> None:
    """Append the producer's live batches to the log, committing each batch atomically."""
    landing.land_batches(_read_deliveries(warehouse, messages), warehouse)


def load_backfill(warehouse: Warehouse, messages: str, clear: bool) -> None:
    """Load the producer's historical messages into the log in a single commit."""
    landing.load_backfill(_read_deliveries(warehouse, messages), warehouse, clear)


def load_lines(warehouse: Warehouse, lines: str) -> None:
    """Append JSON lines to the log and quarantine invalid records."""
    landing.load_lines(
        read_table(warehouse.spark, lines, schemas.EVENT_LINES), warehouse
    )


def copy_log(warehouse: Warehouse, source: str) -> None:
    """Overwrite the warehouse log with a copy of a Parquet log, partitioned by date and sorted by user and time."""
    landing.write_partitioned_log(ParquetLog(warehouse.spark, source).read(), warehouse)


def import_log(
    warehouse: Warehouse, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Incrementally import new log rows from the source database over JDBC."""
    row_count = database_import.import_new_rows(
        DatabaseLog(warehouse.spark, url, table, properties), warehouse.raw_log
    )
    logger.info("imported %d rows", row_count)


def export_log(warehouse: Warehouse, log: Log, folder: str) -> None:
    """Export log rows to a directory as JSON lines, skipping rows already exported there."""
    log_export.export_lines(log.read(), folder)


def replay_log(warehouse: Warehouse, folder: str) -> None:
    """Append exported JSON lines to the log, preserving their IDs, and quarantine invalid records."""
    landing.replay_lines(log_export.read_lines(warehouse.spark, folder), warehouse)


def refresh(
    warehouse: Warehouse,
    log: Log,
    as_of: datetime | None,
    days_back: int,
    health_window: timedelta | None,
) -> DataFrame:
    """Refresh all models for the dates that changed in the log, take a health snapshot and run the data tests."""
    cycle = RefreshCycle(log, warehouse, as_of, days_back, health_window=health_window)
    cycle.run()
    return cycle.summary()


def refresh_scheduled(
    warehouse: Warehouse,
    log: Log,
    as_of: datetime | None,
    days_back: int,
    health_window: timedelta | None,
) -> None:
    """Resume any interrupted refresh, then refresh from rows ingested up to --as-of unless that run has completed."""
    JournaledRefresh(log, warehouse, days_back, health_window).run([utc(as_of)])


def refresh_window(
    warehouse: Warehouse, log: Log, as_of: datetime | None, days_back: int
) -> DataFrame:
    """Upsert the lookback window into both marts, retain older dates, and run the data tests."""
    incremental.upsert_window(log.read(), warehouse, as_of, days_back)
    return _test_results(warehouse, log)


def refresh_touched(
    warehouse: Warehouse,
    log: Log,
    as_of: datetime | None,
    health_window: timedelta | None,
) -> DataFrame:
    """Rebuild changed dates in the full-history daily tables, take a health snapshot and run the data tests."""
    as_of = utc(as_of)
    incremental.refresh_touched(log, warehouse, as_of)
    incremental.take_snapshot(log.read(), warehouse, as_of)
    if health_window:
        monitoring.check_recent_health(log.read(), warehouse, as_of, health_window)
    return _test_results(warehouse, log)


def refresh_dates(
    warehouse: Warehouse, log: Log, first: date, last: date, as_of: datetime | None
) -> DataFrame:
    """Backfill a date range in the three daily tables, leaving other dates unchanged, and run the data tests."""
    incremental.backfill(log.read(), warehouse, first, last, as_of)
    return _test_results(warehouse, log)


def merge_staging(warehouse: Warehouse, source: str, delivery: int) -> None:
    """Merge a batch of raw events into the persisted staging table."""
    raw_events = ParquetLog(warehouse.spark, source).read()
    incremental.merge_into_staging(
        raw_events, warehouse.dated_table(incremental.STAGED_EVENTS), delivery
    )


def run_rules(warehouse: Warehouse, log: Log, rules: str) -> DataFrame:
    """Run the data tests defined in a rules table."""
    rules_df = read_table(warehouse.spark, rules, schemas.TEST_RULES)
    return data_tests.run_rules(
        rules_df, data_tests.event_tables(log.read()), warehouse
    )


def raise_alerts(warehouse: Warehouse) -> DataFrame:
    """Add an alert to the outbox for each new health status transition from pass to fail."""
    return monitoring.raise_alerts(warehouse.read(models.SNAPSHOTS), warehouse).read()


def drill_down(warehouse: Warehouse, log: Log) -> None:
    """Rebuild the drill-down table of failing events for each data-quality counter."""
    monitoring.store_failing_rows(log.read(), warehouse)


def stream(
    warehouse: Warehouse,
    job: str,
    source: str,
    every: timedelta | None,
    as_of: datetime | None,
) -> None:
    """Start or resume a streaming job that reads Parquet files as they arrive in a directory."""
    start_job, schema = STREAMS[job]
    kwargs = {"as_of": as_of} if "as_of" in signature(start_job).parameters else {}
    start_job(
        stream_table(warehouse.spark, source, schema), warehouse, every=every, **kwargs
    ).awaitTermination()


def compact(warehouse: Warehouse) -> None:
    """Compact small files in all tables and print unreferenced directories. Must not run alongside other writers."""
    for table in warehouse.tables().values():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def register(warehouse: Warehouse, log: Log, database: str) -> None:
    """Register live views over the log, staging and reporting tables in the Spark catalog for BI tools."""
    serving.register_in_catalog(log, warehouse, database)


def sql(
    warehouse: Warehouse, log: Log, statement: str, as_of: datetime | None
) -> DataFrame:
    """Run SQL against the log, staging, warehouse tables and dashboard widgets; SHOW VIEWS lists them."""
    serving.publish_views(log, warehouse, as_of)
    return warehouse.spark.sql(statement)


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined report or job on a directory of input tables."""
    return find_queries()[name](spark, tables)


def _read_deliveries(warehouse: Warehouse, path: str) -> DataFrame:
    return read_table(warehouse.spark, path, schemas.PRODUCER_ROWS)


def _test_results(warehouse: Warehouse, log: Log) -> DataFrame:
    cycle = RefreshCycle(log, warehouse)
    cycle.take_census()
    return cycle.run_tests()


COMMANDS = (
    *(
        start_cold,
        land_batches,
        load_backfill,
        load_lines,
        copy_log,
        import_log,
        export_log,
        replay_log,
    ),
    *(
        refresh,
        refresh_scheduled,
        refresh_window,
        refresh_touched,
        refresh_dates,
        merge_staging,
    ),
    *(run_rules, raise_alerts, drill_down, stream, compact, register, sql, query),
)
