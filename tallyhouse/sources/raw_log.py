"""The raw event log written by the ingestion jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.instants import DateFilter, utc_date
from tallyhouse.sources.inputs import (
    NO_DATE,
    ParquetLog,
    limit_scan_tasks,
    create_empty_df,
    parquet_scan_sql,
)
from tallyhouse.sources.schemas import RAW_EVENTS
from tallyhouse.sources.tables import DatePartitionedTable

# Each row stores its source message or line ID to make ingestion idempotent.
STORED_COLUMNS = {
    **RAW_EVENTS,
    "message_id": "bigint",
    "line_id": "bigint",
    "event_date": "date",
}


class _LogTable(DatePartitionedTable):
    """A log's backing table. Its views expose only the raw event columns and include any base log rows."""

    def query(self) -> str:
        landed_sql = parquet_scan_sql(
            f"{self.path}/data", self.current().folders, RAW_EVENTS
        )
        if path := self.mark("started_from"):
            return f"{landed_sql} UNION ALL {ParquetLog(self.spark, path).query(f'{self.path}/schema')}"
        return landed_sql


class RawLog:
    """An append-only event log, partitioned by date and sorted by user and time within each file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = _LogTable(
            spark, path, cluster_by=("user_id", "event_time", "event_id")
        )

    def start_from(self, path: str) -> RawLog:
        """Initialize this log as a shallow clone of a base Parquet log, which must no longer change.

        The base log's files are referenced in place and are never copied or modified.
        """
        if self.table.current().version:
            raise ValueError(f"the log at {self.table.path} has already been started")
        self.table.set_marks(started_from=path)
        return self

    def last_event_id(self) -> int:
        """Return an upper bound on event IDs, scanning the log only if the last write did not record one."""
        recorded_id = (
            self.table.mark("last_event_id") if self.table.current().version else 0
        )
        return (
            (self.read().agg(F.max("event_id")).first()[0] or 0)
            if recorded_id is None
            else recorded_id
        )

    def landed(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the rows written through this class, excluding the base log."""
        if not self.table.exists():
            return create_empty_df(self.spark, STORED_COLUMNS)
        return self.table.read() if dates is None else self.table.read_dates(dates)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the log, including any base log rows, optionally filtered to ``dates``."""
        limit_scan_tasks(self.spark)
        df = self.landed(dates)
        if path := self.table.mark("started_from"):
            base_df = (
                ParquetLog(self.spark, path)
                .read()
                .withColumn("event_date", utc_date("event_time"))
            )
            base_df = base_df if dates is None else DateFilter.of(dates).select(base_df)
            df = df.unionByName(base_df, allowMissingColumns=True)
        return df

    def write(
        self, events: DataFrame, last_event_id: int | None, clear: bool = False, **marks
    ) -> None:
        """Atomically append events with preassigned IDs, or overwrite the log if ``clear`` is set.

        Missing columns are filled with nulls.
        """
        dated_df = events.withColumn("event_date", utc_date("event_time"))
        df = create_empty_df(self.spark, STORED_COLUMNS).unionByName(
            dated_df, allowMissingColumns=True
        )
        df = df.selectExpr(*STORED_COLUMNS)
        if clear:
            self.table.replace(df, last_event_id=last_event_id, **marks)
        else:
            self.table.append(df, last_event_id=last_event_id, **marks)

    def date_stamps(self) -> dict[str, str]:
        """Return a fingerprint of each date's directory paths. The base log is assigned to ``NO_DATE``."""
        folders_by_date = self.table.folders_by_date()
        if path := self.table.mark("started_from"):
            folders_by_date[NO_DATE].append(path)
        return {
            day.isoformat(): _digest(*folders)
            for day, folders in folders_by_date.items()
        }

    def view(self) -> str:
        """Publish a persistent view and return its name. It reflects writes from any session sharing the catalog."""
        name = f"{self.spark.catalog.currentDatabase()}.raw_events_{_digest(self.table.path)}"
        self.table.publish(name)
        return name


def _digest(*parts: str) -> str:
    return sha256(" ".join(parts).encode()).hexdigest()[:16]


# Any log that jobs can read, either external or warehouse-managed.
Log = ParquetLog | RawLog
