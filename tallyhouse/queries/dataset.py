"""Access to the directory of input tables that the queries read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import utc
from tallyhouse.operators.staging import clean, stage_events
from tallyhouse.plans.models import SNAPSHOTS
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import ParquetLog, read_table, stream_table
from tallyhouse.sources.warehouse import Warehouse

# The default refresh time for queries, and a later one by which all pending input has been ingested.
AS_OF = utc("2024-02-10 12:00:00")
AFTER_LANDING = utc("2024-02-13 00:00:00")

TABLES = {
    "raw_events": schemas.RAW_EVENTS,
    "producer_rows": schemas.PRODUCER_ROWS,
    "event_lines": schemas.EVENT_LINES,
    "refresh_runs": schemas.REFRESH_RUNS,
    "snapshot_history": schemas.SNAPSHOT_HISTORY,
    "test_rules": schemas.TEST_RULES,
}


@dataclass(frozen=True)
class Dataset:
    """A directory containing each of ``TABLES`` as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        return stream_table(self.spark, self.path(name), TABLES[name])

    def log(self) -> ParquetLog:
        """Return the raw event log."""
        return ParquetLog(self.spark, self.path("raw_events"))

    def raw(self) -> DataFrame:
        """Read the raw events."""
        return self.log().read()

    def cleaned(self) -> DataFrame:
        """Return the cleaned events, including duplicates."""
        return clean(self.raw())

    def staged(self, *extra_columns: str) -> DataFrame:
        """Return the staged events, passing through ``extra_columns`` from the raw log."""
        return stage_events(self.raw(), *extra_columns)

    def warehouse_with_history(self) -> Warehouse:
        """Create a scratch warehouse with its snapshot table seeded from the stored history."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.table(SNAPSHOTS).replace(self.table("snapshot_history"))
        return warehouse

    def warehouse_with_log(self) -> Warehouse:
        """Create a scratch warehouse with its log seeded from the raw events."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.raw_log.start_from(self.path("raw_events"))
        return warehouse
