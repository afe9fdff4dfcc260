"""Access to the tables stored in a warehouse directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw_log import RawLog
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import DatePartitionedTable, Table, open_table

_LOG = "raw_events"


class Warehouse:
    """Named tables under one root directory in cluster storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's checkpoint directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def dated_table(self, name: str) -> DatePartitionedTable:
        """Return a handle to a date-partitioned event table, which may not exist yet."""
        return DatePartitionedTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def tables(self) -> dict[str, Table]:
        """All tables that have been written, those in groups such as ``test_failures/`` included."""
        root, candidates = Folder(self.spark, self.root), {}
        for entry in root.subfolders():
            names = (
                [entry]
                if self.table(entry).exists()
                else [f"{entry}/{name}" for name in root.subfolders(entry)]
            )
            candidates |= {
                name: open_table(self.spark, self.path(name)) for name in names
            }
        return {
            name: table
            for name, table in (candidates | {_LOG: self.raw_log.table}).items()
            if table.exists()
        }

    @cached_property
    def raw_log(self) -> RawLog:
        """The raw event log managed by this warehouse."""
        return RawLog(self.spark, self.path(_LOG))
