"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial writes to readers and loses the old data if
the job fails. Instead, each change is written to a new directory, and a small commit file then lists
the directories that make up the table::

    <table>/data/write=<id>/...        immutable data files
    <table>/commits/<version>.json     schema, active directories and marks

Marks are job-defined commit metadata, such as a high-water mark. They are committed atomically with
the data, which makes jobs safe to rerun. A table supports one writer at a time. Files are never
deleted here: ``unused_folders`` lists what a retention job can remove.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.sources.files import Folder, write_parquet
from tallyhouse.sources.inputs import create_empty_df, parquet_scan_sql
from tallyhouse.sources.schemas import to_ddl
from tallyhouse.sources.views import register_dependent_view, refresh_dependent_views

logger = logging.getLogger(__name__)

# Auto-compaction threshold; frequent appends would otherwise accumulate small directories indefinitely.
MAX_UNMERGED_WRITES = 64

# Directories use Hive-style partition names so that a single scan can read many of them.
_WRITTEN, _MERGED = "write=w", "write=m"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 is the state before the first commit."""

    version: int = 0
    schema: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)


class Table:
    """An unpartitioned table updated by appends or full rewrites, such as a mart with one row per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._seen = Commit()

    def current(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing them all."""
        version, step = self._seen.version, 1
        while step:
            if self._folder.has(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._seen.version:
            self._seen = Commit(
                **json.loads(self._folder.read_text(_commit_file(version)))
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self.current().schema)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the latest commit, or ``default`` if it is not set."""
        return self.current().marks.get(name, default)

    def set_marks(self, **marks) -> None:
        """Update marks in a metadata-only commit."""
        base = self.current()
        self._commit(base, base.schema, base.folders, marks)

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later commits do not affect the returned DataFrame."""
        commit = self.current()
        return self._scan(commit, commit.folders)

    def query(self) -> str:
        """Build SQL that reads the latest version, for sessions that do not have this package."""
        commit = self.current()
        return parquet_scan_sql(f"{self.path}/data", commit.folders, commit.schema)

    def publish(self, view_name: str) -> None:
        """Register a persistent view of the table that is refreshed on every commit."""
        register_dependent_view(self.spark, self._folder, view_name, self.query)

    def replace(self, df: DataFrame, **marks) -> Self:
        """Overwrite the table with ``df``, discarding the existing marks along with the old rows."""
        return self._rewrite(Commit(self.current().version), df, marks)

    def append(self, df: DataFrame, **marks) -> Self:
        """Append ``df`` to the table."""
        base = self.current()
        return self._extend(base, base.folders, df, marks)

    def upsert(self, df: DataFrame, keys: Sequence[str], **marks) -> Self:
        """Upsert ``df`` on ``keys``, replacing matching rows and inserting the rest."""
        base = self.current()
        if base.folders:
            self._check_columns(base, df)
            existing_df = self._scan(base, base.folders).withColumn("_age", lit(1))
            combined_df = df.withColumn("_age", lit(0)).unionByName(existing_df)
            row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
            df = (
                combined_df.withColumn("_place", row_number)
                .filter("_place = 1")
                .drop("_age", "_place")
            )
        return self._rewrite(base, df, marks)

    def insert_missing(self, df: DataFrame, keys: Sequence[str], **marks) -> Self:
        """Insert only the rows whose key is not already in the table."""
        if self.exists():
            df = df.join(self.read(), list(keys), "left_anti").select(df.columns)
        return self.append(df, **marks)

    def replace_where(self, condition: Column, df: DataFrame, **marks) -> Self:
        """Replace the existing rows that match ``condition`` with ``df``."""
        base = self.current()
        if base.folders:
            retained_df = self._scan(base, base.folders).filter(
                ~condition.eqNullSafe(True)
            )
            df = df.unionByName(retained_df).hint("rebalance")
        return self._rewrite(base, df, marks)

    def compact(self, max_writes: int = 1) -> None:
        """Compact the table, or each partition, with over ``max_writes`` uncompacted writes. No row is compacted twice."""
        base = self.current()
        uncompacted = defaultdict(list)
        for folder in base.folders:
            if folder.startswith(_WRITTEN):
                uncompacted[folder.partition("/")[2]].append(folder)
        to_compact = {
            folder
            for folders in uncompacted.values()
            if len(folders) > max_writes
            for folder in folders
        }
        if to_compact:
            compacted = self._write(
                self._scan(base, sorted(to_compact)).hint("rebalance"), _MERGED
            )
            self._commit(
                base,
                base.schema,
                [folder for folder in base.folders if folder not in to_compact]
                + compacted,
                {},
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and failed writes. Call only when no writer is active."""
        active_folders = {folder.partition("/")[0] for folder in self.current().folders}
        return [
            self._data_path(name)
            for name in self._folder.subfolders("data")
            if name not in active_folders
        ]

    def _data_path(self, folder: str = "") -> str:
        return f"{self.path}/data/{folder}"

    def _check_columns(self, base: Commit, df: DataFrame) -> None:
        if base.schema and base.schema != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has columns ({to_ddl(base.schema)}), not ({to_ddl(dict(df.dtypes))})"
            )

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        if not commit.schema:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not folders:
            return create_empty_df(self.spark, commit.schema)
        reader = self.spark.read.schema(to_ddl(commit.schema)).option(
            "basePath", self._data_path()
        )
        return reader.parquet(*map(self._data_path, folders)).selectExpr(*commit.schema)

    def _write(self, df: DataFrame, prefix: str = _WRITTEN) -> list[str]:
        folder = prefix + uuid4().hex
        write_parquet(df, self._data_path(folder))
        return [folder]

    def _extend(
        self, base: Commit, retained_folders: list[str], df: DataFrame, marks: dict
    ) -> Self:
        self._check_columns(base, df)
        self._commit(base, dict(df.dtypes), retained_folders + self._write(df), marks)
        self.compact(MAX_UNMERGED_WRITES)
        return self

    def _rewrite(self, base: Commit, df: DataFrame, marks: dict) -> Self:
        self._commit(base, dict(df.dtypes), self._write(df), marks)
        return self

    def _commit(
        self, base: Commit, schema: dict[str, str], folders: list[str], marks: dict
    ) -> None:
        commit = Commit(base.version + 1, schema, folders, {**base.marks, **marks})
        self._folder.create_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._seen = commit
        refresh_dependent_views(self.spark, self._folder, self.query)
        logger.info("%s is at version %d", self.path, commit.version)


class DatePartitionedTable(Table):
    """An event table partitioned by ``event_date``, so that dates can be read and overwritten independently.

    With ``cluster_by``, each write is range-partitioned and sorted by those columns. With or without
    clustering, a high-volume date is split across as many files and tasks as needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, cluster_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self._cluster_by = cluster_by

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given date partitions. Other partitions are pruned before file listing."""
        commit, target_dates = self.current(), set(dates)
        return self._scan(
            commit,
            [
                folder
                for folder in commit.folders
                if _parse_partition_date(folder) in target_dates
            ],
        )

    def replace_dates(
        self,
        dates: Collection[date],
        df: DataFrame,
        retained_df: DataFrame | None = None,
        **marks,
    ) -> Self:
        """Atomically drop the given date partitions and append ``df``, which may contain any dates.

        ``retained_df`` holds rows to keep from those partitions. It is already partitioned by date, so it is not shuffled.
        """
        base, dropped_dates = self.current(), set(dates)
        folders = [
            folder
            for folder in base.folders
            if _parse_partition_date(folder) not in dropped_dates
        ]
        if retained_df is not None:
            self._check_columns(base, retained_df)
            folders += self._write_as_spread(retained_df, _WRITTEN)
        return self._extend(base, folders, df, marks)

    def folders_by_date(self) -> dict[date, list[str]]:
        """Return the active directories grouped by partition date."""
        grouped = defaultdict(list)
        for folder in self.current().folders:
            grouped[_parse_partition_date(folder)].append(folder)
        return grouped

    def dates_changed_since(self, version: int) -> set[date]:
        """Return the dates whose directories differ between ``version`` and the latest version."""
        previous_folders = (
            json.loads(self._folder.read_text(_commit_file(version)))["folders"]
            if version
            else []
        )
        return {
            _parse_partition_date(folder)
            for folder in set(previous_folders) ^ set(self.current().folders)
        }

    def _write(self, df: DataFrame, prefix: str = _WRITTEN) -> list[str]:
        range_keys = ["event_date", *self._cluster_by]
        partitioned_df = (
            df.repartitionByRange(*range_keys)
            if self._cluster_by
            else df.hint("rebalance", "event_date")
        )
        return self._write_as_spread(partitioned_df, prefix)

    def _write_as_spread(self, df: DataFrame, prefix: str) -> list[str]:
        folder = prefix + uuid4().hex
        write_parquet(
            df.sortWithinPartitions("event_date", *self._cluster_by),
            self._data_path(folder),
            "event_date",
        )
        names = self._folder.subfolders(f"data/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith("event_date=")]


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path``, inferring from its directory layout whether it is partitioned by date."""
    table = Table(spark, path)
    return (
        DatePartitionedTable(spark, path)
        if any("/event_date=" in folder for folder in table.current().folders)
        else table
    )


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
