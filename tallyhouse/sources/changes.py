"""Detect which event dates in a log have changed since a table was built from it.

Each event date has a fingerprint (*stamp*) that changes whenever a file containing that date is added, replaced or
removed. A table commits its source fingerprints together with its rows. Comparing fingerprints detects appends,
late commits from slow writers and reloads of any size without rescanning previously read events.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col

from tallyhouse.functions.instants import DateFilter, timestamp_literal, utc
from tallyhouse.sources.inputs import NO_DATE, ParquetLog, partition_date
from tallyhouse.sources.raw_log import Log, RawLog
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

LOG_FILES = "census/log_files"
POSITION = "log_position"


class LogSnapshot:
    """A log snapshot with change detection; ``rows`` can be limited to those ingested up to ``high_water``."""

    def __init__(
        self, log: Log, warehouse: Warehouse, high_water: datetime | None = None
    ) -> None:
        # Capture fingerprints before reading, so a file that arrives in between counts as new on the next run.
        if isinstance(log, RawLog):
            self._stamps = log.date_stamps()
        else:
            self._stamps = _refresh_date_fingerprints(log, warehouse.table(LOG_FILES))
        self._all_rows = log.read()
        self._high_water = high_water and high_water.isoformat()
        self.rows = self._ingested(None, self._high_water)
        self._crossed: dict[str | None, set[str]] = {self._high_water: set()}

    def marks(self, recipe: str = "") -> dict:
        """Return commit metadata for rows built from this snapshot; ``recipe`` identifies the transformation."""
        return {
            POSITION: {
                "stamps": self._stamps,
                "high_water": self._high_water,
                "recipe": recipe,
            }
        }

    def stale_dates(self, *tables: Table, recipe: str = "") -> DateFilter:
        """Return the dates that are stale in any table, or all dates if one was not built with ``recipe``."""
        changed = set()
        for position in (table.mark(POSITION) for table in tables):
            if not isinstance(position, dict) or position["recipe"] != recipe:
                return DateFilter()
            changed |= {
                day for day, _ in position["stamps"].items() ^ self._stamps.items()
            }
            changed |= self._dates_between_marks(position["high_water"])
        return (
            DateFilter()
            if NO_DATE.isoformat() in changed
            else DateFilter.of([date.fromisoformat(day) for day in changed])
        )

    def _dates_between_marks(self, other_high_water: str | None) -> set[str]:
        if other_high_water not in self._crossed:
            # A missing high-water mark means no upper bound, so it sorts last.
            lower, upper = [
                *sorted(filter(None, (other_high_water, self._high_water)), key=utc),
                None,
            ][:2]
            days = (
                self._ingested(lower, upper)
                .select(partition_date())
                .distinct()
                .collect()
            )
            self._crossed[other_high_water] = {day.isoformat() for (day,) in days}
        return self._crossed[other_high_water]

    def _ingested(self, after: str | None, up_to: str | None) -> DataFrame:
        df = (
            self._all_rows.filter(col("ingested_at") > timestamp_literal(utc(after)))
            if after
            else self._all_rows
        )
        return (
            df.filter(col("ingested_at") <= timestamp_literal(utc(up_to)))
            if up_to
            else df
        )


def _refresh_date_fingerprints(log: ParquetLog, index: Table) -> dict[str, int]:
    """Update the file-to-date index, scanning only new or changed files, and return a fingerprint per date."""
    if not index.exists():
        index.replace(log.file_dates())
    else:
        files_df, index_df = log.files(), index.read()
        diff_df = (
            files_df.join(index_df, "stamp", "full")
            .filter("path IS NULL OR dt IS NULL")
            .select("path")
            .distinct()
        )
        if paths := [row.path for row in diff_df.collect()]:
            unchanged_df = index_df.join(files_df, "stamp", "semi")
            new_paths = [path for path in paths if path]
            index.replace(
                unchanged_df.unionByName(log.file_dates(*new_paths)).hint("rebalance")
                if new_paths
                else unchanged_df
            )
    return {
        day.isoformat(): fingerprint
        for day, fingerprint in index.read()
        .groupBy("dt")
        .agg(bit_xor("stamp"))
        .collect()
    }
