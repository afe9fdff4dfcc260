"""Helpers for timestamps, UTC dates and fixed-length time buckets.

All calculations use epoch time, so results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tallyhouse.domain import LOOKBACK_DAYS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(moment: datetime | str | None = None) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC, defaulting to now. Naive values are treated as UTC."""
    if moment is None:
        return datetime.now(UTC)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = value if isinstance(value, timedelta) else utc(value) - EPOCH
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_literal(moment: datetime | None) -> Column:
    """Build a timestamp literal, or a null timestamp for ``None``."""
    return timestamp_micros(lit(moment and to_micros(moment)).cast("bigint"))


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate in UTC rather than in the driver's local time zone."""
    epoch_micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if epoch_micros is None else from_micros(epoch_micros)


def utc_date_sql(column: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({column}) / {DAY // SECOND}) AS INT))"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(column))


def period_index(moment: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains a timestamp."""
    return floor(unix_seconds(moment) / (interval // SECOND))


def period_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_seconds(index.cast("bigint") * (interval // SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


@dataclass(frozen=True)
class DateFilter:
    """A filter on UTC dates: an inclusive range with optional bounds, or an explicit set of dates within a range."""

    first: date | None = None
    last: date | None = None
    listed: frozenset[date] | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the date range is reversed: {self.first} is after {self.last}"
            )

    @classmethod
    def window(cls, as_of: datetime, days_back: int = LOOKBACK_DAYS) -> DateFilter:
        """Create the marts' lookback filter, starting ``days_back`` days before ``as_of`` with no upper bound."""
        return cls(first=utc(as_of).date() - timedelta(days=days_back))

    @classmethod
    def of(cls, dates: Collection[date]) -> DateFilter:
        """Create a filter that matches only the given dates."""
        return cls(min(dates, default=None), max(dates, default=None), frozenset(dates))

    @property
    def is_empty(self) -> bool:
        """Whether the filter has an empty date set and therefore matches nothing."""
        return self.listed is not None and not self.listed

    def hold(self, column: str) -> Column:
        """Build the filter predicate for a date column."""
        conditions = []
        if self.first:
            conditions.append(f"{column} >= DATE'{self.first}'")
        if self.last:
            conditions.append(f"{column} <= DATE'{self.last}'")
        if self.listed is not None:
            literals = ", ".join(f"DATE'{day}'" for day in sorted(self.listed))
            conditions.append(f"{column} IN ({literals})" if literals else "false")
        return expr(" AND ".join(conditions) or "true")

    def select(self, events: DataFrame) -> DataFrame:
        """Filter events to the selected dates.

        The ``event_date`` predicate enables partition pruning on date-partitioned logs. The same bounds
        are applied to ``event_time`` so that other Parquet logs can skip row groups via predicate pushdown.
        """
        predicate = self.hold("event_date")
        if self.first:
            predicate &= col("event_time") >= timestamp_literal(
                start_of_day(self.first)
            )
        if self.last:
            predicate &= col("event_time") <= timestamp_literal(
                datetime.combine(self.last, time.max, UTC)
            )
        return events.filter(predicate)
