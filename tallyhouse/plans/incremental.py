"""Incremental refreshes that reprocess only part of the history.

They all rely on one invariant: duplicates of an event share its timestamp. Each date can therefore be staged
and aggregated independently, and a late-arriving row affects only its own date.
"""

from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallyhouse.domain import LOOKBACK_DAYS
from tallyhouse.functions.instants import (
    DateFilter,
    collect_timestamp,
    timestamp_literal,
    utc,
)
from tallyhouse.operators.health import count_fresh_events, snapshot_from_counters
from tallyhouse.operators.skew import bloom_prefilter, lookup_join
from tallyhouse.operators.staging import (
    DEDUP_KEY,
    clean,
    deduplicate_events,
    stored_copies,
    with_dedup_key,
)
from tallyhouse.plans import models
from tallyhouse.sources.changes import POSITION, LogSnapshot
from tallyhouse.sources.inputs import shuffles_sized_for
from tallyhouse.sources.raw_log import Log
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.tables import DatePartitionedTable, Table
from tallyhouse.sources.warehouse import Warehouse

STAGED_EVENTS = "staged_events"

# Maximum number of time ranges pushed down to the scan to cover an incoming batch.
_TIME_RANGES = 32


def upsert_window(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    days_back: int = LOOKBACK_DAYS,
) -> None:
    """Upsert the dates in the lookback window into both marts. Older dates are retained as history."""
    as_of = utc(as_of)
    lookback_window = DateFilter.window(as_of, days_back)
    models.build(
        raw,
        warehouse,
        lookback_window,
        as_of,
        lambda table, df: table.upsert(df, ["dt"]),
        models.MARTS,
    )


def backfill(
    raw: DataFrame,
    warehouse: Warehouse,
    first: date,
    last: date,
    as_of: datetime | None = None,
) -> None:
    """Recompute the dates from ``first`` to ``last`` in all daily tables, leaving other dates unchanged."""
    dates = DateFilter(first, last)
    models.build(raw, warehouse, dates, utc(as_of), models.make_date_overwriter(dates))


def refresh_touched(
    log: Log, warehouse: Warehouse, as_of: datetime | None = None, replay: bool = False
) -> DateFilter:
    """Rebuild the dates that changed since the last run in all daily tables, and return those dates.

    A run reads rows up to its high-water mark: the maximum ``ingested_at``, or ``as_of`` when ``replay`` is set.
    A date is stale if it has rows above the previous mark or its files have changed. Each table commits
    its mark together with its rows, so the next run recovers from an interrupted one.
    """
    as_of = utc(as_of)
    tables = [warehouse.table(name) for name in models.DAILY_MODELS]
    snapshot = LogSnapshot(
        log, warehouse, as_of if replay else _high_water(log.read(), tables[0])
    )
    stale = snapshot.stale_dates(*tables)
    if not stale.is_empty:
        models.build(
            snapshot.rows,
            warehouse,
            stale,
            as_of,
            models.make_date_overwriter(stale, **snapshot.marks()),
        )
    return stale


def _high_water(raw: DataFrame, table: Table) -> datetime | None:
    """Return the maximum ``ingested_at`` so far, scanning only rows above the table's high-water mark."""
    position = table.mark(POSITION)
    previous_mark = (
        utc(position["high_water"])
        if isinstance(position, dict) and position["high_water"]
        else None
    )
    new_rows = (
        raw.filter(col("ingested_at") > timestamp_literal(previous_mark))
        if previous_mark
        else raw
    )
    return collect_timestamp(new_rows, F.max("ingested_at")) or previous_mark


def take_snapshot(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> Table:
    """Add a health snapshot to the history table and return that table. Run after ``refresh_touched``.

    All-time counts are summed from the daily quality table, so only the most recent events are read.
    """
    quality = warehouse.table(models.QUALITY)
    if not quality.mark(POSITION):
        raise ValueError(
            f"{quality.path} may lack old dates, as refresh_touched did not write it"
        )
    as_of = utc(as_of)
    counters = quality.read().unionByName(
        count_fresh_events(clean(raw), as_of), allowMissingColumns=True
    )
    return models.store_snapshots(snapshot_from_counters(counters, as_of), warehouse)


def merge_into_staging(
    raw: DataFrame,
    table: DatePartitionedTable,
    delivery: int,
    dates: DateFilter = DateFilter(),
) -> None:
    """Merge raw rows for ``dates`` into a staging table. Batches may arrive out of order or more than once.

    A stored event is replaced only by a duplicate that was ingested earlier. Partitions that only gain events
    are appended to, and a partition is rewritten only if one of its events is replaced. Each row records the
    ``delivery`` number that wrote it. On the stored side, only the keys of candidate duplicates are shuffled.
    """
    incoming = dates.select(clean(raw)).withColumn("delivery", lit(delivery))
    if not table.exists():
        table.append(deduplicate_events(incoming))
        return

    with Workspace(table.spark) as workspace:
        batch = workspace.materialize(deduplicate_events(incoming))
        keyed_batch = with_dedup_key(batch)
        stored = bloom_prefilter(
            with_dedup_key(_read_duplicate_candidates(table, batch)),
            keyed_batch,
            list(DEDUP_KEY),
        )
        duplicates = workspace.materialize(stored_copies(keyed_batch, stored))
        superseded = duplicates.filter("came_first").select(
            col("stored_id").alias("event_id"), "event_date"
        )
        rewrite_dates = [
            row.event_date
            for row in superseded.select("event_date").distinct().collect()
        ]
        if rewrite_dates or duplicates.count() < batch.count():
            retained = (
                _exclude_events(table.read_dates(rewrite_dates), superseded)
                if rewrite_dates
                else None
            )
            table.replace_dates(
                rewrite_dates,
                _exclude_events(batch, duplicates.filter("NOT came_first")),
                retained,
            )


def append_new_events(events: DataFrame, table: DatePartitionedTable) -> None:
    """Append rows whose dedup key is not yet in the table. ``events`` must be deduplicated and include that key."""
    if not table.exists():
        table.append(events)
        return
    with Workspace(table.spark) as workspace:
        batch = workspace.materialize(events)
        stored_keys = _read_duplicate_candidates(table, batch).select(*DEDUP_KEY)
        # This join order lets Spark broadcast a small batch instead of shuffling the stored keys.
        matched_keys = stored_keys.join(batch, list(DEDUP_KEY), "left_semi")
        with shuffles_sized_for(batch, stored_keys):
            table.append(
                batch.join(matched_keys, list(DEDUP_KEY), "left_anti").select(
                    events.columns
                )
            )


def _exclude_events(events: DataFrame, excluded: DataFrame) -> DataFrame:
    return lookup_join(events, excluded.select("event_id"), ["event_id"], "anti")


def _read_duplicate_candidates(
    table: DatePartitionedTable, batch: DataFrame
) -> DataFrame:
    """Read the stored rows that could duplicate a row in ``batch``: those within its dates and event time ranges."""
    micros = unix_micros("event_time")
    date_bounds = sorted(
        batch.groupBy("event_date").agg(F.min(micros), F.max(micros)).collect()
    )
    step = len(date_bounds) // _TIME_RANGES + 1
    ranges = [
        (date_bounds[i][1], date_bounds[i : i + step][-1][2])
        for i in range(0, len(date_bounds), step)
    ]
    predicates = (
        col("event_time").between(*(timestamp_micros(lit(ts)) for ts in bounds))
        for bounds in ranges
    )
    return table.read_dates([day for day, *_ in date_bounds]).filter(
        reduce(or_, predicates, lit(False))
    )
