"""Streaming updates of the daily tables, with results identical to a batch build.

Streaming aggregates cannot compute exact distinct counts or retract a row when an earlier duplicate
arrives. Each micro-batch is therefore stored first, and the affected dates are then rebuilt with
the batch operators. No row is dropped for arriving late.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import LOOKBACK_DAYS
from tallyhouse.functions.instants import DateFilter, utc
from tallyhouse.operators.marts import daily_metrics
from tallyhouse.operators.staging import clean
from tallyhouse.plans import models
from tallyhouse.plans.incremental import merge_into_staging
from tallyhouse.plans.landing import load_lines
from tallyhouse.sources.inputs import shuffles_sized_for
from tallyhouse.sources.tables import DatePartitionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.lifecycle import (
    REBUILT_VERSION,
    rebuild_changed_dates,
    foreach_micro_batch,
    start,
)

STREAMED_EVENTS = "streamed_events"

# JSON lines are assigned event IDs in read order, which is nondeterministic. To break ties between duplicates
# with the same ingestion time, rows from other sources sort first, followed by JSON lines in line_id order.
_LINE_ORDER = ("ingested_at", "line_id NULLS FIRST", "event_id")


def start_daily_tables(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    days_back: int = LOOKBACK_DAYS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update both marts and the daily quality table from a stream of raw rows.

    Rows are merged into a persisted staging table, so rebuilds do not need to deduplicate again.
    Without a fixed ``as_of``, the lookback window follows the current time and older dates are retained as history.
    """
    staging_table = warehouse.dated_table(STREAMED_EVENTS)

    def rebuild_dates(stream_session: SparkSession, changed_dates: set[date]) -> None:
        # A single late row causes its whole date to be recomputed, so size the shuffles for the stored rows.
        events = DatePartitionedTable(stream_session, staging_table.path).read_dates(
            changed_dates
        )
        with shuffles_sized_for(events):
            facts = models.staged_daily_facts(events)
            models.store_daily_tables(
                facts,
                warehouse,
                utc(as_of),
                models.make_date_overwriter(DateFilter.of(changed_dates)),
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(
            batch, staging_table, batch_id, DateFilter.window(utc(as_of), days_back)
        )
        rebuild_changed_dates(
            staging_table,
            lambda changed_dates: rebuild_dates(batch.sparkSession, changed_dates),
        )

    return start(
        foreach_micro_batch(raw, process_batch), warehouse, "daily_tables", every
    )


def start_lines_to_metrics(
    lines: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    days_back: int = LOOKBACK_DAYS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load a stream of JSON lines into the raw log and incrementally update the KPI mart.

    The first micro-batch on a new or reloaded log builds the full lookback window to include existing rows.
    """
    raw_log = warehouse.raw_log
    mart = warehouse.table(models.METRICS)

    def update_mart(changed_dates: set[date]) -> None:
        now = utc(as_of)
        window = DateFilter.window(now, days_back)
        is_new_log = raw_log.table.mark(REBUILT_VERSION) is None
        dates = (
            window
            if is_new_log
            else DateFilter.of([day for day in changed_dates if day >= window.first])
        )
        cleaned = dates.select(clean(raw_log.read(dates.listed), "line_id"))
        facts = models.daily_facts(cleaned, [models.METRICS], _LINE_ORDER)
        mart.replace_where(dates.hold("dt"), daily_metrics(facts, now))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        load_lines(batch, warehouse)
        rebuild_changed_dates(raw_log.table, update_mart)

    return start(
        lines.writeStream.foreachBatch(process_batch),
        warehouse,
        "lines_to_metrics",
        every,
    )
