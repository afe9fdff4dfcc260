"""Streaming feeds that clean and deduplicate events, emitting each one as soon as it is first read.

The output is append-only. Unlike staging, a feed therefore keeps the first duplicate it reads, which
is not necessarily the first one ingested.

The feeds keep no state besides their output tables. Each micro-batch is deduplicated and then checked against the
keys already emitted for the same dates and times. As a result, file order and micro-batch boundaries cannot drop
or duplicate an event, and replaying a micro-batch is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import SEGMENT_COLUMNS
from tallyhouse.functions.instants import DAY, HOUR, to_micros
from tallyhouse.operators.latency import ingestion_delay
from tallyhouse.operators.staging import clean, deduplicate_events, with_dedup_key
from tallyhouse.plans.incremental import append_new_events
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import DatePartitionedTable, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.lifecycle import foreach_micro_batch, start

UNIQUE_EVENTS = "unique_events"
RECENT_UNIQUE_EVENTS = "recent_unique_events"
UNTIMELY_EVENTS = "untimely_events"

FEED_COLUMNS = (
    *("user_id", "session_key", "event_time", "event_name", "item_key"),
    *("event_date", "event_id", "price", *SEGMENT_COLUMNS, "ingested_at"),
)
EMITTED = "emitted"
TOO_LATE = "too_late"
TOO_EARLY = "too_early"


def start_feed(
    raw: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Append deduplicated events to ``unique_events``, regardless of how far apart duplicates arrive."""
    feed = warehouse.dated_table(UNIQUE_EVENTS)
    writer = foreach_micro_batch(
        raw, lambda batch, _batch_id: _emit_new_events(clean(batch), feed)
    )
    return start(writer, warehouse, UNIQUE_EVENTS, every)


def start_expiring_feed(
    raw: DataFrame,
    warehouse: Warehouse,
    max_delay: timedelta = DAY,
    max_lead: timedelta = HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated, on-time events to ``recent_unique_events``.

    A row ingested more than ``max_delay`` after its event time or ``max_lead`` before it is rejected and written to
    ``untimely_events`` with an ``outcome`` of ``too_late`` or ``too_early``. A micro-batch therefore only needs the
    dedup keys within those bounds of its ingestion time. Older keys expire in the sense that they are never read
    again, so the work and memory per micro-batch do not grow with the age of the stream.
    """
    feed = warehouse.dated_table(RECENT_UNIQUE_EVENTS)
    reject_table = warehouse.table(UNTIMELY_EVENTS)
    delay = ingestion_delay()
    outcome = when(delay > to_micros(max_delay), TOO_LATE).when(
        delay < -to_micros(max_lead), TOO_EARLY
    )

    def route_events(batch: DataFrame, _batch_id: int) -> None:
        classified = clean(batch).withColumn("outcome", outcome)
        on_time = classified.filter(isnull("outcome"))
        rejected = classified.filter(isnotnull("outcome"))
        run_concurrently(
            warehouse.spark,
            [
                lambda: _emit_new_events(on_time, feed),
                lambda: _store_rejected_events(rejected, reject_table),
            ],
        )

    return start(
        foreach_micro_batch(raw, route_events), warehouse, RECENT_UNIQUE_EVENTS, every
    )


def expiring_feed_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all rows emitted or rejected by the expiring feed, with their ``outcome``."""
    emitted = warehouse.read(RECENT_UNIQUE_EVENTS).withColumn("outcome", lit(EMITTED))
    return emitted.unionByName(warehouse.read(UNTIMELY_EVENTS))


def _emit_new_events(cleaned: DataFrame, feed: DatePartitionedTable) -> None:
    append_new_events(
        with_dedup_key(deduplicate_events(cleaned)).select(*FEED_COLUMNS), feed
    )


def _store_rejected_events(rejected: DataFrame, reject_table: Table) -> None:
    df = with_dedup_key(rejected).select(*FEED_COLUMNS, "outcome")
    if reject_table.exists():
        id_range = df.agg(F.min("event_id"), F.max("event_id")).first()
        existing = reject_table.read().filter(col("event_id").between(*id_range))
        df = df.join(existing, "event_id", "left_anti").select(df.columns)
    reject_table.append(df)
