"""Helpers for starting streaming jobs and updating their tables incrementally."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.inputs import limit_scan_tasks, shuffles_sized_for
from tallyhouse.sources.tables import DatePartitionedTable, Table
from tallyhouse.sources.warehouse import Warehouse

# Metadata key for the events table version covered by the last completed rebuild.
REBUILT_VERSION = "rebuilt_version"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, every: timedelta | None
) -> StreamingQuery:
    """Start or resume a job, storing its checkpoint in the warehouse alongside its output tables."""
    limit_scan_tasks(warehouse.spark)
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", warehouse.path(f"checkpoints/{job}"))
        .trigger(**trigger)
        .start()
    )


def foreach_micro_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Apply ``process_batch`` to each micro-batch of a stateless stream, scaling shuffle partitions to its size.

    A stream otherwise keeps its initial partition count, even when processing a backlog. Micro-batches run in
    the stream's cloned session, so the setting does not affect other jobs.
    """

    def process_with_sized_shuffles(batch: DataFrame, batch_id: int) -> None:
        with shuffles_sized_for(batch):
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_with_sized_shuffles)


def upsert_streaming_aggregate(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    every: timedelta | None,
    after_upsert: Callable[[Table], object] | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregate into a table, then call ``after_upsert`` on it if given.

    Groups hold running totals rather than increments, so replaying a micro-batch is idempotent.
    """
    table = warehouse.table(table_name)

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        table.upsert(updates, keys)
        if after_upsert:
            after_upsert(table)

    return start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        table_name,
        every,
    )


def rebuild_changed_dates(
    events: DatePartitionedTable, rebuild: Callable[[set[date]], object]
) -> None:
    """Rebuild the dates changed since the last completed rebuild, even if the job was interrupted in between."""
    rebuilt_version = events.mark(REBUILT_VERSION)
    changed_dates = events.dates_changed_since(rebuilt_version or 0)
    if changed_dates or rebuilt_version is None:
        current_version = events.current().version
        rebuild(changed_dates)
        events.set_marks(**{REBUILT_VERSION: current_version})
