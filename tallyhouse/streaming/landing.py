"""Streaming ingestion of the producer's live messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.landing import land_messages
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.lifecycle import start


def start_landing(
    deliveries: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Ingest each live message exactly once, even with duplicate or late deliveries.

    The stream is stateless. The raw log and the reject table already record which messages were
    processed, which makes both redeliveries and replayed micro-batches idempotent.
    """
    writer = deliveries.writeStream.foreachBatch(
        lambda batch, _batch_id: land_messages(batch, warehouse)
    )
    return start(writer, warehouse, "landing", every)
