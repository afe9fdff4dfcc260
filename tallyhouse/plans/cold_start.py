"""Bootstrap a warehouse: ingest producer messages, build the marts and run the data tests."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.plans.landing import land_batches, load_backfill
from tallyhouse.plans.refresh import RefreshCycle
from tallyhouse.sources.warehouse import Warehouse


def cold_start(
    raw_messages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    live_only: bool = False,
) -> DataFrame:
    """Overwrite the log with the backfill, ingest the live batches, refresh, and return the test results.

    With ``live_only``, existing log rows are preserved and the backfill is skipped.
    """
    if not live_only:
        load_backfill(raw_messages, warehouse, clear=True)
    land_batches(raw_messages, warehouse)
    return RefreshCycle(warehouse.raw_log, warehouse, as_of).run()
