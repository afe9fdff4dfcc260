"""Tables that support monitoring between refreshes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.instants import DateFilter
from tallyhouse.operators.health import pass_to_fail_alerts, recent_health_snapshot
from tallyhouse.operators.quality import daily_counters, failing_rows
from tallyhouse.operators.sketches import daily_user_sketches
from tallyhouse.operators.staging import clean, deduplicate_events
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

ALERT_OUTBOX = "alert_outbox"
DAILY_COUNTERS = "dq_counters"
FAILING_ROWS = "dq_failing_rows"
RECENT_SNAPSHOTS = "dq_recent_snapshots"
USER_SKETCHES = "daily_user_sketches"


def raise_alerts(snapshots: DataFrame, warehouse: Warehouse) -> Table:
    """Append an alert for each pass-to-fail transition that is not already in the outbox."""
    return warehouse.table(ALERT_OUTBOX).insert_missing(
        pass_to_fail_alerts(snapshots), ["check_ts"]
    )


def check_recent_health(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime, lookback: timedelta
) -> None:
    """Store a health snapshot of the ``lookback`` period and alert on a pass-to-fail transition.

    Alerts are derived from the stored history, so a run also raises any that an interrupted run missed.
    """
    history = warehouse.table(RECENT_SNAPSHOTS).upsert(
        recent_health_snapshot(clean(raw), as_of, lookback), ["check_ts"]
    )
    raise_alerts(history.read(), warehouse)


def store_quality_counters(
    raw: DataFrame, warehouse: Warehouse, dates: DateFilter = DateFilter()
) -> Table:
    """Store quality counters for ``dates`` (all by default) so that all-time totals do not require a log scan."""
    counters = daily_counters(deduplicate_events(dates.select(clean(raw))))
    return warehouse.table(DAILY_COUNTERS).replace_where(dates.hold("dt"), counters)


def store_user_sketches(
    raw: DataFrame, warehouse: Warehouse, dates: DateFilter = DateFilter()
) -> Table:
    """Store daily user sketches for ``dates`` (all by default) to estimate distinct users over any date range."""
    sketches = daily_user_sketches(dates.select(clean(raw)))
    return warehouse.table(USER_SKETCHES).replace_where(dates.hold("dt"), sketches)


def store_failing_rows(raw: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the drill-down table that links each quality counter to its underlying events."""
    return warehouse.table(FAILING_ROWS).replace(failing_rows(raw))
