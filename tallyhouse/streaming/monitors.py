"""Near-real-time metrics and alerts for use between exact refreshes.

None of these streams uses a watermark: client clocks can run days ahead and events can arrive weeks late,
so any event-time watermark would silently drop valid rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.events import event_name_in, rule_violation_counts
from tallyhouse.functions.instants import MINUTE, DateFilter, period_index, period_start
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.health import platform_alerts, platform_hours
from tallyhouse.operators.sketches import live_daily_kpis
from tallyhouse.operators.staging import clean, dedup_key_columns
from tallyhouse.plans.incremental import append_new_events
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.lifecycle import (
    rebuild_changed_dates,
    upsert_streaming_aggregate,
    start,
)

EVENT_RATE = "event_rate"
COUNTED_EVENTS = "event_rate_keys"
EVENT_SLOTS = "event_rate_slots"
LIVE_KPIS = "live_daily_kpis"
PLATFORM_HOURS = "platform_hours"
PLATFORM_ALERTS = "platform_alerts"

_SLOT_DURATION = 5 * MINUTE


def start_event_rate(
    raw: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Count deduplicated events in ten-minute windows that slide every five minutes.

    The stream is stateless. New dedup keys are appended to a table, the five-minute slots of the affected
    dates are recomputed, and each window is the sum of two slots.
    """
    keys_table = warehouse.dated_table(COUNTED_EVENTS)
    slots_table = warehouse.table(EVENT_SLOTS)

    def recompute_counts(changed_dates: set[date]) -> None:
        slot = period_start(
            period_index("event_time", _SLOT_DURATION), _SLOT_DURATION
        ).alias("slot")
        orders = count_if(event_name_in("purchase")).alias("orders")
        count_exprs = (
            count("*").alias("event_cnt"),
            orders,
            *rule_violation_counts(["invalid_event_name"]),
        )
        slot_counts = (
            keys_table.read_dates(changed_dates)
            .groupBy("event_date", slot)
            .agg(*count_exprs)
        )
        slots_table.replace_where(
            DateFilter.of(changed_dates).hold("event_date"), slot_counts
        )
        count_cols = slot_counts.columns[2:]
        windows = (
            slots_table.read()
            .groupBy(window("slot", "10 minutes", "5 minutes"))
            .agg(*sum_columns(*count_cols))
        )
        bounds = "window.start AS window_start", "window.end AS window_end"
        warehouse.table(EVENT_RATE).replace(windows.selectExpr(*bounds, *count_cols))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_events(
            clean(batch).select(*dedup_key_columns(), "event_date").distinct(),
            keys_table,
        )
        rebuild_changed_dates(keys_table, recompute_counts)

    return start(
        raw.writeStream.foreachBatch(process_batch), warehouse, EVENT_RATE, every
    )


def start_live_kpis(
    raw: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain daily KPIs with approximate user and session counts. The state holds two sketches per date."""
    return upsert_streaming_aggregate(
        live_daily_kpis(clean(raw)), warehouse, LIVE_KPIS, ["dt"], every
    )


def start_platform_alerts(
    raw: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of the hours in which a platform started sending invalid event names.

    Alerts are recomputed from the hourly counts after each micro-batch, so they are never duplicated
    and are retracted if later rows invalidate them.
    """
    alerts_table = warehouse.table(PLATFORM_ALERTS)

    def recompute_alerts(hourly_counts: Table) -> None:
        alerts_table.replace(platform_alerts(hourly_counts.read()))

    keys = ["platform", "hour_start"]
    return upsert_streaming_aggregate(
        platform_hours(raw), warehouse, PLATFORM_HOURS, keys, every, recompute_alerts
    )
