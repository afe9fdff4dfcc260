"""The staging view, its downstream tables and their write strategies."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.instants import DateFilter, utc
from tallyhouse.operators import marts
from tallyhouse.operators.dashboards import join_daily_tables
from tallyhouse.operators.quality import daily_counters, daily_quality
from tallyhouse.operators.staging import (
    ARRIVAL_ORDER,
    clean,
    deduplicate_events,
    staging_view_sql,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import limit_scan_tasks
from tallyhouse.sources.raw_log import Log, RawLog
from tallyhouse.sources.scratch import Workspace, scratch_root
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

RAW = "raw_events"
STAGING = "stg_events"
METRICS = "mart_daily_metrics"
FUNNEL = "mart_funnel_daily"
QUALITY = "dq_daily"
SNAPSHOTS = "dq_status_snapshots"

# Tables with one row per date, each mapped to a function of the daily facts and the run timestamp.
DAILY_MODELS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    METRICS: marts.daily_metrics,
    FUNNEL: marts.funnel_daily,
    QUALITY: daily_quality,
}
MARTS = (METRICS, FUNNEL)

# Strategy for writing newly computed rows to a table.
TableWriter = Callable[[Table, DataFrame], object]


def publish_staging_view(log: Log, view_name: str = STAGING) -> DataFrame:
    """Register the staged events as a temporary view. Each query sees the current state of the log."""
    limit_scan_tasks(log.spark)
    relation = (
        log.view()
        if isinstance(log, RawLog)
        else f"({log.query(scratch_root(log.spark) + '/schema')})"
    )
    log.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {staging_view_sql(relation)}"
    )
    return log.spark.table(view_name)


def daily_facts(
    cleaned: DataFrame,
    names: Collection[str] = DAILY_MODELS,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Compute the daily facts required by the named models. Shared aggregations are computed once."""
    aggregates = []
    if METRICS in names or FUNNEL in names:
        aggregates.append(marts.daily_user_facts(cleaned))
    if METRICS in names:
        aggregates.append(marts.daily_session_facts(cleaned))
    if QUALITY in names:
        aggregates.append(
            daily_counters(
                deduplicate_events(cleaned, order_by), *marts.staged_kpi_totals()
            )
        )
    elif METRICS in names:
        aggregates.append(marts.daily_sales_facts(cleaned, order_by))
    return marts.sum_daily_facts(*aggregates)


def staged_daily_facts(staged: DataFrame) -> DataFrame:
    """Compute the daily facts for all daily tables from stored rows that are already deduplicated."""
    counters = daily_counters(staged, *marts.staged_kpi_totals())
    return marts.sum_daily_facts(
        marts.daily_user_facts(staged), marts.daily_session_facts(staged), counters
    )


def compute_daily_model(
    name: str, raw: DataFrame, dates: DateFilter, as_of: datetime
) -> DataFrame:
    """Compute one daily table for the given dates.

    Duplicates of an event share its timestamp, so each date needs only its own raw rows. The date filter
    is applied first so that it is pushed down to the scan.
    """
    return DAILY_MODELS[name](daily_facts(dates.select(clean(raw)), [name]), as_of)


def latest_dates(raw: DataFrame, as_of: datetime, num_dates: int) -> DateFilter:
    """Return the latest ``num_dates`` dates the daily tables cover up to ``as_of``, using a column-pruned scan."""
    lookback_window = DateFilter(DateFilter.window(as_of).first, utc(as_of).date())
    dates = (
        lookback_window.select(clean(raw))
        .select("event_date")
        .distinct()
        .orderBy("event_date", ascending=False)
    )
    return DateFilter.of([row.event_date for row in dates.take(num_dates)])


def build(
    raw: DataFrame,
    warehouse: Warehouse,
    dates: DateFilter,
    as_of: datetime,
    writer: TableWriter = Table.replace,
    names: Collection[str] = DAILY_MODELS,
) -> None:
    """Compute daily tables for the given dates and write each with ``writer`` (a full overwrite by default)."""
    store_daily_tables(
        daily_facts(dates.select(clean(raw)), names), warehouse, as_of, writer, names
    )


def store_daily_tables(
    facts: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    writer: TableWriter = Table.replace,
    names: Collection[str] = DAILY_MODELS,
) -> None:
    """Derive daily tables from the facts and write them concurrently with ``writer``."""
    with Workspace(warehouse.spark) as workspace:
        materialized = workspace.materialize(facts)
        writes = [
            partial(
                writer, warehouse.table(name), DAILY_MODELS[name](materialized, as_of)
            )
            for name in names
        ]
        run_concurrently(warehouse.spark, writes)


def make_date_overwriter(dates: DateFilter, **metadata) -> TableWriter:
    """Return a writer that overwrites the given dates and leaves other dates unchanged."""
    if dates == DateFilter():
        return lambda table, df: table.replace(df, **metadata)
    return lambda table, df: table.replace_where(dates.hold("dt"), df, **metadata)


def store_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert health snapshots into the history table, keyed on ``check_ts``."""
    return warehouse.table(SNAPSHOTS).upsert(snapshots, ["check_ts"])


def read_daily_tables(warehouse: Warehouse) -> DataFrame:
    """Read the daily tables and join them into one row per date."""
    return join_daily_tables(*map(warehouse.read, DAILY_MODELS))
