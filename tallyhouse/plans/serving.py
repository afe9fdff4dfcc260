"""Expose a warehouse as SQL views for analysts and dashboards."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.instants import utc, utc_date
from tallyhouse.operators import dashboards
from tallyhouse.operators.staging import staging_view, staging_view_sql
from tallyhouse.plans.data_tests import TEST_RESULTS
from tallyhouse.plans.models import FUNNEL, METRICS, QUALITY, RAW, SNAPSHOTS, STAGING
from tallyhouse.plans.monitoring import ALERT_OUTBOX, RECENT_SNAPSHOTS
from tallyhouse.sources.raw_log import Log, RawLog
from tallyhouse.sources.views import create_or_alter_view
from tallyhouse.sources.warehouse import Warehouse


def publish_views(
    log: Log, warehouse: Warehouse, as_of: datetime | None = None
) -> list[str]:
    """Register temp views for the log, staging, stored tables and dashboard widgets, and return their names.

    A nested table such as ``test_failures/x`` is registered as ``test_failures_x``. Widgets read stored
    tables, so their cost is independent of log size; only ``table_row_counts`` also scans the log.
    The views are point-in-time. For views that reflect later changes, see ``register_in_catalog``.
    """
    as_of = utc(as_of)
    widgets = {
        "product_overview_table": (
            partial(dashboards.product_overview, as_of=as_of),
            METRICS,
            FUNNEL,
            QUALITY,
        ),
        "kpi_latest_day": (partial(dashboards.latest_kpis, as_of=as_of), METRICS),
        "kpi_trend_long": (partial(dashboards.kpi_trends, as_of=as_of), METRICS),
        "funnel_steps_long": (dashboards.funnel_steps, FUNNEL),
        "dq_status_cards": (
            partial(dashboards.status_cards, as_of=as_of),
            SNAPSHOTS,
            QUALITY,
        ),
        "dq_errors_long": (dashboards.error_trends, QUALITY),
        "snapshots_last5": (dashboards.latest_snapshots, SNAPSHOTS),
    }
    views = {
        name.replace("/", "_"): table.read()
        for name, table in warehouse.tables().items()
    } | {RAW: log.read()}
    views[STAGING] = staging_view(views[RAW])
    for name, (build_widget, *input_tables) in widgets.items():
        if all(table in views for table in input_tables):
            views[name] = build_widget(*(views[table] for table in input_tables))
    tables_to_count = [
        name for name in (RAW, METRICS, FUNNEL, QUALITY) if name in views
    ]
    views["table_row_counts"] = dashboards.table_extents(
        {name: views[name] for name in tables_to_count}
    )

    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def register_in_catalog(log: Log, warehouse: Warehouse, database: str) -> None:
    """Create persistent views over the log, staging and existing reporting tables for BI tools.

    This only needs to run once. Later queries see the current log and each table's latest commit,
    provided that the jobs writing them use the same catalog.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is no name for a database")
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if isinstance(log, RawLog):
        log.table.publish(f"{database}.{RAW}")
    else:
        create_or_alter_view(
            spark, f"{database}.{RAW}", log.query(warehouse.path("log_schema"))
        )
    create_or_alter_view(
        spark,
        f"{database}.{STAGING}",
        staging_view_sql(f"{database}.{RAW}", by_visit=isinstance(log, RawLog)),
    )
    for name in (
        METRICS,
        FUNNEL,
        QUALITY,
        SNAPSHOTS,
        TEST_RESULTS,
        RECENT_SNAPSHOTS,
        ALERT_OUTBOX,
    ):
        table = warehouse.table(name)
        if table.exists():
            table.publish(f"{database}.{name}")


def published_status(spark: SparkSession, database: str) -> DataFrame:
    """Return each published relation's current row count, date range and latest write time."""
    time_columns = {
        **dict.fromkeys((RAW, STAGING), (utc_date("event_time"), "ingested_at")),
        **dict.fromkeys((METRICS, FUNNEL, QUALITY), ("dt", "updated_at")),
        SNAPSHOTS: (utc_date("check_ts"), "check_ts"),
    }
    statuses = (
        spark.table(f"{database}.{name}").agg(
            lit(name).alias("relation"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.max(write_time_col).alias("newest_at"),
        )
        for name, (date_col, write_time_col) in time_columns.items()
    )
    return reduce(DataFrame.union, statuses)
