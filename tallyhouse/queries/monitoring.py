"""Pipeline health monitoring: snapshot replay, alerts, incidents and SLAs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import FRESHNESS_WINDOW
from tallyhouse.functions.instants import MINUTE, utc
from tallyhouse.operators import health, latency, quality
from tallyhouse.plans import monitoring
from tallyhouse.plans.models import store_snapshots
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

HEALTH_CHECKS = (
    *(utc(f"2024-02-08 {time}") for time in ("12:00", "13:40", "18:00")),
    *(utc(f"2024-02-09 {time}") for time in ("10:00", "12:00", "18:00")),
    *(utc(f"2024-02-10 {time}") for time in ("08:00", "12:00")),
)


def dq_recent_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    error_window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Return a health snapshot that counts only recent errors, so the check passes again once they stop."""
    return health.recent_health_snapshot(
        Dataset(spark, data_dir).cleaned(), as_of, error_window
    )


def health_alert_cycle(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[datetime] = HEALTH_CHECKS,
    window: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Run the windowed health check at each timestamp in ``checks`` and return the snapshots with their alerts."""
    raw_df = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    for as_of in checks:
        monitoring.check_recent_health(raw_df, warehouse, as_of, window)
    alerts_df = warehouse.read(monitoring.ALERT_OUTBOX).selectExpr(
        "check_ts", "cause AS alert_cause"
    )
    return warehouse.read(monitoring.RECENT_SNAPSHOTS).join(
        alerts_df, "check_ts", "left"
    )


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the point-in-time health snapshot of every successful refresh."""
    dataset = Dataset(spark, data_dir)
    snapshots_df = health.replay_snapshots(
        dataset.cleaned(), health.successful_checks(dataset.table("refresh_runs"))
    )
    return store_snapshots(snapshots_df, Warehouse.scratch(spark)).read()


def snapshot_replay_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate health at every successful refresh over trailing 10- and 30-minute windows."""
    dataset = Dataset(spark, data_dir)
    return health.replay_windows(
        dataset.cleaned(), health.successful_checks(dataset.table("refresh_runs"))
    )


def failure_incidents(
    spark: SparkSession, data_dir: str, window_minutes: int = 30
) -> DataFrame:
    """Group consecutive failed health checks into incidents, with their causes and time to recovery."""
    dataset = Dataset(spark, data_dir)
    checks_df = health.successful_checks(dataset.table("refresh_runs"))
    return health.find_incidents(
        materialize(
            health.replay_windows(dataset.cleaned(), checks_df, [window_minutes]),
            "verdicts",
        )
    )


def alerts_pass_to_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert to the outbox for each pass-to-fail transition in the stored health snapshots."""
    return monitoring.raise_alerts(
        Dataset(spark, data_dir).table("snapshot_history"), Warehouse.scratch(spark)
    ).read()


def dq_rate_alerts(
    spark: SparkSession, data_dir: str, factor: float = 2, min_count: int = 5
) -> DataFrame:
    """Find the days on which a data quality rule's error rate spiked above its baseline from the previous week."""
    return quality.detect_error_spikes(
        quality.daily_counters(Dataset(spark, data_dir).staged()), factor, min_count
    )


def dq_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the error counters of every date, and return them with their all-time running totals."""
    counters = monitoring.store_quality_counters(
        Dataset(spark, data_dir).raw(), Warehouse.scratch(spark)
    )
    return quality.cumulative_counters(counters.read())


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the KPI mart from the last successful refresh lags behind the latest row in the raw log."""
    dataset = Dataset(spark, data_dir)
    return latency.mart_lag(dataset.raw(), dataset.table("refresh_runs"))


def ingest_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion latency per day and platform."""
    return latency.delay_percentiles(Dataset(spark, data_dir).staged())


def mart_visibility_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from ingestion to visibility in the marts against the five-minute SLA."""
    dataset = Dataset(spark, data_dir)
    return latency.visibility_latency(dataset.raw(), dataset.table("refresh_runs"))
