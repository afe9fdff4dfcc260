"""Drill-downs, audits and profiles for diagnosing data quality issues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audits, conformance, profiles, quality
from tallyhouse.operators.root_cause import explain_error_spikes
from tallyhouse.plans.monitoring import store_failing_rows
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.sources.warehouse import Warehouse


def unknown_platform_top_sources(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` traffic sources by number of events with an unknown platform."""
    return quality.top_unknown_platform_sources(Dataset(spark, data_dir).staged(), k)


def failing_rows_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the drill-down table of events that fail each data quality rule."""
    return store_failing_rows(
        Dataset(spark, data_dir).raw(), Warehouse.scratch(spark)
    ).read()


def dq_error_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality errors for every combination of platform, region and source."""
    return quality.error_cube(Dataset(spark, data_dir).staged())


def dq_root_cause_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the traffic segments that best explain each spike in data quality errors."""
    return explain_error_spikes(Dataset(spark, data_dir).staged("payload"), k)


def raw_dq_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily raw data errors that staging drops or repairs, and that therefore never reach the quality table."""
    return audits.daily_raw_error_counts(Dataset(spark, data_dir).raw())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and purchase amounts from the raw layer to the marts."""
    return audits.reconcile_layers(Dataset(spark, data_dir).raw())


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicated event, the record kept by deduplication, and whether the duplicates conflict."""
    return audits.find_duplicate_events(Dataset(spark, data_dir).cleaned())


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events changed each day's KPIs after the day closed."""
    return audits.kpi_restatements(Dataset(spark, data_dir).cleaned())


def ingest_gap_buckets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 29
) -> DataFrame:
    """Find five-minute buckets with no events in the last ``days`` complete days."""
    return conformance.empty_buckets(Dataset(spark, data_dir).raw(), as_of, days)


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily distributions of event names, platforms, regions and sources with the expected shares."""
    return conformance.category_drift(Dataset(spark, data_dir).staged())


def row_conformance(
    spark: SparkSession,
    data_dir: str,
    bounds: conformance.ProducerBounds = conformance.ProducerBounds(),
) -> DataFrame:
    """Report violations of the producer's rules on items, prices and id ranges."""
    return conformance.rule_violations(Dataset(spark, data_dir).staged(), bounds)


def null_rates(
    spark: SparkSession, data_dir: str, dirty_rate: float = 0.01
) -> DataFrame:
    """Compare the daily null rates of platform, region and source with the allowed rate."""
    return conformance.segment_null_rates(Dataset(spark, data_dir).raw(), dirty_rate)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the log to help choose suitable data tests."""
    return profiles.profile_columns(Dataset(spark, data_dir).raw())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extra payload fields that clients send, including their types and when they first appeared."""
    return profiles.profile_payload_keys(Dataset(spark, data_dir).raw())
