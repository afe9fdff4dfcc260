"""Sketch-based estimates and ML model predictions. Results are approximate, within error bounds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import start_of_day
from tallyhouse.operators import sketches
from tallyhouse.operators.propensity import score_users
from tallyhouse.operators.volume_forecast import forecast_volumes, detect_volume_drops
from tallyhouse.plans.monitoring import store_user_sketches
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse

FIRST_PREDICTED_DAY = date(2024, 2, 3)


def approx_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily funnel per platform and overall."""
    return sketches.estimate_funnel(Dataset(spark, data_dir).cleaned())


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate rolling active users from the sketches alone."""
    sketch_table = store_user_sketches(
        Dataset(spark, data_dir).raw(), Warehouse.scratch(spark)
    )
    return sketches.estimate_active_users(sketch_table.read())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency quantiles per platform and overall, for choosing a late-data threshold."""
    return sketches.estimate_delay_quantiles(Dataset(spark, data_dir).raw())


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among users, sessions and items, such as shared accounts and stuck sessions."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).raw(), share=share)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on the previous four weeks and return a week of forecast and actual hourly event counts per platform."""
    return forecast_volumes(Dataset(spark, data_dir).cleaned(), first_day).drop(
        "usual_error"
    )


def partial_outages(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Find the hours of a week in which a platform's event volume was far below forecast, even if nonzero."""
    return detect_volume_drops(
        forecast_volumes(Dataset(spark, data_dir).cleaned(), first_day)
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = start_of_day(FIRST_PREDICTED_DAY),
) -> DataFrame:
    """Predict each known user's probability of purchasing in the week starting at ``cutoff``."""
    return score_users(Dataset(spark, data_dir).cleaned(), cutoff)
