"""User behaviour queries that drill down into the daily KPIs and the funnel."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import DAY, MINUTE
from tallyhouse.operators import audience, sessions, shopping
from tallyhouse.operators.identity import linked_users
from tallyhouse.operators.purchase_paths import count_transitions, solve_markov_chain
from tallyhouse.queries.dataset import AS_OF, Dataset


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, new users and stickiness."""
    return audience.active_users(Dataset(spark, data_dir).cleaned())


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained users and buyers per week for each weekly signup cohort."""
    return audience.cohort_retention(Dataset(spark, data_dir).cleaned())


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers and revenue per user by experiment arm, with the standard deviation for significance tests."""
    return audience.experiment_arm_metrics(
        Dataset(spark, data_dir).staged("experiment_id")
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user ids linked by shared sessions, which inflate active user counts."""
    return linked_users(Dataset(spark, data_dir).cleaned())


def user_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event sequence, with time since the previous event and cumulative spend."""
    return sessions.timelines(Dataset(spark, data_dir).cleaned())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported session's time range, entry source and platform, funnel depth and revenue."""
    return sessions.reported_sessions(Dataset(spark, data_dir).cleaned())


def inactivity_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize events by inactivity gap, since reported session ids may be missing or never rotate."""
    return sessions.visits(Dataset(spark, data_dir).cleaned(), gap)


def ordered_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who complete the funnel steps in order within a day, so no step exceeds the previous one."""
    return shopping.ordered_funnel(Dataset(spark, data_dir).cleaned())


def abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    horizon: timedelta = DAY,
) -> DataFrame:
    """Classify each add-to-cart event as purchased, open or abandoned."""
    return shopping.cart_outcomes(Dataset(spark, data_dir).cleaned(), as_of, horizon)


def top_items_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` items by revenue."""
    return shopping.best_sellers(Dataset(spark, data_dir).cleaned(), k)


def purchase_chance_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase probability per platform and funnel step from a Markov chain of observed transitions."""
    return solve_markov_chain(count_transitions(Dataset(spark, data_dir).cleaned()))
