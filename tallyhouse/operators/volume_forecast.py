"""Forecast hourly event volume per platform as a baseline for detecting partial outages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyhouse.domain import PLATFORMS
from tallyhouse.functions.instants import (
    DAY,
    EPOCH,
    HOUR,
    DateFilter,
    start_of_day,
    period_index,
    period_start,
    utc_date,
)
from tallyhouse.operators.staging import deduplicate_events

# Scale factor from MAD to standard deviation for normal errors, and the standard deviation of sqrt(Poisson count).
_MAD_TO_SIGMA = 1.4826
_SQRT_POISSON_SIGMA = 0.5


def hourly_volumes(cleaned: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count events (``actual``) per known platform and hour in an inclusive date range, zero-filling empty hours."""
    start_hour, end_hour = (
        (start_of_day(day) - EPOCH) // HOUR for day in (start_date, end_date + DAY)
    )
    hour_spine = cleaned.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).select(
        explode(lit(list(PLATFORMS))).alias("platform"),
        col("id").alias("hour"),
        lit(0).alias("events"),
    )
    return (
        deduplicate_events(DateFilter(start_date, end_date).select(cleaned))
        .filter(col("platform").isin(*PLATFORMS))
        .select(
            "platform",
            period_index("event_time", HOUR).alias("hour"),
            lit(1).alias("events"),
        )
        .unionByName(hour_spine)
        .groupBy("platform", period_start(col("hour"), HOUR).alias("hour_start"))
        .agg(F.sum("events").alias("actual"))
    )


def forecast_volumes(
    cleaned: DataFrame,
    start_date: date,
    training_days: int = 28,
    forecast_days: int = 7,
) -> DataFrame:
    """Return expected and actual counts per platform and hour from ``start_date``, trained on the preceding days.

    The model multiplies the weekday's typical daily total by the platform's share of it in that
    hour of the day. The total is a median and the share a trimean, so outliers in the training data (an outage,
    a sale or a spike from one client) do not distort the baseline. All windows run on hourly aggregates only.

    ``usual_error`` is the scale of the platform's training residuals. Traffic is bursty, so it is estimated from
    the median absolute residual, after a square-root transform that stabilises variance across traffic levels.
    """
    volumes = hourly_volumes(
        cleaned,
        start_date - training_days * DAY,
        start_date + (forecast_days - 1) * DAY,
    )
    day = utc_date("hour_start")
    is_training = day < lit(start_date)
    hour_window = Window.partitionBy(
        "platform", pmod(period_index("hour_start", HOUR), lit(DAY // HOUR))
    )
    share = when(is_training, try_divide("actual", "weekday_total"))
    trimean = expr("(quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4")
    expected = coalesce(trimean * col("weekday_total"), lit(0.0))
    median_abs_error = median(when(is_training, F.abs(_sqrt_residual()))).over(
        Window.partitionBy("platform")
    )
    residual_sigma = greatest(
        _MAD_TO_SIGMA * median_abs_error, lit(_SQRT_POISSON_SIGMA)
    )
    return (
        volumes.withColumn(
            "day_total",
            F.sum(when(is_training, col("actual"))).over(Window.partitionBy(day)),
        )
        .withColumn(
            "weekday_total", median("day_total").over(Window.partitionBy(weekday(day)))
        )
        .withColumn("quartiles", percentile(share, [0.25, 0.5, 0.75]).over(hour_window))
        .withColumn("expected", expected)
        .withColumn("usual_error", residual_sigma)
        .filter(~is_training)
        .select("platform", "hour_start", "actual", "expected", "usual_error")
    )


def detect_volume_drops(
    forecast: DataFrame, max_ratio: float = 0.5, min_z_score: float = 4
) -> DataFrame:
    """Return the forecast hours in which a platform sent at most ``max_ratio`` of its expected events.

    A low-traffic hour can do so by chance, but a sustained drop is unlikely. Consecutive low hours are therefore
    tested together: their summed shortfall must reach ``min_z_score`` standard deviations of that sum.
    """
    row_number = F.row_number().over(
        Window.partitionBy("platform").orderBy("hour_start")
    )
    run_window = Window.partitionBy("platform", "run")
    z_score = F.sum(_sqrt_residual() / col("usual_error")).over(run_window) / sqrt(
        count("*").over(run_window)
    )
    return (
        forecast.withColumn("share_received", try_divide("actual", "expected"))
        .filter(col("share_received") <= max_ratio)
        .withColumn("run", period_index("hour_start", HOUR) - row_number)
        .withColumns(
            {"outage_start": F.min("hour_start").over(run_window), "sigmas": z_score}
        )
        .filter(col("sigmas") >= min_z_score)
        .drop("run", "usual_error")
    )


def _sqrt_residual() -> Column:
    return sqrt("expected") - sqrt("actual")
