"""Purchase propensity scoring for existing users."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    struct,
    when,
)

from tallyhouse.functions.events import event_name_in
from tallyhouse.functions.instants import (
    DAY,
    HOUR,
    SECOND,
    timestamp_literal,
    seconds_between,
)
from tallyhouse.functions.numbers import total
from tallyhouse.operators.staging import deduplicate_events
from tallyhouse.sources.scratch import materialize

FEATURES = ("past_orders", "active_hours", "recent_days", "idle_days")

_RECENT_DAYS = 7
_RIDGE = 0.03
# Round weights well above the floating-point noise caused by nondeterministic summation order.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression model over log-transformed features."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the purchase probability, computed from the feature columns."""
        log_odds = sum(
            (_log_scale(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def score_users(
    cleaned: DataFrame, cutoff: datetime, horizon: timedelta = 7 * DAY
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` purchases within the following ``horizon``.

    The model is trained on features from one horizon earlier, whose labels are known by the cutoff.
    The returned ``purchased`` column is the ground truth for evaluation and does not affect the scores.
    """
    if horizon < HOUR or horizon % HOUR:
        raise ValueError(f"the horizon must be some whole hours, not {horizon}")
    feature_structs = (
        _features_and_label(horizon, horizon).alias("earlier"),
        _features_and_label(timedelta(0), horizon).alias("current"),
    )
    hourly_activity = _active_hours(
        cleaned.filter(col("event_time") < timestamp_literal(cutoff + horizon)), cutoff
    )
    user_features = materialize(
        hourly_activity.groupBy("user_id").agg(*feature_structs), "user-features"
    )
    model = fit_model(user_features.select("earlier.*").filter(col("active_hours") > 0))
    existing_users = user_features.select("user_id", "current.*").filter(
        col("active_hours") > 0
    )
    return existing_users.select(
        "user_id", "past_orders", model.score().alias("score"), "purchased"
    )


def fit_model(examples: DataFrame) -> PropensityModel:
    """Fit a model to the ``purchased`` label, falling back to the smoothed base rate if either class is missing."""
    user_count, buyer_count = examples.agg(count("*"), count_if("purchased")).first()
    if buyer_count in (0, user_count):
        return PropensityModel(
            log((buyer_count + 1) / (user_count - buyer_count + 1)), {}
        )

    # Features are small counts, so many users have identical feature vectors. Aggregating them into
    # weighted rows keeps each optimiser iteration cheap.
    weighted_examples = (
        examples.groupBy(*FEATURES, col("purchased").cast("double").alias("label"))
        .count()
        .withColumns({name: _log_scale(name) for name in FEATURES})
    )
    training_data = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(weighted_examples)
    model = LogisticRegression(regParam=_RIDGE, weightCol="count").fit(training_data)
    weights = {
        name: round(float(weight), _WEIGHT_DECIMALS)
        for name, weight in zip(FEATURES, model.coefficients)
    }
    return PropensityModel(round(model.intercept, _WEIGHT_DECIMALS), weights)


def _log_scale(feature: str) -> Column:
    return log1p(feature)


def _active_hours(cleaned: DataFrame, cutoff: datetime) -> DataFrame:
    """Count ``orders`` per user and active ``hour``, expressed as an offset from the cutoff.

    Duplicates cannot add an active hour, so only purchases are deduplicated.
    """
    events = deduplicate_events(cleaned.filter(event_name_in("purchase"))).unionByName(
        cleaned.filter(~event_name_in("purchase"))
    )
    hour_offset = floor(
        seconds_between(timestamp_literal(cutoff), "event_time") / (HOUR // SECOND)
    )
    return events.groupBy("user_id", hour_offset.alias("hour")).agg(
        count_if(event_name_in("purchase")).alias("orders")
    )


def _features_and_label(cutoff_offset: timedelta, horizon: timedelta) -> Column:
    """Build a struct aggregate of a user's features and purchase label as of ``cutoff_offset`` before the cutoff."""
    hour_offset = col("hour") + cutoff_offset // HOUR
    days_ago = when(hour_offset < 0, floor((-hour_offset - 1) / (DAY // HOUR)))
    recent_day_bit = when(
        days_ago < _RECENT_DAYS,
        call_function("shiftleft", lit(1), days_ago.cast("int")),
    )
    return struct(
        total("orders", hour_offset < 0).alias("past_orders"),
        count_if(hour_offset < 0).alias("active_hours"),
        coalesce(bit_count(bit_or(recent_day_bit)), lit(0)).alias("recent_days"),
        F.min(days_ago).alias("idle_days"),
        (total("orders", hour_offset.between(0, horizon // HOUR - 1)) > 0).alias(
            "purchased"
        ),
    )
