"""Conformance checks of the event log against the producer's data contract."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
)

from tallyhouse.domain import PLATFORMS, REGIONS, SEGMENT_COLUMNS
from tallyhouse.functions.events import event_name_in
from tallyhouse.functions.instants import (
    DAY,
    EPOCH,
    timestamp_literal,
    start_of_day,
    period_index,
    period_start,
    utc,
    utc_date,
)
from tallyhouse.functions.numbers import RATE_TYPE, exceeds_by_factor, ratio, wide

BUCKET = timedelta(minutes=5)

# Expected share of the producer's traffic in each category.
EXPECTED_SHARES = {
    "event_name": {
        "view": "0.62",
        "click": "0.22",
        "add_to_cart": "0.10",
        "purchase": "0.04",
        "signup": "0.02",
    },
    "source": {"organic": "0.65", "ads": "0.25", "referral": "0.10"},
    "platform": dict.fromkeys(PLATFORMS, "0.333333"),
    "region": dict.fromkeys(REGIONS, "0.2"),
}


@dataclass(frozen=True)
class ProducerBounds:
    """Inclusive valid ranges for the producer's prices and IDs."""

    purchase_price: tuple[int | Decimal, int | Decimal] = (199, 15_999)
    other_price: tuple[int | Decimal, int | Decimal] = (99, 29_999)
    user_id: tuple[int, int] = (1, 200_000)
    item_id: tuple[int, int] = (1, 2_000_000)


def rule_violations(
    staged_events: DataFrame, bounds: ProducerBounds = ProducerBounds()
) -> DataFrame:
    """Count the rows checked and the violations found for each producer rule."""
    price = col("price")
    has_price = isnotnull("price")
    has_item = isnotnull("item_id")
    # Each rule is a pair: (filter for the rows to check, constraint they must satisfy).
    rules = {
        "signup_bare": (event_name_in("signup"), ~has_item & ~has_price),
        "purchase_complete": (event_name_in("purchase"), has_item & has_price),
        "price_needs_item": (has_price, has_item),
        "purchase_price_range": (
            has_price & event_name_in("purchase"),
            price.between(*bounds.purchase_price),
        ),
        "other_price_range": (
            has_price & event_name_in("view", "click", "add_to_cart"),
            price.between(*bounds.other_price),
        ),
        "user_range": (lit(True), col("user_id").between(*bounds.user_id)),
        "item_range": (has_item, col("item_id").between(*bounds.item_id)),
    }
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(row_filter).alias("checked"),
            count_if(row_filter & ~constraint).alias("violations"),
        )
        for name, (row_filter, constraint) in rules.items()
    ]
    return staged_events.agg(array(*rule_counts).alias("tallies")).select(
        inline("tallies")
    )


def category_drift(
    staged_events: DataFrame,
    expected_shares: Mapping[str, Mapping[str, str]] = EXPECTED_SHARES,
) -> DataFrame:
    """Compare each category's daily share with its expected share, grouping unlisted categories as ``other``."""
    category_counts = []
    for dimension, shares in expected_shares.items():
        category_conditions = {
            category: col(dimension) == category for category in shares
        }
        category_conditions["other"] = ~col(dimension).isin(*shares)
        category_counts += [
            struct(
                lit(dimension).alias("dimension"),
                lit(category).alias("category"),
                count_if(condition).alias("cnt"),
                lit(shares.get(category, "0")).cast(RATE_TYPE).alias("expected_share"),
            )
            for category, condition in category_conditions.items()
        ]
    return (
        staged_events.groupBy(col("event_date").alias("dt"))
        .agg(count("*").alias("rows_total"), array(*category_counts).alias("tallies"))
        .select("dt", "rows_total", inline("tallies"))
        .withColumn("observed_share", ratio("cnt", "rows_total"))
        .select(
            "dt", "dimension", "category", "cnt", "observed_share", "expected_share"
        )
        .withColumn(
            "abs_diff",
            F.abs(col("observed_share") - col("expected_share")).cast(RATE_TYPE),
        )
    )


def segment_null_rates(raw_events: DataFrame, max_null_rate: float = 0.01) -> DataFrame:
    """Compute daily null rates for platform, region and source, flagging those above ``max_null_rate``."""
    if not 0 <= max_null_rate <= 1:
        raise ValueError(f"a dirty rate is a share from 0 to 1, not {max_null_rate}")
    return (
        raw_events.groupBy(utc_date("event_time").alias("dt"))
        .agg(
            count("*").alias("rows_total"),
            *(count_if(isnull(name)).alias(name) for name in SEGMENT_COLUMNS),
        )
        .unpivot(["dt", "rows_total"], list(SEGMENT_COLUMNS), "column_name", "null_cnt")
        .select(
            "dt",
            "column_name",
            "rows_total",
            "null_cnt",
            ratio("null_cnt", "rows_total").alias("null_rate"),
            exceeds_by_factor(
                wide("null_cnt"), max_null_rate, wide("rows_total")
            ).alias("exceeded"),
        )
    )


def empty_buckets(raw_events: DataFrame, as_of: datetime, days: int = 29) -> DataFrame:
    """Find five-minute buckets with no events in the last ``days`` complete days, and the gap each belongs to.

    A gap is a run of empty buckets between two non-empty ones. The unpartitioned window that finds
    gaps processes at most 288 rows per day in the period.
    """
    end = start_of_day(utc(as_of).date())
    start = end - days * DAY
    first_bucket = (start - EPOCH) // BUCKET
    end_bucket = (end - EPOCH) // BUCKET
    non_empty_buckets = (
        raw_events.filter(
            (col("event_time") >= timestamp_literal(start))
            & (col("event_time") < timestamp_literal(end))
        )
        .select(period_index("event_time", BUCKET).alias("id"))
        .union(
            raw_events.sparkSession.range(end_bucket, end_bucket + 1, numPartitions=1)
        )
        .distinct()
    )
    gap_first = lag("id", default=first_bucket - 1).over(Window.orderBy("id")) + 1
    return (
        non_empty_buckets.select(
            gap_first.alias("gap_first"), (col("id") - 1).alias("gap_last")
        )
        .filter(col("gap_first") <= col("gap_last"))
        .withColumn("bucket", explode(sequence("gap_first", "gap_last")))
        .withColumn("bucket_start", period_start(col("bucket"), BUCKET))
        .select(
            "bucket_start",
            utc_date("bucket_start").alias("dt"),
            pmod("bucket", lit(DAY // BUCKET)).cast("int").alias("bucket_index"),
            period_start(col("gap_first"), BUCKET).alias("gap_start"),
            (col("gap_last") - col("gap_first") + 1).alias("gap_buckets"),
        )
    )
