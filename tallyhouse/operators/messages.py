"""Validation of producer messages before ingestion into the raw log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tallyhouse.domain import DEFAULT_CURRENCY, SEGMENT_COLUMNS
from tallyhouse.functions.numbers import to_price
from tallyhouse.operators.skew import salted_join

LIVE, BACKFILL = "live", "backfill"
ROLLED_BACK = "batch_rolled_back"


def filter_by_load_mode(deliveries: DataFrame, load_mode: str) -> DataFrame:
    """Return the deliveries with the given load mode."""
    return deliveries.filter(col("load_mode") == load_mode)


def _message_rejection_reason() -> Column:
    return (
        when(~col("load_mode").isin(LIVE, BACKFILL), "unknown_mode")
        .when(isnull("event_time"), "null_event_time")
        .when(isnotnull("price") & to_price(col("price")).isNull(), "bad_price")
    )


def validate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate messages, adding a ``deliveries`` count and a rejection ``reason`` (null if valid)."""
    messages = deliveries.groupBy(*deliveries.columns).agg(
        count("*").alias("deliveries")
    )
    return messages.withColumn("reason", _message_rejection_reason())


def validate_message_batches(
    deliveries: DataFrame, previously_rejected: DataFrame | None = None
) -> DataFrame:
    """Apply ``validate_messages``, rejecting an entire live batch if any of its messages is invalid.

    Invalid messages in ``previously_rejected`` also fail their batch. Live messages get ``batch_sent_at``,
    the earliest ``sent_at`` in their batch.
    """
    batch_keys = ["batch_id", "load_mode"]
    all_deliveries = (
        deliveries
        if previously_rejected is None
        else deliveries.unionByName(previously_rejected.select(deliveries.columns))
    )
    batches = (
        filter_by_load_mode(all_deliveries, LIVE)
        .groupBy(*batch_keys)
        .agg(
            F.min("sent_at").alias("batch_sent_at"),
            (count(_message_rejection_reason()) > 0).alias("batch_broken"),
        )
    )
    return (
        salted_join(
            validate_messages(deliveries),
            batches,
            batch_keys,
            "left",
            sample=deliveries,
        )
        .withColumn(
            "reason", coalesce("reason", when(col("batch_broken"), ROLLED_BACK))
        )
        .drop("batch_broken")
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their original fields and rejection reason."""
    return validated.filter(isnotnull("reason")).drop("batch_sent_at")


def messages_to_events(validated: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert valid messages to the log's schema and apply its defaults, without assigning event ids."""
    return validated.filter(isnull("reason")).select(
        "message_id",
        "event_time",
        "user_id",
        "session_id",
        "event_name",
        "item_id",
        to_price(col("price")).alias("price"),
        lit(DEFAULT_CURRENCY).alias("currency"),
        *SEGMENT_COLUMNS,
        ingested_at.alias("ingested_at"),
    )
