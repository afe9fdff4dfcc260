"""Data profiling for table columns and event payload fields."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
)

from tallyhouse.functions.instants import utc_date
from tallyhouse.functions.json_values import json_type, parse_object
from tallyhouse.functions.numbers import sum_amount


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, exact distinct, top value and blank counts and maximum length.

    Each column is aggregated separately. With columnar formats no data is read twice, and values keep
    their native types instead of being cast to strings.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_column(df, name, dtype) for name, dtype in df.dtypes),
    )


def _profile_column(df: DataFrame, column_name: str, dtype: str) -> DataFrame:
    blank_count_sql = "coalesce(sum(n) FILTER (WHERE trim(value) = ''), 0)"
    max_length_sql = "max(length(value))"
    if dtype != "string":
        blank_count_sql = max_length_sql = "NULL"
    return (
        df.groupBy(col(column_name).alias("value"))
        .agg(count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0) AS row_count",
            "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_cnt",
            "count(value) AS distinct_cnt",
            "coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_value_cnt",
            f"bigint({blank_count_sql}) AS blank_cnt",
            f"int({max_length_sql}) AS max_length",
        )
        .select(lit(column_name).alias("column_name"), "*")
    )


def profile_payload_keys(raw: DataFrame) -> DataFrame:
    """Profile top-level JSON payload keys by type, with usage counts, date ranges and a mixed-type flag."""
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("payload_key")
    )
    return (
        raw.filter(isnotnull("payload"))
        .select(
            "user_id",
            utc_date("event_time").alias("dt"),
            explode(parse_object("payload")),
        )
        .groupBy(col("key").alias("payload_key"), json_type("value").alias("json_type"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("mixed", non_null_type_count > 1)
    )


def profile_dates(event_log: DataFrame) -> DataFrame:
    """Compute control totals per ``event_date`` for reconciling a stored log with its source."""
    return event_log.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_ids"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
        count_distinct("user_id").alias("users"),
        sum_amount("price").alias("price_sum"),
        coalesce(F.sum(length("payload")), lit(0)).alias("payload_chars"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
