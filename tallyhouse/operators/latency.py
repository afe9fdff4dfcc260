"""Latency metrics from event time to ingestion, and from ingestion to the marts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from tallyhouse.domain import FRESHNESS_WINDOW
from tallyhouse.functions.instants import (
    DAY,
    MINUTE,
    SECOND,
    DateFilter,
    collect_timestamp,
    timestamp_literal,
    to_micros,
    micros_between,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from tallyhouse.functions.numbers import total
from tallyhouse.operators.health import successful_checks
from tallyhouse.operators.running import running_min, with_running_measures
from tallyhouse.operators.skew import Slices, lookup_join
from tallyhouse.operators.staging import VALID_ROW_PREDICATE
from tallyhouse.sources.scratch import materialize

PERCENTILES = (50, 95, 99)

# Each delay histogram bucket spans 2 ** 22 microseconds, about four seconds.
_BUCKET_BITS = 22


def ingestion_delay() -> Column:
    """Return the microseconds from event time to ingestion; negative if the client's clock is ahead."""
    return micros_between("event_time", "ingested_at")


def delay_percentiles(staged: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of ingestion delay per ingestion date and platform.

    A bulk load can skew a third of the log into one group, so groups are never fully sorted. A histogram
    locates the bucket containing each target rank, and a second pass counts rows per distinct delay in
    those buckets only. Window partition sizes in both passes are bounded by time range, not event count.
    """
    group_keys = ["ingest_date", "platform"]
    delay = col("delay")
    delays = materialize(
        staged.select(
            utc_date("ingested_at").alias("ingest_date"),
            "platform",
            ingestion_delay().alias("delay"),
        ),
        "delays",
    ).withColumn("bucket", shiftright(delay, _BUCKET_BITS))

    group_window = Window.partitionBy(*group_keys)
    group_stats = {
        "event_cnt": F.sum("n").over(group_window),
        "early_cnt": F.sum("early").over(group_window),
        "over_10m_cnt": F.sum("slow").over(group_window),
        "max_us": F.max("slowest").over(group_window),
    }
    target_buckets = materialize(
        delays.groupBy(*group_keys, "bucket")
        .agg(
            count("*").alias("n"),
            count_if(delay < 0).alias("early"),
            count_if(delay > to_micros(FRESHNESS_WINDOW)).alias("slow"),
            F.max(delay).alias("slowest"),
        )
        .withColumns(
            {
                **group_stats,
                "before": F.sum("n").over(group_window.orderBy("bucket")) - col("n"),
            }
        )
        .withColumn("pct", explode(lit(list(PERCENTILES))))
        .withColumn("rank_in_bucket", expr("(pct * event_cnt + 99) div 100 - before"))
        .filter(col("rank_in_bucket").between(1, col("n")))
        .select(*group_keys, "bucket", "pct", "rank_in_bucket", *group_stats),
        "ranks",
    )

    rank_reached = F.sum("count").over(
        Window.partitionBy(*group_keys, "pct").orderBy(delay)
    ) >= col("rank_in_bucket")
    percentiles = {
        f"p{pct}_us": F.min(when(col("pct") == pct, delay)) for pct in PERCENTILES
    }
    return (
        lookup_join(delays, target_buckets, [*group_keys, "bucket"])
        .groupBy(*group_keys, *group_stats, "pct", "rank_in_bucket", delay)
        .count()
        .withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy(*group_keys, *group_stats)
        .agg(*(value.alias(name) for name, value in percentiles.items()))
        .select(
            *group_keys,
            "event_cnt",
            "early_cnt",
            "over_10m_cnt",
            *percentiles,
            "max_us",
        )
    )


def visibility_latency(
    raw: DataFrame, runs: DataFrame, target_latency: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the latency from ingestion to visibility in the marts, per ingestion date.

    A row becomes visible at the earliest finish time among successful runs that started at or after its
    ingestion. This is computed as a running minimum over arrivals and runs in reverse chronological order.
    """
    valid_runs = runs.filter(
        (col("outcome") == "success") & (col("finished_at") >= col("started_at"))
    )
    timeline = (
        raw.select(col("ingested_at").alias("at"))
        .unionByName(
            valid_runs.select(col("started_at").alias("at"), "finished_at"),
            allowMissingColumns=True,
        )
        .groupBy("at")
        .agg(
            count_if(isnull("finished_at")).alias("arrivals"),
            F.min("finished_at").alias("finished_at"),
        )
        .withColumn("latest_first", -unix_micros("at"))
    )
    minute_slices_desc = Slices(-period_index("at", MINUTE), lit(True))
    with_visibility = with_running_measures(
        timeline,
        [],
        ["latest_first"],
        minute_slices_desc,
        shown_at=running_min(col("finished_at")),
    )

    latency = micros_between("at", "shown_at")
    total_latency = F.sum(latency.cast("decimal(19,0)") * col("arrivals")).cast(
        "double"
    )
    return (
        with_visibility.filter(col("arrivals") > 0)
        .groupBy(utc_date("at").alias("ingest_date"))
        .agg(
            F.sum("arrivals").alias("row_count"),
            total("arrivals", latency.isNull()).alias("pending_rows"),
            total("arrivals", latency <= to_micros(target_latency)).alias(
                "on_time_rows"
            ),
            (
                try_divide(total_latency, total("arrivals", latency.isNotNull()))
                / to_micros(SECOND)
            ).alias("avg_wait_seconds"),
            (F.max(latency) / to_micros(SECOND)).alias("max_wait_seconds"),
        )
    )


def mart_lag(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a single row describing how far the last successfully refreshed daily mart lags the log.

    Only the mart's dates are needed, so they are derived from one column-pruned scan of the log.
    """
    built_at = collect_timestamp(successful_checks(runs), F.max("check_ts"))
    was_ingested = (
        col("ingested_at") <= timestamp_literal(built_at) if built_at else lit(False)
    )
    daily_stats = raw.groupBy(utc_date("event_time").alias("dt")).agg(
        bool_or(was_ingested & expr(VALID_ROW_PREDICATE)).alias("was_staged"),
        F.max("ingested_at").alias("last_ingested_at"),
        count_if(~was_ingested).alias("pending_rows"),
    )
    in_mart = col("was_staged") & (
        DateFilter.window(built_at) if built_at else DateFilter()
    ).hold("dt")
    is_future = col("dt") > utc_date("built_at")
    last_mart_day_start = period_start(unix_date("last_mart_dt"), DAY)
    return (
        daily_stats.withColumn("built_at", timestamp_literal(built_at))
        .agg(
            F.max(when(in_mart & ~is_future, col("dt"))).alias("last_mart_dt"),
            count_if(in_mart & is_future).alias("future_dates"),
            F.max("last_ingested_at").alias("last_ingested_at"),
            total("pending_rows").alias("pending_rows"),
        )
        .select(
            timestamp_literal(built_at).alias("built_at"),
            "last_mart_dt",
            "future_dates",
            "last_ingested_at",
            seconds_between(last_mart_day_start, "last_ingested_at").alias(
                "lag_seconds"
            ),
            "pending_rows",
        )
    )
