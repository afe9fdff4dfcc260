"""Staging: filter out invalid rows, normalise values and deduplicate events, keeping the earliest ingested row.

The rules are SQL expressions so that the DataFrame operators and the published view share them.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tallyhouse.domain import NO_ITEM, NO_SESSION, SEGMENT_COLUMNS, UNKNOWN
from tallyhouse.functions.instants import timestamp_literal, utc_date_sql
from tallyhouse.operators.skew import Slices, compute_balanced_slices

VALID_ROW_PREDICATE = (
    "event_time IS NOT NULL AND user_id IS NOT NULL AND event_name IS NOT NULL"
)

# Staging columns as SQL expressions over the raw row. trim only removes spaces, so a name padded
# with tabs keeps its padding and is reported as invalid.
CLEANED_COLUMNS = {
    "event_time": "event_time",
    "event_date": utc_date_sql("event_time"),
    "user_id": "user_id",
    "session_id": "nullif(trim(session_id), '')",
    "event_name": "lower(trim(event_name))",
    "item_id": "item_id",
    "price": "IF(price >= 0, price, NULL)",
    **{
        column: f"IF(trim({column}) != '', lower(trim({column})), '{UNKNOWN}')"
        for column in SEGMENT_COLUMNS
    },
    "ingested_at": "ingested_at",
}

# Cleaned rows that match on this key are duplicates. event_time comes first because Spark's
# sort compares a prefix of the leading column, and timestamps rarely tie.
DEDUP_KEY = {
    "event_time": "event_time",
    "user_id": "user_id",
    "session_key": f"coalesce(session_id, '{NO_SESSION}')",
    "event_name": "event_name",
    "item_key": f"coalesce(item_id, {NO_ITEM})",
}

# Duplicates also share their user, session and hour. Partitioning by these keeps a session's rows adjacent, so the
# long session id compresses well, while the hour limits skew from shared accounts and stuck sessions.
_SESSION_HOUR_KEY = (
    "user_id",
    DEDUP_KEY["session_key"],
    "unix_seconds(event_time) DIV 3600",
)

# Deduplication keeps the first row in this sort order.
ARRIVAL_ORDER = ("ingested_at", "event_id")


def cleaned_column(column: str) -> Column:
    """Return the expression that derives a staging column from a raw row."""
    return expr(CLEANED_COLUMNS[column]).alias(column)


def dedup_key_columns() -> list[Column]:
    """Return the dedup key of a cleaned row as aliased, non-null columns."""
    return [expr(sql).alias(name) for name, sql in DEDUP_KEY.items()]


def with_dedup_key(cleaned: DataFrame) -> DataFrame:
    """Add the derived dedup key columns to cleaned rows."""
    return cleaned.withColumns(
        {name: expr(sql) for name, sql in DEDUP_KEY.items() if sql != name}
    )


def filter_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of the log: the rows ingested at or before ``as_of``."""
    return raw.filter(col("ingested_at") <= timestamp_literal(as_of))


def clean(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return valid rows with normalised values, their ``event_id`` and any raw ``passthrough_cols``.

    Also supports streaming DataFrames. A date-partitioned log keeps its existing ``event_date``
    to preserve partition pruning.
    """
    columns = (
        {**CLEANED_COLUMNS, "event_date": "event_date"}
        if "event_date" in raw.columns
        else CLEANED_COLUMNS
    )
    return raw.filter(VALID_ROW_PREDICATE).selectExpr(
        "event_id", *_select_list(columns), *passthrough_cols
    )


def deduplicate_events(
    cleaned: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep one complete row per dedup key, by default the earliest ingested.

    Spark applies the rank filter both before and after the shuffle, so each event shuffles at most
    one row per input partition regardless of its duplicate count. Duplicates share their time, name and
    user, so filtering on those first never changes the result and saves most of the work.
    """
    return (
        cleaned.withColumn("copy_no", expr(_dedup_row_number_sql(order_by)))
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def deduplicate_and_apply(
    cleaned: DataFrame,
    key: str,
    operator: Callable[[DataFrame, Slices | None], DataFrame],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate events and apply an operator that works per value of ``key``, a component of the dedup key.

    Non-skewed keys are shuffled once, by ``key``, and that partitioning is reused for deduplication and all the
    operator's aggregations and windows. Hot keys would overload a single task, so they get a finer-grained
    shuffle at each step, and the operator also receives their slices along ``order_by``.
    """
    slices = compute_balanced_slices(cleaned, [DEDUP_KEY[key]], order_by)
    non_skewed = cleaned.filter(~slices.is_cut) if slices else cleaned
    result = operator(
        deduplicate_events(non_skewed.repartition(expr(DEDUP_KEY[key]))), None
    )
    return (
        result.unionByName(
            operator(deduplicate_events(cleaned.filter(slices.is_cut)), slices)
        )
        if slices
        else result
    )


def stored_copies(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``event_id`` and ``event_date`` of each delivered row that duplicates a stored event.

    ``stored_id`` identifies the stored row, and ``came_first`` is true if the delivered row arrived before it. Both
    inputs must be deduplicated and include the dedup key. Only the key and arrival order columns are shuffled.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    return delivered.join(
        stored.select(*DEDUP_KEY, arrival_order.alias("stored")), list(DEDUP_KEY)
    ).select(
        "event_id",
        "event_date",
        col("stored.event_id").alias("stored_id"),
        (arrival_order < col("stored")).alias("came_first"),
    )


def stage_events(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean and deduplicate raw events, keeping the ``event_id`` and ``passthrough_cols`` of each retained row."""
    return deduplicate_events(clean(raw, *passthrough_cols))


def staging_view(raw: DataFrame, by_visit: bool = False) -> DataFrame:
    """Return the staged events with only the analyst-facing columns.

    Use ``by_visit`` when the log's files are sorted by user and time. It preserves that order through the shuffle,
    which greatly reduces shuffle size, and deduplicates only afterwards. The resulting rows are the same.
    """
    if not by_visit:
        return stage_events(raw).selectExpr(*CLEANED_COLUMNS)
    repartitioned = clean(raw).repartition(*map(expr, _SESSION_HOUR_KEY))
    ranked = repartitioned.withColumn(
        "copy_no", expr(_dedup_row_number_sql(ARRIVAL_ORDER, by_visit))
    )
    return ranked.filter("copy_no = 1").selectExpr(*CLEANED_COLUMNS)


def staging_view_sql(relation: str, by_visit: bool = False) -> str:
    """Build the SQL equivalent of ``staging_view`` over ``relation``."""
    cleaned = f"SELECT event_id, {', '.join(_select_list(CLEANED_COLUMNS))} FROM {relation} WHERE {VALID_ROW_PREDICATE}"
    if by_visit:
        cleaned = (
            f"SELECT * FROM ({cleaned}) DISTRIBUTE BY {', '.join(_SESSION_HOUR_KEY)}"
        )
    ranked = f"SELECT *, {_dedup_row_number_sql(ARRIVAL_ORDER, by_visit)} AS copy_no FROM ({cleaned})"
    return f"SELECT {', '.join(CLEANED_COLUMNS)} FROM ({ranked}) WHERE copy_no = 1"


def _select_list(columns: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def _dedup_row_number_sql(order_by: Sequence[str], by_visit: bool = False) -> str:
    partition_keys = dict.fromkeys(
        (*DEDUP_KEY.values(), *(_SESSION_HOUR_KEY if by_visit else ()))
    )
    return f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order_by)})"
