"""Sequential ID assignment for rows appended to the raw event log."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.running import running_sum, with_running_measures
from tallyhouse.operators.skew import compute_balanced_slices

_MAX_ID = 2**63 - 1


class EventIdAssignment(NamedTuple):
    """Rows with their assigned ``event_id``, the row count, and the highest ID in use after assignment."""

    rows: DataFrame
    row_count: int
    last_id: int


def assign_event_ids(
    df: DataFrame, order_column: str, last_id: int
) -> EventIdAssignment:
    """Assign sequential IDs after ``last_id``, ordered by the unique integer column ``order_column``.

    Assignment is deterministic, so task retries and reruns produce the same IDs.
    """
    row_count = df.count()
    if last_id + row_count > _MAX_ID:
        raise OverflowError(
            f"the log has no {row_count} event ids left above {last_id}"
        )
    keyed_rows = df.withColumn("_all", lit(0))
    slices = compute_balanced_slices(keyed_rows, ["_all"], [order_column])
    numbered_rows = with_running_measures(
        keyed_rows, ["_all"], [order_column], slices, _place=running_sum(lit(1))
    )
    return EventIdAssignment(
        numbered_rows.select((col("_place") + last_id).alias("event_id"), *df.columns),
        row_count,
        last_id + row_count,
    )
