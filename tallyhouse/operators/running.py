"""Skew-tolerant running totals and lag values that do not require all of a key's rows in one task.

Each key's rows are split into consecutive slices. One window runs within each slice, a second runs
over one summary row per slice, and the carry-over from preceding slices is joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.instants import HOUR, MINUTE, period_index, period_start
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.skew import Slices, calendar_slices, lookup_join
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative aggregate over ordered rows."""

    value: Column
    # The window aggregate, and its group-by equivalent for a slice's unordered rows, given their sort keys.
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    # Merges the carry-over from preceding slices with the result within the current slice.
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True


def running_sum(value: Column) -> RunningMeasure:
    """Define a running sum that includes the current row; nulls count as 0."""
    return RunningMeasure(
        coalesce(value, lit(0)),
        accumulate=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda carry, current: coalesce(carry, lit(0)) + current,
    )


def running_min(value: Column) -> RunningMeasure:
    """Define a running minimum that includes the current row."""
    return RunningMeasure(
        value,
        accumulate=F.min,
        summarise=lambda values, _: F.min(values),
        combine=least,
    )


def previous_value(value: Column) -> RunningMeasure:
    """Define a one-row lag, which is null on a key's first row. ``value`` itself must not be null."""
    return RunningMeasure(
        value,
        accumulate=last,
        summarise=max_by,
        combine=lambda carry, current: coalesce(current, carry),
        includes_own_row=False,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Slices | None,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, accumulated over each key's rows sorted ascending by ``order_by``.

    Keys must not be null, and ``order_by`` must be unique within a key. Without ``slices`` this is a
    plain window.
    """
    if slices is None:
        return _apply_running_windows(df, keys, order_by, measures)

    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slices.index)
    carry_names = {name: f"_carried_{name}" for name in measures}
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        sliced.filter(slices.is_cut)
        .groupBy(*slice_keys)
        .agg(
            *(
                measure.summarise(measure.value, struct(*order_by)).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *slice_keys,
            *(
                measure.accumulate(col(name))
                .over(carry_window)
                .alias(carry_names[name])
                for name, measure in measures.items()
            ),
        )
    )
    return (
        _apply_running_windows(sliced, slice_keys, order_by, measures)
        .join(carry_over, slice_keys, "left")
        .select(
            *df.columns,
            *(
                measure.combine(col(carry_names[name]), col(name)).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def _apply_running_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, RunningMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)

    def apply_window(measure: RunningMeasure) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if measure.includes_own_row else -1
        )
        return measure.accumulate(measure.value).over(frame)

    return df.withColumns(
        {name: apply_window(measure) for name, measure in measures.items()}
    )


def cumulative_totals_at(deltas: DataFrame, check_times: DataFrame) -> DataFrame:
    """Return, for each distinct ``check_ts``, the sums of all deltas at or before it.

    ``deltas`` has the timestamp ``at`` and any number of counters. The result matches a range join
    without pairing deltas with check times. Each delta is first shifted as late as possible within
    its minute without passing a check time, so that deltas are pre-aggregated before the shuffle.
    """
    counters = [name for name in deltas.columns if name != "at"]
    minute_bounds = check_times.groupBy(
        period_index("check_ts", MINUTE).alias("minute")
    ).agg(F.min("check_ts").alias("first_check"), F.max("check_ts").alias("last_check"))
    aligned_ts = (
        when(col("at") <= col("first_check"), col("first_check"))
        .when(col("at") <= col("last_check"), col("at"))
        .otherwise(period_start(col("minute") + 1, MINUTE))
    )
    deltas_by_ts = materialize(
        lookup_join(
            deltas.withColumn("minute", period_index("at", MINUTE)),
            minute_bounds,
            ["minute"],
            "left",
        )
        .select(aligned_ts.alias("check_ts"), lit(False).alias("is_check"), *counters)
        .unionByName(
            check_times.select("check_ts", lit(True).alias("is_check")),
            allowMissingColumns=True,
        )
        .groupBy("check_ts")
        .agg(bool_or("is_check").alias("is_check"), *sum_columns(*counters)),
        "moments",
    )
    totals = {f"total_{name}": running_sum(col(name)) for name in counters}
    return (
        with_running_measures(
            deltas_by_ts, [], ["check_ts"], calendar_slices("check_ts", HOUR), **totals
        )
        .filter("is_check")
        .select("check_ts", *(col(f"total_{name}").alias(name) for name in counters))
    )
