"""Root cause analysis: find the traffic segments that explain a spike in a quality counter.

A segment is a combination of conditions on the time of day, platform, region and source, and on payload fields
at any depth. For each day on which a rule's error rate spiked, segments are scored with Kulldorff's scan
statistic: the likelihood ratio of a new fault affecting the segment more than other traffic versus affecting
all traffic equally. The fault is modeled on top of each segment's baseline error rate from the preceding week,
so segments with a consistently high error rate are not reported as causes.

Segments are expanded one condition at a time while they cover the minimum share of errors. A condition that does
not narrow a segment is pruned, since the result and all its descendants would duplicate simpler segments.
"""

from functools import reduce
from itertools import count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.domain import SEGMENT_COLUMNS
from tallyhouse.functions.events import QUALITY_RULES, counter_name
from tallyhouse.functions.instants import HOUR, period_index
from tallyhouse.functions.json_values import flatten_json
from tallyhouse.functions.numbers import ratio, sum_columns, total
from tallyhouse.operators.quality import (
    BASELINE_DAYS,
    COUNTER_COLUMNS,
    unpivot_counters,
    quality_counters,
    detect_error_spikes,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

ALL_TRAFFIC = "all traffic"

# A condition is a string prefixed with the index of its type in this tuple, so that conditions sort by type.
_CONDITION_TYPES = ("hours", *SEGMENT_COLUMNS, "value", "presence")
_SPIKE_KEY = ["dt", "rule_name"]
_SEGMENT_KEY = [*_SPIKE_KEY, "conditions"]
_COUNT_COLUMNS = ("rows_total", "cnt", "baseline_rows", "baseline_cnt")
_HOURS_PER_BLOCK = 3
# Weight, in rows, of the prior that smooths a segment's baseline rate towards the overall rate.
_PRIOR_ROWS = 10


class _TrafficCounts(NamedTuple):
    """Row and error counts for a subset of traffic, on the spike day and in the baseline week."""

    rows: Column
    errors: Column
    past_rows: Column
    past_errors: Column


def explain_error_spikes(
    staged: DataFrame,
    k: int = 3,
    min_share: float = 0.1,
    factor: float = 2,
    min_count: int = 5,
    max_conditions: int | None = None,
) -> DataFrame:
    """Return up to ``k`` segments per spike found by ``detect_error_spikes``. ``staged`` must include ``payload``.

    A segment must cover at least ``min_share`` of the day's errors and score higher than all its ancestors. If no
    segment qualifies, the fault is considered global and ``all traffic`` is reported. Segments may have any
    number of conditions; set ``max_conditions`` if payloads have dozens of nearly constant fields.
    """
    start_hour = pmod(
        period_index("event_time", _HOURS_PER_BLOCK * HOUR) * _HOURS_PER_BLOCK, lit(24)
    )
    with Workspace(staged.sparkSession) as workspace:
        cells = workspace.materialize(
            staged.groupBy(
                col("event_date").alias("dt"),
                start_hour.alias("hours"),
                *SEGMENT_COLUMNS,
                "payload",
            )
            .agg(*quality_counters())
            .select("dt", _matching_conditions().alias("met"), *COUNTER_COLUMNS)
        )
        spikes = workspace.materialize(
            detect_error_spikes(
                cells.groupBy("dt").agg(*sum_columns(*COUNTER_COLUMNS)),
                factor,
                min_count,
            )
        )
        day_totals = spikes.withColumnsRenamed(
            {name: f"day_{name}" for name in _COUNT_COLUMNS}
        )
        meets_min_share = col("cnt") >= min_share * col("day_cnt")

        empty_conditions = array().cast("array<string>")
        traffic = _aggregate_traffic(
            cells, day_totals, meets_min_share, workspace
        ).withColumn("conditions", empty_conditions)
        root_columns = {
            "conditions": empty_conditions,
            "score": lit(0.0),
            "to_beat": lit(None).cast("double"),
        }
        levels = [spikes.join(day_totals, _SPIKE_KEY).withColumns(root_columns)]
        for num_conditions in (
            count(1) if max_conditions is None else range(1, max_conditions + 1)
        ):
            traffic = workspace.materialize(_expand_segments(traffic))
            segments = lookup_join(
                traffic.groupBy(*_SEGMENT_KEY).agg(*sum_columns(*_COUNT_COLUMNS)),
                day_totals,
                _SPIKE_KEY,
            )
            level = workspace.materialize(
                _prune_redundant_segments(
                    segments.filter(meets_min_share), levels[-1], num_conditions
                )
            )
            if level.isEmpty():
                break
            levels.append(level)
            traffic = lookup_join(traffic, level.select(*_SEGMENT_KEY), _SEGMENT_KEY)

        candidates = reduce(DataFrame.unionByName, levels).filter(
            "to_beat IS NULL OR score > to_beat"
        )
        return materialize(_select_top_segments(candidates, k), "root-causes")


def _matching_conditions() -> Column:
    """Return all conditions a cell matches, including each payload field's presence and, for scalars, its value."""

    def encode_condition(condition_type: str, *parts: Column | str) -> Column:
        return concat(
            lit(str(_CONDITION_TYPES.index(condition_type))), *map(lit, parts)
        )

    def encode_field(field: Column) -> Column:
        return array(
            encode_condition("value", field.path, "=", field.text),
            encode_condition("presence", "has ", field.path),
        )

    hours_condition = encode_condition(
        "hours",
        format_string("hours=%02d-%02d", "hours", col("hours") + _HOURS_PER_BLOCK),
    )
    dimension_conditions = array(
        hours_condition,
        *(encode_condition(name, f"{name}=", col(name)) for name in SEGMENT_COLUMNS),
    )
    payload_conditions = flatten(
        transform(flatten_json(col("payload"), "payload"), encode_field)
    )
    return array_distinct(
        array_compact(concat(dimension_conditions, payload_conditions))
    )


def _aggregate_traffic(
    cells: DataFrame,
    day_totals: DataFrame,
    meets_min_share: Column,
    workspace: Workspace,
) -> DataFrame:
    """Aggregate each spike's same-day and baseline traffic by the candidate conditions it matches (``met``).

    A condition below the minimum error share is also below it in any combination. This excludes IDs and free text.
    """
    error_cells = cells.filter(
        reduce(or_, (col(name) > 0 for name in COUNTER_COLUMNS[1:]))
    )
    error_counts = (
        error_cells.withColumn("condition", explode("met"))
        .groupBy("dt", "condition")
        .agg(*sum_columns(*COUNTER_COLUMNS))
    )
    # Exclude tautologies, such as explaining unknown_platform errors with a condition on platform.
    condition_type = lit(list(_CONDITION_TYPES))[
        substring("condition", 1, 1).cast("int")
    ]
    candidate_conditions = (
        lookup_join(
            unpivot_counters(error_counts, ["dt", "condition"]), day_totals, _SPIKE_KEY
        )
        .filter(
            meets_min_share
            & (col("rule_name") != concat(lit("unknown_"), condition_type))
        )
        .groupBy(*_SPIKE_KEY)
        .agg(collect_list("condition").alias("telling"))
        .withColumn(
            "day",
            explode(
                array(*(date_sub("dt", days) for days in range(BASELINE_DAYS + 1)))
            ),
        )
    )
    error_count = coalesce(
        *(
            when(col("rule_name") == rule, col(counter_name(rule)))
            for rule in QUALITY_RULES
        )
    )
    period_filters = col("day") == col("dt"), col("day") < col("dt")
    count_aggs = [
        total(value, in_period)
        for in_period in period_filters
        for value in (col("rows_total"), error_count)
    ]
    traffic = (
        lookup_join(
            cells.withColumnRenamed("dt", "day"),
            workspace.materialize(candidate_conditions),
            ["day"],
        )
        .groupBy(
            *_SPIKE_KEY, sort_array(array_intersect("met", "telling")).alias("met")
        )
        .agg(
            *(
                aggregate.alias(name)
                for aggregate, name in zip(count_aggs, _COUNT_COLUMNS)
            )
        )
    )
    return _deduplicate_conditions(workspace.materialize(traffic), workspace)


def _deduplicate_conditions(traffic: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate conditions that match identical traffic, such as the fields of one payload, keeping the first."""
    distinct_conditions = (
        traffic.withColumn("condition", explode("met"))
        .groupBy(*_SPIKE_KEY, "condition")
        .agg(bit_xor(xxhash64("met")).alias("extent"))
        .groupBy(*_SPIKE_KEY, "extent")
        .agg(F.min("condition").alias("condition"))
        .groupBy(*_SPIKE_KEY)
        .agg(collect_list("condition").alias("kept"))
    )
    return lookup_join(
        traffic, workspace.materialize(distinct_conditions), _SPIKE_KEY
    ).withColumn("met", array_intersect("met", "kept"))


def _expand_segments(traffic: DataFrame) -> DataFrame:
    """Extend segments by each ``met`` condition. Only later conditions stay in ``met``, to avoid duplicate segments."""
    extended = array_append("conditions", col("col"))
    remaining = F.slice("met", col("pos") + 2, size("met"))
    return (
        traffic.select("*", posexplode("met"))
        .groupBy(*_SPIKE_KEY, extended.alias("conditions"), remaining.alias("met"))
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )


def _prune_redundant_segments(
    segments: DataFrame, parent_level: DataFrame, num_conditions: int
) -> DataFrame:
    """Drop segments with a redundant condition, then score the rest and add their best ancestor score."""
    segment_size = col("rows_total") + col("baseline_rows")
    parents = parent_level.select(
        *_SPIKE_KEY,
        col("conditions").alias("parent"),
        segment_size.alias("wider"),
        greatest("score", "to_beat").alias("best"),
    )
    parent_conditions = transform(
        "conditions", lambda condition: array_remove("conditions", condition)
    )
    return (
        segments.withColumn("parent", explode(parent_conditions))
        .join(parents, [*_SPIKE_KEY, "parent"])
        .filter(segment_size < col("wider"))
        .groupBy(*segments.columns)
        .agg(F.count("*").alias("needed"), F.max("best").alias("to_beat"))
        .filter(col("needed") == num_conditions)
        .select(*segments.columns, _scan_score().alias("score"), "to_beat")
    )


def _scan_score() -> Column:
    """Return the log-likelihood ratio minus a complexity penalty of log(daily row count) per condition."""
    inside = _TrafficCounts(*map(col, _COUNT_COLUMNS))
    outside = _TrafficCounts(
        *(col(f"day_{name}") - col(name) for name in _COUNT_COLUMNS)
    )
    overall_rate = (col("day_baseline_cnt") + 0.5) / (col("day_baseline_rows") + 1)

    def estimate_valid_rows(counts: _TrafficCounts) -> Column:
        return counts.rows * (
            1
            - (counts.past_errors + _PRIOR_ROWS * overall_rate)
            / (counts.past_rows + _PRIOR_ROWS)
        )

    # Null hypothesis: a global fault leaves the same share of normally valid rows unaffected, inside and outside.
    unaffected_share = least(
        expr("day_rows_total - day_cnt")
        / (estimate_valid_rows(inside) + estimate_valid_rows(outside)),
        lit(1),
    )

    def log_likelihood_ratio(counts: _TrafficCounts) -> Column:
        expected_valid = unaffected_share * estimate_valid_rows(counts)
        return _log_ratio(counts.rows - counts.errors, expected_valid) + _log_ratio(
            counts.errors, counts.rows - expected_valid
        )

    has_excess_errors = (
        inside.rows - inside.errors < unaffected_share * estimate_valid_rows(inside)
    )
    penalty = array_size("conditions") * log("day_rows_total")
    return when(
        has_excess_errors,
        log_likelihood_ratio(inside) + log_likelihood_ratio(outside) - penalty,
    )


def _log_ratio(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def _select_top_segments(segments: DataFrame, k: int) -> DataFrame:
    is_all_traffic = array_size("conditions") == 0
    label = array_join(
        transform("conditions", lambda condition: substr(condition, lit(2))), " and "
    )
    rank_window = Window.partitionBy(*_SPIKE_KEY).orderBy(desc("score"), "conditions")
    return (
        segments.withColumn("place", row_number().over(rank_window))
        .filter((col("place") <= k) & (~is_all_traffic | (col("place") == 1)))
        .select(
            *_SPIKE_KEY,
            "place",
            when(is_all_traffic, ALL_TRAFFIC).otherwise(label).alias("segment"),
            col("rows_total").alias("segment_rows"),
            col("cnt").alias("segment_cnt"),
            ratio("cnt", "day_cnt").alias("share_of_errors"),
            ratio("cnt", "rows_total").alias("segment_rate"),
            ratio("baseline_cnt", "baseline_rows").alias("baseline_rate"),
            ratio("day_cnt - cnt", "day_rows_total - rows_total").alias(
                "rate_elsewhere"
            ),
            "score",
        )
    )
