"""Markov chain model of the funnel, giving the purchase probability from each step."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from tallyhouse.domain import FUNNEL_STEPS
from tallyhouse.functions.events import funnel_step, event_name_in
from tallyhouse.functions.numbers import total
from tallyhouse.operators.running import (
    previous_value,
    running_sum,
    with_running_measures,
)
from tallyhouse.operators.skew import Slices
from tallyhouse.operators.staging import deduplicate_and_apply

*OPEN_STEPS, PURCHASE = FUNNEL_STEPS
EXIT = "exit"

_PATH_ORDER = ("event_time", "step", "event_id")


def _transition_name(src: str, dst: str) -> str:
    return f"{src}_to_{dst}"


def count_transitions(cleaned: DataFrame) -> DataFrame:
    """Count funnel transitions per platform, with one column per transition, such as ``view_to_click``.

    A path is the sequence of funnel events for one platform, user and session. It ends at its first
    purchase; if there is none, its last event transitions to ``exit``.
    """
    funnel_events = cleaned.filter(event_name_in(*FUNNEL_STEPS)).withColumn(
        "step", funnel_step()
    )
    pair_counts = deduplicate_and_apply(
        funnel_events, "user_id", _count_pairs, _PATH_ORDER
    )
    transitions = {}
    for src in OPEN_STEPS:
        is_outgoing = col("came_from") == src
        transitions |= {
            _transition_name(src, dst): total("count", is_outgoing & event_name_in(dst))
            for dst in FUNNEL_STEPS
        }
        transitions[_transition_name(src, EXIT)] = total(
            "count", event_name_in(src)
        ) - total("count", is_outgoing)
    return pair_counts.groupBy("platform").agg(
        *(count.alias(name) for name, count in transitions.items())
    )


def _count_pairs(staged: DataFrame, slices: Slices | None) -> DataFrame:
    """Count events through each path's first purchase, by platform, previous event name and event name."""
    is_purchase = event_name_in(PURCHASE).cast("int")
    path_events = with_running_measures(
        staged.filter(isnotnull("session_id")),
        ["session_id", "user_id", "platform"],
        _PATH_ORDER,
        slices,
        came_from=previous_value(col("event_name")),
        purchases=running_sum(is_purchase),
    )
    return (
        path_events.filter(col("purchases") == is_purchase)
        .groupBy("platform", "came_from", "event_name")
        .count()
    )


def solve_markov_chain(transitions: DataFrame) -> DataFrame:
    """Compute each step's purchase probability and expected number of transitions until absorption.

    Applies Grassmann-Taksar-Heyman (GTH) state elimination to the output of ``count_transitions``,
    redistributing each step's incoming transitions across its successors. This gives the exact limits
    without iterating, and because it never subtracts, an unreachable purchase has probability exactly 0.
    """
    destinations = [*FUNNEL_STEPS, EXIT]
    totals = {
        src: reduce(add, (col(_transition_name(src, dst)) for dst in destinations))
        for src in OPEN_STEPS
    }
    chain = transitions.withColumns(
        {
            _transition_name(src, suffix): totals[src]
            for src in OPEN_STEPS
            for suffix in ("any", "cost")
        }
    )

    for step in OPEN_STEPS:
        destinations.remove(step)
        outgoing_total = reduce(
            add, (col(_transition_name(step, dst)) for dst in destinations)
        )
        updates = {}
        for src in OPEN_STEPS:
            if src != step:
                weight = coalesce(
                    try_divide(_transition_name(src, step), outgoing_total), lit(0)
                )
                for dst in (*destinations, "cost"):
                    updates[_transition_name(src, dst)] = col(
                        _transition_name(src, dst)
                    ) + weight * col(_transition_name(step, dst))
        chain = chain.withColumns(updates)

    def build_step_metrics(step: str) -> Column:
        absorbed_total = col(_transition_name(step, PURCHASE)) + col(
            _transition_name(step, EXIT)
        )
        return struct(
            lit(step).alias("step"),
            col(_transition_name(step, "any")).alias("moves"),
            try_divide(_transition_name(step, PURCHASE), absorbed_total).alias(
                "purchase_chance"
            ),
            try_divide(_transition_name(step, "cost"), absorbed_total).alias(
                "expected_moves"
            ),
        )

    return chain.select(
        "platform", inline(array(*map(build_step_metrics, OPEN_STEPS)))
    ).filter(col("moves") > 0)
