"""Predicates and metrics for cleaned events."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, when

from tallyhouse.domain import (
    EVENT_NAMES,
    FUNNEL_STEPS,
    NO_ITEM,
    SEGMENT_COLUMNS,
    UNKNOWN,
)
from tallyhouse.functions.numbers import sum_amount


class QualityRule(NamedTuple):
    """A data-quality rule: the column it checks and the SQL predicate that identifies violations."""

    column: str
    broken_when: str


QUALITY_RULES = {
    "invalid_event_name": QualityRule("event_name", f"event_name NOT IN {EVENT_NAMES}"),
    "purchase_without_price": QualityRule(
        "price", "event_name = 'purchase' AND price IS NULL"
    ),
    "negative_price": QualityRule("price", "price < 0"),
    **{
        f"unknown_{column}": QualityRule(column, f"{column} = '{UNKNOWN}'")
        for column in SEGMENT_COLUMNS
    },
}


def breaks(rule: str) -> Column:
    """Return whether a row violates a quality rule. A null result from a missing value is not a violation."""
    return expr(QUALITY_RULES[rule].broken_when)


def counter_name(rule: str) -> str:
    """Return the name of a rule's violation count column in the quality tables."""
    return f"{rule}_cnt"


def rule_violation_counts(rules: Iterable[str] = QUALITY_RULES) -> list[Column]:
    """Return one aggregate per rule, counting the rows that violate it."""
    return [count_if(breaks(rule)).alias(counter_name(rule)) for rule in rules]


def event_name_in(*names: str) -> Column:
    """Return whether an event has one of the given names."""
    return col("event_name").isin(*names)


def has_item() -> Column:
    """Return whether an event has an item ID other than the ``NO_ITEM`` sentinel."""
    return col("item_id") != NO_ITEM


def funnel_step() -> Column:
    """Return the event's funnel step, from 1 (view) to 4 (purchase), or 0 for non-funnel events."""
    cases = " ".join(
        f"WHEN '{name}' THEN {step}" for step, name in enumerate(FUNNEL_STEPS, 1)
    )
    return expr(f"CASE event_name {cases} ELSE 0 END")


def purchase_price() -> Column:
    """Return the price for purchase events and null otherwise."""
    return when(event_name_in("purchase"), col("price"))


def sales_aggregates() -> list[Column]:
    """Return the ``orders`` and ``revenue`` aggregates. Orders include purchases with no price."""
    return [
        count_if(event_name_in("purchase")).alias("orders"),
        sum_amount(purchase_price()).alias("revenue"),
    ]
