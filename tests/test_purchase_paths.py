"""Test the funnel's Markov chain against a reference that traverses every path and solves the equations with NumPy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.functions.instants import SECOND
from tallyhouse.operators.purchase_paths import count_transitions, solve_markov_chain
from tallyhouse.operators.staging import clean
from tallyhouse.queries.behaviour import purchase_chance_by_step
from tallyhouse.queries.shared_sql import STAGED
from tests.builders import NOON, event, make_raw_log
from tests.comparison import fetch_sql_rows, collect_rows

FUNNEL_STEPS = ["view", "click", "add_to_cart", "purchase"]


def walk(staged_rows):
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in staged_rows:
        if row["session_id"] is not None and row["event_name"] in FUNNEL_STEPS:
            session_key = row["platform"], row["user_id"], row["session_id"]
            paths[session_key].append(
                (row["event_time"], FUNNEL_STEPS.index(row["event_name"]))
            )
    for (platform, *_), path in paths.items():
        states = [FUNNEL_STEPS[step] for _, step in sorted(path)]
        states = (
            states[: states.index("purchase") + 1]
            if "purchase" in states
            else [*states, "exit"]
        )
        transitions[platform].update(zip(states, states[1:]))
    return transitions


def solve(transitions):
    totals = Counter(source for source, _ in transitions.elements())
    if not totals:
        return {}
    transient_matrix = np.array(
        [
            [transitions[source, target] / totals[source] for target in totals]
            for source in totals
        ]
    )
    fundamental_matrix = np.linalg.inv(np.eye(len(totals)) - transient_matrix)
    purchase_probabilities = fundamental_matrix @ [
        transitions[source, "purchase"] / totals[source] for source in totals
    ]
    return dict(
        zip(
            totals,
            zip(
                totals.values(), purchase_probabilities, fundamental_matrix.sum(axis=1)
            ),
        )
    )


def test_purchase_probabilities_and_expected_transitions_match_reference(
    spark, any_dir
):
    expected = {
        (platform, step): pytest.approx(metrics, rel=1e-9)
        for platform, transitions in walk(
            fetch_sql_rows(any_dir, f"{STAGED} FROM staged")
        ).items()
        for step, metrics in solve(transitions).items()
    }
    assert {
        row[:2]: row[2:] for row in purchase_chance_by_step(spark, any_dir).collect()
    } == expected


def test_unreachable_purchase_has_zero_probability_and_long_loops_are_not_truncated(
    spark,
):
    views = [event(at=NOON + second * SECOND) for second in range(5000)]
    raw_df = make_raw_log(
        spark, *views, event("click", session_id="t"), event("purchase", session_id="t")
    )
    click, view = collect_rows(
        solve_markov_chain(count_transitions(clean(raw_df))), "step"
    )
    assert (click["purchase_chance"], click["expected_moves"]) == (1, 1)
    assert (view["purchase_chance"], view["expected_moves"]) == (0, pytest.approx(5000))
