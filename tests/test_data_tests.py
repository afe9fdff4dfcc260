"""Tests for data quality checks declared in code or stored in a rules table."""

import pytest

from tallyhouse.functions.instants import utc
from tallyhouse.operators.data_tests import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    DataTest,
    run_tests,
)
from tallyhouse.plans.data_tests import RULE_FAILURES, event_tables, run_rules
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import event, make_df, make_raw_log
from tests.comparison import collect_column, collect_rows


def make_rule(rule_id, column, kind, table="raw_events", **extra_fields):
    return {
        "rule_id": rule_id,
        "table_name": table,
        "column_name": column,
        "test_kind": kind,
        **extra_fields,
    }


def test_nulls_fail_only_not_null_and_other_checks_count_distinct_values(spark):
    df = create_literal_df(
        spark,
        [(value,) for value in ("a", "a", "a", "A", "", None, None, None)],
        {"c": "string"},
    )
    tests = [
        DataTest("t", "c", ACCEPTED_VALUES, ("a",)),
        DataTest("t", "c", NOT_NULL),
        DataTest("t", "c", UNIQUE),
    ]
    assert collect_column(
        run_tests(spark, tests, {"t": df}), "failures", "test_kind"
    ) == [2, 3, 1]
    assert [test.failures(df).count() for test in tests] == [2, 3, 1]


def test_timestamps_in_dst_overlap_are_not_duplicates(spark):
    # DST ends between these timestamps in the session time zone, so they have the same local time.
    df = create_literal_df(
        spark,
        [(utc("2024-04-06 13:30"),), (utc("2024-04-06 14:30"),)],
        {"at": "timestamp"},
    )
    assert collect_column(
        run_tests(spark, [DataTest("t", "at", UNIQUE)], {"t": df}), "status"
    ) == ["pass"]


def test_rejects_unknown_test_kind():
    with pytest.raises(ValueError, match="unknown kind"):
        DataTest("t", "c", "positive")


def test_reports_invalid_rules_and_stores_failures_when_enabled(spark, warehouse):
    rules = [
        make_rule(1, "price", NOT_NULL, store_failures=True),
        make_rule(
            2, "platform", ACCEPTED_VALUES, accepted=["ios", None], store_failures=True
        ),
        make_rule(3, "user_id", UNIQUE, table="stg_events"),
        make_rule(4, "price) OR (1", NOT_NULL, store_failures=True),
        make_rule(5, "user_id", ACCEPTED_VALUES, accepted=["1"]),
    ]
    tables = event_tables(
        make_raw_log(spark, event(event_id=8), event(event_id=9, price=1))
    )
    results_df = run_rules(make_df(spark, "test_rules", rules), tables, warehouse)
    assert collect_column(results_df, "status", "rule_id") == [
        "fail",
        "fail",
        "pass",
        "error",
        "error",
    ]
    assert collect_column(
        warehouse.read(f"{RULE_FAILURES}/raw_events"), "event_id"
    ) == [8]
    assert collect_rows(warehouse.read(f"{RULE_FAILURES}/values")) == [
        {"rule_id": 2, "value": "web", "n_records": 2}
    ]
