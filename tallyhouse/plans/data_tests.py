"""Data test definitions for the raw log and the models, and the jobs that run them."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.domain import EVENT_NAMES, FUNNEL_COLUMNS, PLATFORMS, UNKNOWN
from tallyhouse.operators.data_tests import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    DataTest,
    failing_values,
    null_rows,
    rule_results,
    run_tests,
)
from tallyhouse.operators.marts import KPI_COLUMNS, STEP_RATIOS
from tallyhouse.operators.staging import staging_view
from tallyhouse.plans.models import FUNNEL, METRICS, QUALITY, RAW, SNAPSHOTS, STAGING
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

TEST_RESULTS = "test_results"
RULE_FAILURES = "rule_failures"


def _unique_and_not_null_tests(
    table: str, key: str, *not_null_cols: str
) -> list[DataTest]:
    return [
        DataTest(table, key, UNIQUE),
        *(DataTest(table, column, NOT_NULL) for column in (key, *not_null_cols)),
    ]


DECLARED_TESTS = (
    DataTest(RAW, "event_time", NOT_NULL, store_failures=True),
    DataTest(RAW, "user_id", NOT_NULL, store_failures=True),
    DataTest(RAW, "event_name", NOT_NULL),
    DataTest(RAW, "event_name", ACCEPTED_VALUES, EVENT_NAMES, store_failures=True),
    *(
        DataTest(STAGING, column, NOT_NULL)
        for column in ("event_time", "event_date", "user_id", "event_name")
    ),
    DataTest(STAGING, "event_name", ACCEPTED_VALUES, EVENT_NAMES),
    DataTest(STAGING, "platform", ACCEPTED_VALUES, (*PLATFORMS, UNKNOWN)),
    *_unique_and_not_null_tests(METRICS, "dt", *KPI_COLUMNS),
    *_unique_and_not_null_tests(FUNNEL, "dt", *FUNNEL_COLUMNS.values(), *STEP_RATIOS),
    *_unique_and_not_null_tests(QUALITY, "dt", "rows_total", "day_pass"),
    *_unique_and_not_null_tests(
        SNAPSHOTS, "check_ts", "events_last_10m", "overall_pass"
    ),
)


def event_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the raw log and its staging view, keyed by the table names used in tests."""
    return {RAW: raw, STAGING: staging_view(raw)}


def failures_table_name(test: DataTest) -> str:
    """Return the name of the table that stores a test's failures."""
    return f"test_failures/{test.name}"


def find_failures(
    tests: Sequence[DataTest], tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[DataTest, DataFrame]:
    """Return each test's failures. Tests with ``store_failures`` overwrite their failures table, even if they pass."""
    failures = {test: test.failures(tables[test.table]) for test in tests}
    targets = {
        test: warehouse.table(failures_table_name(test))
        for test in tests
        if test.store_failures
    }
    run_concurrently(
        warehouse.spark,
        [partial(table.replace, failures[test]) for test, table in targets.items()],
    )
    return failures | {test: table.read() for test, table in targets.items()}


def run_suite(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    tests: Sequence[DataTest] = DECLARED_TESTS,
) -> DataFrame:
    """Run all tests, write and return the results, and store failures where enabled. Failing tests do not raise."""
    results_table = warehouse.table(TEST_RESULTS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: results_table.replace(run_tests(warehouse.spark, tests, tables)),
            lambda: find_failures(
                [test for test in tests if test.store_failures], tables, warehouse
            ),
        ],
    )
    return results_table.read()


def run_rules(
    rules: DataFrame, tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Run the analyst-defined tests in a rules table and return one result per rule.

    For rules with ``store_failures``, failing values are written to ``rule_failures/values`` and rows with
    nulls to ``rule_failures/<table>``, both tagged with ``rule_id``.
    """
    failures = materialize(failing_values(rules, tables), "failing-values")
    values_to_store = failures.filter("store_failures AND value IS NOT NULL").select(
        "rule_id", "value", "n_records"
    )

    def write_null_rows(name: str) -> None:
        warehouse.table(f"{RULE_FAILURES}/{name}").replace(
            null_rows(rules.filter("store_failures"), name, tables[name])
        )

    write_values = partial(
        warehouse.table(f"{RULE_FAILURES}/values").replace, values_to_store
    )
    run_concurrently(
        warehouse.spark,
        [write_values, *(partial(write_null_rows, name) for name in tables)],
    )
    return rule_results(rules, failures, tables)
