"""Queries that run data tests and return the failing rows and values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.data_tests import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    DataTest,
    list_failures,
)
from tallyhouse.plans.data_tests import (
    DECLARED_TESTS,
    event_tables,
    find_failures,
    run_rules,
)
from tallyhouse.plans.models import RAW
from tallyhouse.plans.refresh import RefreshCycle
from tallyhouse.queries.dataset import AS_OF, Dataset
from tallyhouse.sources.warehouse import Warehouse

UNIQUENESS_TESTS = (
    DataTest("raw_events", "event_id", UNIQUE),
    DataTest("raw_events", "session_id", UNIQUE),
    DataTest("producer_rows", "message_id", UNIQUE),
)


def data_test_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build all models, run the declared tests on the models and the log, and return each test's result."""
    dataset = Dataset(spark, data_dir)
    return RefreshCycle(dataset.log(), dataset.warehouse_with_history(), as_of).run()


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw rows that fail the log's not-null tests, once per failed test."""
    tests = [
        test for test in DECLARED_TESTS if (test.table, test.kind) == (RAW, NOT_NULL)
    ]
    return _store_and_list_failures(Dataset(spark, data_dir), tests).drop("table_name")


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the declared accepted-values tests, with their row counts."""
    tests = [test for test in DECLARED_TESTS if test.kind == ACCEPTED_VALUES]
    return _store_and_list_failures(Dataset(spark, data_dir), tests)


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids, session ids and message ids, with their row counts."""
    dataset = Dataset(spark, data_dir)
    return list_failures(
        {test: test.failures(dataset.table(test.table)) for test in UNIQUENESS_TESTS}
    )


def rule_driven_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst-defined tests in the rule table. Invalid rules are reported without failing the run."""
    dataset = Dataset(spark, data_dir)
    return run_rules(
        dataset.table("test_rules"),
        event_tables(dataset.raw()),
        Warehouse.scratch(spark),
    )


def _store_and_list_failures(dataset: Dataset, tests: list[DataTest]) -> DataFrame:
    return list_failures(
        find_failures(
            tests, event_tables(dataset.raw()), Warehouse.scratch(dataset.spark)
        )
    )
