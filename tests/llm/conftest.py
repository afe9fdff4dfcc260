"""Shared fixtures and checks for the text operator tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.builders import EDGE_CASE_ROWS, table, with_clashing_columns


@pytest.fixture(autouse=True)
def nothing_is_paired_with_everything(written_plans: list[str]) -> Iterator[None]:
    """Fail any test in which the plan of a materialized step contains a cross join."""
    yield
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin", " ".join(written_plans)
    )


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(table(spark, "documents", EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return table(spark, "documents", [])
