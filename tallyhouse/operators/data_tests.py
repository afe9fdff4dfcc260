"""Declarative data tests: not null, unique and accepted values.

A test passes when it finds no failures. ``not_null`` counts failing rows; the other kinds count
distinct failing values and ignore nulls. Values are compared exactly.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from tallyhouse.functions.numbers import row_weight, total
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.inputs import create_literal_df, create_empty_df
from tallyhouse.sources.schemas import TEST_RULES

NOT_NULL, UNIQUE, ACCEPTED_VALUES = KINDS = ("not_null", "unique", "accepted_values")

_TEST_TARGET_KEY = ["table_name", "column_name"]
_FAILURE_CANDIDATE_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "value": "string",
    "n_records": "bigint",
}


@dataclass(frozen=True)
class DataTest:
    """A data test on a single column."""

    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    store_failures: bool = False

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"unknown kind of test {self.kind!r}; expected one of {KINDS}"
            )

    @property
    def name(self) -> str:
        """Unique test name, built from the kind, table and column."""
        return f"{self.kind}_{self.table}_{self.column}"

    def failures(self, table: DataFrame) -> DataFrame:
        """Return the failing rows for ``not_null``, otherwise each failing value with its ``n_records``."""
        value = col(self.column)
        if self.kind == NOT_NULL:
            return table.filter(value.isNull())
        non_null_rows = table.filter(value.isNotNull())
        n_records = F.sum(row_weight(table)).alias("n_records")
        if self.kind == UNIQUE:
            return (
                non_null_rows.groupBy(value.alias("unique_field"))
                .agg(n_records)
                .filter("n_records > 1")
            )
        return (
            non_null_rows.filter(~value.isin(*self.accepted))
            .groupBy(value.alias("value_field"))
            .agg(n_records)
        )


def list_failures(failures_by_test: Mapping[DataTest, DataFrame]) -> DataFrame:
    """Union failures from tests of one kind, prepending ``table_name`` and ``column_name``; failing values become strings."""

    def label_failures(test: DataTest, failures: DataFrame) -> DataFrame:
        if test.kind != NOT_NULL:
            name, dtype = failures.dtypes[0]
            failures = failures.withColumn(name, F.expr(_as_text(name, dtype)))
        return failures.select(
            lit(test.table).alias("table_name"),
            lit(test.column).alias("column_name"),
            "*",
        )

    return reduce(
        DataFrame.unionByName,
        (label_failures(test, failures) for test, failures in failures_by_test.items()),
    )


def required_test_columns(tests: Sequence[DataTest], table_name: str) -> list[Column]:
    """Return the minimal projection for a table's tests: column values, or a marker if only nullness is tested.

    Pre-aggregating a table by these columns gives the same ``run_tests`` results as the original table.
    """
    value_columns = {
        test.column
        for test in tests
        if test.table == table_name and test.kind != NOT_NULL
    }
    return [
        (
            col(column)
            if column in value_columns
            else when(isnotnull(column), True).alias(column)
        )
        for column in dict.fromkeys(
            test.column for test in tests if test.table == table_name
        )
    ]


def run_tests(
    spark: SparkSession, tests: Sequence[DataTest], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the failure count and status of each test. All tests on a table share one scan."""
    rules = create_literal_df(
        spark,
        [(rule_id, *astuple(test)) for rule_id, test in enumerate(tests)],
        TEST_RULES,
    )
    candidates = _find_failure_candidates(
        spark, {(test.table, test.column, test.kind) for test in tests}, tables
    )
    # The rules are safe to broadcast: they are declared in code, so their size does not depend on the data.
    failures = candidates.join(broadcast(rules), _TEST_TARGET_KEY).filter(
        _value_fails()
    )
    return _count_failures(rules, failures, *_TEST_TARGET_KEY).select(
        *_TEST_TARGET_KEY, "test_kind", "failures", "status"
    )


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum each table's numeric columns as control totals for the tested data. Empty tables sum to 0."""

    def sum_numeric_columns(name: str, table: DataFrame) -> DataFrame:
        numeric_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
        sum_exprs = [
            total(column).cast("decimal(28,6)").alias(column)
            for column in numeric_columns
        ]
        totals = table.agg(lit(name).alias("table_name"), *sum_exprs)
        return totals.unpivot(
            "table_name", numeric_columns, "column_name", "column_total"
        )

    return reduce(
        DataFrame.union,
        (sum_numeric_columns(name, table) for name, table in tables.items()),
    )


def failing_values(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failing values, including null, for each ``rule_id`` in a rules table.

    The rules themselves are not collected. Only their distinct (table, column, kind) combinations
    reach the driver, and the number of those is bounded by the table schemas.
    """
    runnable_rules = rules.filter(is_runnable_rule(tables))
    test_specs = {
        tuple(row)
        for row in runnable_rules.select(*_TEST_TARGET_KEY, "test_kind")
        .distinct()
        .collect()
    }
    return (
        lookup_join(
            _find_failure_candidates(rules.sparkSession, test_specs, tables),
            runnable_rules,
            _TEST_TARGET_KEY,
        )
        .filter(_value_fails())
        .select("rule_id", "test_kind", "store_failures", "value", "n_records")
    )


def rule_results(
    rules: DataFrame, failures: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each rule's status and counts from its ``failing_values``; rules that cannot run get status ``error``."""
    invalid_rules = rules.filter(~is_runnable_rule(tables)).select(
        "rule_id", lit("error").alias("status")
    )
    results = _count_failures(rules.filter(is_runnable_rule(tables)), failures).drop(
        "test_kind"
    )
    return invalid_rules.unionByName(results, allowMissingColumns=True)


def null_rows(rules: DataFrame, table_name: str, table: DataFrame) -> DataFrame:
    """Return the full rows of a table that fail the given ``not_null`` rules, once per ``rule_id``."""
    not_null_rules = rules.filter(
        is_runnable_rule({table_name: table}) & (col("test_kind") == NOT_NULL)
    ).select("rule_id", "column_name")
    columns = sorted(
        row.column_name
        for row in not_null_rules.select("column_name").distinct().collect()
    )
    if not columns:
        return create_empty_df(
            table.sparkSession,
            {"rule_id": "bigint", "column_name": "string", **dict(table.dtypes)},
        )
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    failing_rows = table.filter(reduce(or_, map(isnull, columns))).withColumn(
        "column_name", explode(null_columns)
    )
    return lookup_join(failing_rows, not_null_rules, ["column_name"]).select(
        "rule_id", "column_name", *table.columns
    )


def is_runnable_rule(tables: Mapping[str, DataFrame]) -> Column:
    """Return whether a rule references a known table, column and kind, and meets that kind's requirements."""
    column = col("column_name")
    kind = col("test_kind")
    is_runnable = lit(False)
    for name, table in tables.items():
        string_columns = [field for field, dtype in table.dtypes if dtype == "string"]
        is_valid_count_rule = kind.isin(NOT_NULL, UNIQUE) & column.isin(table.columns)
        is_valid_accepted_values_rule = (
            (kind == ACCEPTED_VALUES)
            & column.isin(string_columns)
            & isnotnull("accepted")
        )
        is_runnable |= (col("table_name") == name) & (
            is_valid_count_rule | is_valid_accepted_values_rule
        )
    return is_runnable.eqNullSafe(True)


def _as_text(column: str, dtype: str) -> str:
    """Return SQL that casts a column to string. Timestamps use UTC because local times repeat when DST ends."""
    if dtype == "timestamp":
        return f"string(timestampadd(MICROSECOND, unix_micros(`{column}`), TIMESTAMP_NTZ '1970-01-01'))"
    return f"string(`{column}`)"


def _find_failure_candidates(
    spark: SparkSession,
    test_specs: Collection[tuple[str, str, str]],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return every value that could fail a (table, column, kind) in ``test_specs``, with its row count.

    Each table is scanned once, and all tables share one shuffle, with tested columns encoded as integer IDs.
    """
    if not test_specs:
        return create_empty_df(spark, _FAILURE_CANDIDATE_SCHEMA)
    column_ids = {
        column: column_id
        for column_id, column in enumerate(sorted({test[:2] for test in test_specs}))
    }
    value_columns = {test[:2] for test in test_specs if test[2] != NOT_NULL}
    value_column_ids = [column_ids[column] for column in sorted(value_columns)]

    def unpivot_tested_columns(name: str) -> DataFrame:
        table = tables[name]
        dtypes = dict(tables[name].dtypes)
        value_exprs = {
            column_id: (
                _as_text(column, dtypes[column])
                if (name, column) in value_columns
                else f"nvl2(`{column}`, '', NULL)"
            )
            for (table_name, column), column_id in column_ids.items()
            if table_name == name
        }
        structs_sql = ", ".join(
            f"named_struct('tested', {column_id}, 'value', {expr})"
            for column_id, expr in value_exprs.items()
        )
        return table.select(
            F.expr(f"inline(array({structs_sql}))"), row_weight(table).alias("weight")
        )

    tested_column_id = col("tested")
    accepted_values_column_ids = sorted(
        column_ids[test[:2]] for test in test_specs if test[2] == ACCEPTED_VALUES
    )
    label_columns = [
        lit(list(names))[tested_column_id].alias(label)
        for label, names in zip(_TEST_TARGET_KEY, zip(*column_ids))
    ]
    return (
        reduce(
            DataFrame.union,
            map(unpivot_tested_columns, sorted({name for name, _ in column_ids})),
        )
        .filter(isnull("value") | tested_column_id.isin(value_column_ids))
        .groupBy(tested_column_id, "value")
        .agg(F.sum("weight").alias("n_records"))
        .filter(
            F.expr("value IS NULL OR n_records > 1")
            | tested_column_id.isin(accepted_values_column_ids)
        )
        .select(*label_columns, "value", "n_records")
    )


def _value_fails() -> Column:
    kind, value = col("test_kind"), col("value")
    return (
        when(value.isNull(), kind == NOT_NULL)
        .when(kind == UNIQUE, col("n_records") > 1)
        .when(
            kind == ACCEPTED_VALUES, ~array_contains("accepted", value).eqNullSafe(True)
        )
    )


def _count_failures(
    rules: DataFrame, failures: DataFrame, *label_columns: str
) -> DataFrame:
    """Count failures per rule. A placeholder row is added for each rule so that passing rules also appear."""
    group_keys = ["rule_id", "test_kind", *label_columns]
    failing_row_count = total("n_records")
    return (
        failures.select(*group_keys, "n_records")
        .unionByName(rules.select(*group_keys), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            when(failing_row_count == 0, "pass").otherwise("fail").alias("status"),
            when(col("test_kind") == NOT_NULL, failing_row_count)
            .otherwise(count("n_records"))
            .alias("failures"),
            failing_row_count.alias("failing_rows"),
        )
    )
