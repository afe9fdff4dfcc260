"""The refresh cycle: build all models in dependency order, then run all data tests."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lit

from tallyhouse.domain import LOOKBACK_DAYS
from tallyhouse.functions.instants import DateFilter, timestamp_literal, utc, utc_date
from tallyhouse.functions.numbers import ROW_WEIGHT_COLUMN, sum_amount, total
from tallyhouse.operators import marts
from tallyhouse.operators.dashboards import table_extents
from tallyhouse.operators.data_tests import (
    NOT_NULL,
    DataTest,
    column_totals,
    required_test_columns,
)
from tallyhouse.operators.health import count_fresh_events, snapshot_from_counters
from tallyhouse.operators.quality import quality_counters
from tallyhouse.operators.staging import CLEANED_COLUMNS, clean, staging_view
from tallyhouse.plans import models
from tallyhouse.plans.data_tests import (
    DECLARED_TESTS,
    TEST_RESULTS,
    failures_table_name,
    run_suite,
)
from tallyhouse.plans.models import DAILY_MODELS, METRICS, RAW, SNAPSHOTS, STAGING
from tallyhouse.plans.monitoring import check_recent_health
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import LogSnapshot
from tallyhouse.sources.inputs import partition_date
from tallyhouse.sources.raw_log import Log, RawLog
from tallyhouse.sources.schemas import RAW_EVENTS
from tallyhouse.sources.warehouse import Warehouse

JOURNAL = "refresh_journal"
AUDIENCE = "census/audience"

_MATERIALIZATIONS = {
    RAW: "source",
    STAGING: "view",
    **dict.fromkeys(DAILY_MODELS, "table"),
    SNAPSHOTS: "incremental",
}


class RefreshCycle:
    """A single refresh of a warehouse from an event log.

    All steps share one ``as_of`` (default: now) and one file listing of the log, so the tables stay
    consistent even while new rows arrive. Every step is idempotent.

    The cycle maintains small per-date aggregates under ``census/``: raw and staged row counts grouped by the
    tested columns, and distinct user and session counts. Only changed dates are recomputed. All tables and test
    results derive from these aggregates, so they match a full build. The first cycle is a full build.

    With ``replay``, rows ingested after ``as_of`` are ignored. With ``health_window``, a health snapshot of that
    trailing window is also stored, and an alert is raised when its status changes from pass to fail.
    """

    def __init__(
        self,
        log: Log,
        warehouse: Warehouse,
        as_of: datetime | None = None,
        days_back: int = LOOKBACK_DAYS,
        tests: Sequence[DataTest] = DECLARED_TESTS,
        replay: bool = False,
        health_window: timedelta | None = None,
    ) -> None:
        self.log = log
        self.warehouse = warehouse
        self.as_of = utc(as_of)
        self.tests = tests
        self._window = DateFilter.window(self.as_of, days_back)
        self._health_window = health_window
        self._reading = LogSnapshot(log, warehouse, self.as_of if replay else None)
        self._raw = self._reading.rows
        if "event_date" not in self._raw.columns:
            self._raw = self._raw.withColumn("event_date", utc_date("event_time"))

    def run(self) -> DataFrame:
        """Run the full cycle and return the test results. Test failures do not abort it or roll back writes."""
        self._together(
            lambda: models.publish_staging_view(self.log),
            self.take_census,
            self._count_audience,
        )
        self._together(self._build_daily_tables, self.take_snapshot)
        return self.run_tests()

    def take_census(self) -> None:
        """Aggregate raw and staged rows for changed dates and store failing rows. All other steps depend on this."""
        row_count = count("*").alias(ROW_WEIGHT_COLUMN)
        self._together(
            partial(self._count, RAW, row_count),
            partial(
                self._count,
                STAGING,
                row_count,
                *quality_counters(),
                *marts.staged_kpi_totals(),
            ),
            *(
                partial(self._keep_failing_rows, test)
                for test in self.tests
                if _stores_events(test)
            ),
        )

    def take_snapshot(self) -> None:
        """Upsert this cycle's health snapshot into the history, reading only the most recent events."""
        fresh_counts = count_fresh_events(clean(self._raw), self.as_of)
        counters = self._census()[STAGING].unionByName(
            fresh_counts, allowMissingColumns=True
        )
        models.store_snapshots(
            snapshot_from_counters(counters, self.as_of), self.warehouse
        )
        if self._health_window:
            check_recent_health(
                self._raw, self.warehouse, self.as_of, self._health_window
            )

    def run_tests(self) -> DataFrame:
        """Run the data tests on the full log, all staged rows and the built models, and return the results."""
        tables = self._census() | self._stored_models()
        tests = [
            replace(test, store_failures=False) if _stores_events(test) else test
            for test in self.tests
        ]
        return run_suite(
            tables, self.warehouse, [test for test in tests if test.table in tables]
        )

    def extents(self) -> DataFrame:
        """Return each relation's row count and date range. Call after ``run``."""
        return table_extents(self._census() | self._stored_models())

    def test_report(self) -> DataFrame:
        """Return test results with tested row counts and sums of numeric model columns. Call after ``run``."""
        row_counts = self.extents().selectExpr(
            "relation AS table_name", "row_count AS tested_rows"
        )
        results = self.warehouse.read(TEST_RESULTS).join(row_counts, "table_name")
        return results.join(
            column_totals(self._stored_models()), ["table_name", "column_name"], "left"
        )

    def summary(self) -> DataFrame:
        """Return each relation's materialization, row count, date range and test counts. Call after ``run``."""
        test_counts = (
            self.warehouse.read(TEST_RESULTS)
            .groupBy(col("table_name").alias("relation"))
            .agg(
                count("*").alias("tests_run"),
                count_if(col("status") == "fail").alias("tests_failed"),
            )
        )
        materializations = create_map(
            *(lit(text) for pair in _MATERIALIZATIONS.items() for text in pair)
        )
        return (
            self.extents()
            .join(test_counts, "relation", "left")
            .fillna(0)
            .withColumn("kind", materializations[col("relation")])
            .select(
                "relation",
                "kind",
                "row_count",
                "first_date",
                "last_date",
                "tests_run",
                "tests_failed",
            )
        )

    def _count(self, relation: str, *agg_exprs: Column) -> None:
        table = self.warehouse.table(f"census/{relation}")
        test_signature = " ".join(
            test.name for test in self.tests if test.table == relation
        )
        stale_dates = self._reading.stale_dates(table, recipe=test_signature)
        if not stale_dates.is_empty:
            group_keys = col("event_date").alias("dt"), *required_test_columns(
                self.tests, relation
            )
            aggregates = (
                self._events(relation, stale_dates).groupBy(*group_keys).agg(*agg_exprs)
            )
            models.make_date_overwriter(
                stale_dates, **self._reading.marks(test_signature)
            )(table, aggregates)

    def _count_audience(self) -> None:
        """Count users and sessions in the lookback window. Recompute all dates if the window start moves earlier."""
        table = self.warehouse.table(AUDIENCE)
        window_start = self._window.first.isoformat()
        stale_dates = (
            self._reading.stale_dates(table)
            if table.mark("first", window_start) <= window_start
            else DateFilter()
        )
        if not stale_dates.is_empty:
            cleaned = self._window.select(clean(self._events(RAW, stale_dates)))
            aggregates = marts.sum_daily_facts(
                marts.daily_user_facts(cleaned), marts.daily_session_facts(cleaned)
            )
            is_outdated = stale_dates.hold("dt") | ~self._window.hold("dt")
            table.replace_where(
                is_outdated, aggregates, first=window_start, **self._reading.marks()
            )

    def _keep_failing_rows(self, test: DataTest) -> None:
        table = self.warehouse.dated_table(failures_table_name(test))
        stale_dates = self._reading.stale_dates(table)
        if not stale_dates.is_empty:
            failures = test.failures(self._events(test.table, stale_dates)).withColumn(
                "event_date", partition_date()
            )
            if stale_dates == DateFilter():
                table.replace(failures, **self._reading.marks())
            else:
                table.replace_dates(
                    stale_dates.listed, failures, **self._reading.marks()
                )

    def _build_daily_tables(self) -> None:
        aggregates = self._census()[STAGING].drop(*CLEANED_COLUMNS)
        facts = marts.sum_daily_facts(self.warehouse.read(AUDIENCE), aggregates).filter(
            self._window.hold("dt")
        )
        models.store_daily_tables(facts, self.warehouse, self.as_of)

    def _events(self, relation: str, dates: DateFilter) -> DataFrame:
        raw = dates.select(self._raw).select(*RAW_EVENTS, "event_date")
        return (
            raw
            if relation == RAW
            else staging_view(raw, by_visit=isinstance(self.log, RawLog))
        )

    def _census(self) -> dict[str, DataFrame]:
        return {
            relation: self.warehouse.read(f"census/{relation}")
            for relation in (RAW, STAGING)
        }

    def _together(self, *steps: Callable[[], object]) -> None:
        run_concurrently(self.warehouse.spark, steps)

    def _stored_models(self) -> dict[str, DataFrame]:
        tables = {
            name: self.warehouse.table(name) for name in (*DAILY_MODELS, SNAPSHOTS)
        }
        return {name: table.read() for name, table in tables.items() if table.exists()}


def _stores_events(test: DataTest) -> bool:
    """Return whether a test stores full events as failures. These grow with the log, so are partitioned by date."""
    return (
        test.store_failures and test.kind == NOT_NULL and test.table in (RAW, STAGING)
    )


class JournaledRefresh:
    """Run successive refresh cycles over a growing log, recovering from an interruption at any point.

    A journal records started and completed cycles. On restart, the interrupted cycle is rerun
    with its original ``as_of``, so each cycle produces exactly one snapshot.
    """

    def __init__(
        self,
        log: Log,
        warehouse: Warehouse,
        days_back: int = LOOKBACK_DAYS,
        health_window: timedelta | None = None,
    ) -> None:
        self.log = log
        self.warehouse = warehouse
        self.days_back = days_back
        self.health_window = health_window
        self._journal = warehouse.table(JOURNAL)

    def run(self, scheduled_times: Iterable[datetime]) -> list[datetime]:
        """Rerun any interrupted cycle, then run those scheduled after the last completed one; return their times."""
        executed_times = []
        interrupted = self._journal.mark("begun")
        for as_of in [
            *([utc(interrupted)] if interrupted else []),
            *sorted(map(utc, scheduled_times)),
        ]:
            last_completed = self._journal.mark("completed")
            if last_completed is None or as_of > utc(last_completed):
                self.begin(as_of).run()
                self._complete(as_of)
                executed_times.append(as_of)
        return executed_times

    def begin(self, as_of: datetime) -> RefreshCycle:
        """Mark a cycle as started in the journal and return it."""
        self._journal.set_marks(begun=utc(as_of).isoformat())
        options = {"days_back": self.days_back, "health_window": self.health_window}
        return RefreshCycle(self.log, self.warehouse, as_of, replay=True, **options)

    def history(self) -> DataFrame:
        """Return one row per completed cycle, with its snapshot and the KPI mart totals at completion."""
        return self.warehouse.read(SNAPSHOTS).join(self._journal.read(), "check_ts")

    def _complete(self, as_of: datetime) -> None:
        entry = self.warehouse.read(METRICS).agg(
            timestamp_literal(as_of).alias("check_ts"),
            count("*").alias("mart_days"),
            F.min("dt").alias("first_dt"),
            total("orders").alias("orders"),
            sum_amount("revenue").alias("revenue"),
        )
        self._journal.upsert(
            entry, ["check_ts"], begun=None, completed=as_of.isoformat()
        )
