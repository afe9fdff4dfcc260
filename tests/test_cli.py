"""End-to-end tests for the CLI commands."""

import shlex

import pytest

from tallyhouse import cli
from tallyhouse.functions.instants import HOUR
from tallyhouse.plans.data_tests import TEST_RESULTS
from tallyhouse.plans.incremental import STAGED_EVENTS
from tallyhouse.plans.models import METRICS, RAW, STAGING
from tallyhouse.plans.monitoring import ALERT_OUTBOX, FAILING_ROWS
from tallyhouse.queries import dashboards_sql
from tallyhouse.queries.catalog import find_queries
from tests.builders import NOON, append_parquet_file, event, make_line, message
from tests.comparison import assert_matches_sql, collect_column


@pytest.fixture
def call(spark, warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    parser = cli.build_parser()
    return lambda command: cli.run(
        spark, parser.parse_args([*shlex.split(command), "--warehouse", warehouse.root])
    )


def test_ingested_messages_and_lines_are_queryable_with_sql(call, tmp_path, capsys):
    messages_path = append_parquet_file(
        tmp_path, "producer_rows", [message(1, 1, "backfill"), message(2, 2, user_id=2)]
    )
    call(f"start-cold --messages {messages_path} --as-of 2024-02-10T12:00")
    append_parquet_file(
        tmp_path,
        "producer_rows",
        [message(3, 3, user_id=3), message(4, 4, "backfill", user_id=4)],
    )
    call(f"land-batches --messages {messages_path}")
    call(f"load-backfill --messages {messages_path}")
    append_parquet_file(tmp_path, "producer_rows", [message(5, 5, user_id=5)])
    call(f"stream landing --source {messages_path}")
    call(
        f"load-lines --lines {append_parquet_file(tmp_path, 'event_lines', [make_line(1, {'user_id': 6, 'event_name': 'view'})])}"
    )

    call("compact")
    assert capsys.readouterr().out.count("/raw_events/data/") == 6
    call("refresh --as-of 2024-02-10T13:00")
    call(
        "sql 'SELECT dau * 1000 + (SELECT count(*) FROM stg_events) AS both FROM mart_daily_metrics'"
    )
    assert "|6006|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "refresh-scheduled",
        "refresh-window",
        "refresh-touched",
        "refresh-dates --first 2024-02-10 --last 2024-02-10",
    ],
)
def test_refresh_commands_build_mart_and_run_data_tests(
    call, warehouse, tmp_path, command
):
    call(f"copy-log --source {append_parquet_file(tmp_path, 'raw_events', [event()])}")
    call(f"{command} --as-of 2024-02-10T15:00+03:00")
    assert {RAW, STAGING, METRICS} <= set(
        collect_column(warehouse.read(TEST_RESULTS), "table_name")
    )
    assert collect_column(warehouse.read(METRICS), "updated_at") == [NOON]


def test_stream_builds_mart_as_of_given_time(call, warehouse, tmp_path):
    call(
        f"stream daily-tables --source {append_parquet_file(tmp_path, 'raw_events', [event()])} --as-of 2024-02-10T12:00"
    )
    assert collect_column(warehouse.read(METRICS), "updated_at") == [NOON]


def test_transition_to_fail_alerts_once_and_drill_down_finds_failing_event(
    call, warehouse, tmp_path
):
    log_path = append_parquet_file(
        tmp_path, "raw_events", [event(), event("Junk", NOON + HOUR)]
    )
    for hour in (12, 13):
        call(f"refresh-scheduled --log {log_path} --as-of 2024-02-10T{hour}:00")
    for command in ("raise-alerts", "raise-alerts", f"drill-down --log {log_path}"):
        call(command)
    assert collect_column(warehouse.read(ALERT_OUTBOX), "cause") == [
        "invalid_event_name"
    ]
    assert collect_column(warehouse.read(FAILING_ROWS), "raw_value") == ["Junk"]


def test_widgets_are_served_from_materialised_tables(spark, call, small_dir, tmp_path):
    options = f"--log {small_dir}/raw_events.parquet --as-of 2024-02-10T12:00"
    call(f"refresh {options}")
    for widget in (
        "product_overview_table",
        "kpi_latest_day",
        "dq_status_cards",
        "table_row_counts",
    ):
        call(f"sql 'SELECT * FROM {widget}' {options} --output {tmp_path / widget}")
        widget_df = spark.read.parquet(str(tmp_path / widget))
        assert_matches_sql(
            widget_df, small_dir, getattr(dashboards_sql, widget.upper())
        )


def test_catalog_views_reflect_log_appends_and_refreshes(spark, call, tmp_path):
    other_session = spark.newSession()
    options = f"--log {append_parquet_file(tmp_path, 'raw_events', [])}"
    call(f"refresh {options} --as-of 2024-02-10")
    call(f"register {options} --database reporting")
    assert other_session.table(f"reporting.{STAGING}").isEmpty()

    append_parquet_file(tmp_path, "raw_events", [event(), event()])
    assert [
        other_session.table(f"reporting.{name}").count()
        for name in (RAW, STAGING, METRICS)
    ] == [2, 1, 0]
    call(f"refresh {options} --as-of 2024-02-10")
    assert collect_column(other_session.table(f"reporting.{METRICS}"), "dau") == [1]


def test_export_and_replay_preserve_event_ids(call, warehouse, tmp_path):
    call(
        f"export-log --log {append_parquet_file(tmp_path, 'raw_events', [event(event_id=41)])} --folder {tmp_path / 'lines'}"
    )
    call(f"replay-log --folder {tmp_path / 'lines'}")
    assert collect_column(warehouse.raw_log.read(), "event_id") == [41]


def test_run_rules_and_merge_staging_commands(
    call, warehouse, small_dir, tmp_path, capsys
):
    log_path = append_parquet_file(tmp_path, "raw_events", [event(), event()])
    call(f"run-rules --log {log_path} --rules {small_dir}/test_rules.parquet")
    assert "|error " in capsys.readouterr().out
    call(f"merge-staging --source {log_path} --delivery 7")
    assert collect_column(warehouse.read(STAGED_EVENTS), "delivery") == [7]


def test_runs_query_by_name(spark, small_dir, capsys):
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["query", "row_conformance", "--tables", small_dir]
        ),
    )
    assert "signup_bare" in capsys.readouterr().out


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(find_queries()) <= set(capsys.readouterr().out.split())


def test_reads_connection_properties_from_file(tmp_path):
    # These are dummy credentials.
    (tmp_path / "db").write_text("# read-only account\nuser=reader\n\npassword=a=b\n")
    assert cli.properties_file(tmp_path / "db") == {"user": "reader", "password": "a=b"}
