"""Task count scales with log size, so the data each task sorts during deduplication stays bounded."""

import re
from pathlib import Path

import pytest

from tallyhouse.operators.staging import clean
from tallyhouse.plans.models import METRICS
from tallyhouse.queries import diagnostics, models, streams
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.inputs import MAX_SCAN_BYTES
from tallyhouse.streaming import dedup, marts
from tests.builders import NOON, append_parquet_file, event

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
NUM_FILES = 4


@pytest.fixture
def log_dir(tmp_path, configure):
    """Create a log that Spark would scan in one task, with the per-task scan limit set to the size of one file."""
    for user_id in range(NUM_FILES):
        append_parquet_file(
            tmp_path,
            "raw_events",
            [event(user_id=user_id, platform=None), event(user_id=user_id)],
        )
    configure(MAX_PARTITION_BYTES_KEY, "128m")
    configure("spark.sql.files.minPartitionNum", 1)
    configure(
        MAX_SCAN_BYTES,
        max(path.stat().st_size for path in tmp_path.glob("*/*.parquet")),
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("before", "after"),
    [("134217728b", "32m"), ("1GB", "32m"), ("16m", "16m"), ("999", "999")],
)
def test_log_read_caps_max_partition_bytes(
    spark, configure, tmp_path, warehouse, before, after
):
    for log in (Dataset(spark, str(tmp_path)).log(), warehouse.raw_log):
        append_parquet_file(tmp_path, "raw_events", [])
        configure(MAX_PARTITION_BYTES_KEY, before)
        log.read()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == after


def count_scan_tasks(spark, log_dir):
    return spark.read.parquet(f"{log_dir}/raw_events.parquet").rdd.getNumPartitions()


def test_failing_rows_query_bounds_scan_task_size(spark, log_dir):
    assert diagnostics.failing_rows_by_rule(spark, log_dir).count() == NUM_FILES
    assert count_scan_tasks(spark, log_dir) == NUM_FILES


def test_staging_view_bounds_scan_task_size(spark, log_dir):
    assert models.stg_events(spark, log_dir).count() == NUM_FILES
    assert count_scan_tasks(spark, log_dir) == NUM_FILES


def record_batch_task_counts(monkeypatch, module):
    """Patch the module's `clean` and return a list that collects the task count of each subsequent micro-batch."""
    task_counts = []

    def record_and_clean(batch_df):
        task_counts.append(batch_df.rdd.getNumPartitions())
        return clean(batch_df)

    monkeypatch.setattr(f"tallyhouse.{module}.clean", record_and_clean)
    return task_counts


def test_feed_reads_backlog_with_bounded_task_size(spark, log_dir, monkeypatch):
    task_counts = record_batch_task_counts(monkeypatch, "streaming.dedup")
    assert streams.stream_dedup(spark, log_dir).count() == NUM_FILES
    assert task_counts == [NUM_FILES]


def test_expiring_feed_reads_backlog_with_bounded_task_size(
    spark, log_dir, monkeypatch
):
    task_counts = record_batch_task_counts(monkeypatch, "streaming.dedup")
    assert streams.stream_dedup_expiring(spark, log_dir).count() == NUM_FILES
    assert task_counts == [NUM_FILES]


def test_streaming_marts_read_backlog_with_bounded_task_size(
    spark, log_dir, monkeypatch
):
    task_counts = record_batch_task_counts(monkeypatch, "plans.incremental")
    assert streams.stream_refresh_marts(spark, log_dir).first().rows_total == NUM_FILES
    assert task_counts == [NUM_FILES]


def min_shuffle_partitions(plans, key_pattern):
    """Return the smallest partition count among the shuffles in `plans` whose keys match `key_pattern`."""
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\(.*{key_pattern}#.* (\d+)\), ENSURE",
                "\n".join(plans),
            ),
        )
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("start", "table"),
    [
        (dedup.start_feed, dedup.UNIQUE_EVENTS),
        (dedup.start_expiring_feed, dedup.RECENT_UNIQUE_EVENTS),
    ],
)
def test_feeds_scale_shuffle_partitions(
    spark, log_dir, warehouse, configure, written_plans, start, table
):
    configure(SHUFFLE_PARTITIONS_KEY, 2)
    start(Dataset(spark, log_dir).stream("raw_events"), warehouse).awaitTermination()
    assert min_shuffle_partitions(written_plans, "event_time") == NUM_FILES

    written_plans.clear()
    append_parquet_file(
        Path(log_dir), "raw_events", [event(user_id=0), event(user_id=NUM_FILES)]
    )
    configure(MAX_SCAN_BYTES, 1000)
    start(Dataset(spark, log_dir).stream("raw_events"), warehouse).awaitTermination()
    assert min_shuffle_partitions(written_plans, "session_key") > 2
    assert warehouse.read(table).count() == NUM_FILES + 1
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"


def test_streaming_marts_scale_shuffle_partitions(
    spark, log_dir, warehouse, configure, written_plans
):
    def append_and_run(*events):
        append_parquet_file(Path(log_dir), "raw_events", events)
        written_plans.clear()
        marts.start_daily_tables(
            Dataset(spark, log_dir).stream("raw_events"), warehouse, NOON
        ).awaitTermination()

    configure(SHUFFLE_PARTITIONS_KEY, 2)
    append_and_run(
        *(event(user_id=user_id, session_id=str(user_id**3)) for user_id in range(5000))
    )
    assert min_shuffle_partitions(written_plans, "event_time") > NUM_FILES

    append_and_run(event(user_id=-1))
    assert (
        min_shuffle_partitions(written_plans, r"event_date#\d+, session_id") > NUM_FILES
    )
    assert warehouse.read(METRICS).first().dau == 5001
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"
