"""Table writes are atomic, and scratch data is stored under the configured checkpoint directory."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from tallyhouse.sources.scratch import Workspace, materialize, scratch_path
from tallyhouse.sources.tables import DatePartitionedTable
from tests.comparison import collect_column, collect_rows
from tests.faults import stopped_at

FIRST, SECOND = date(2024, 2, 1), date(2024, 2, 2)


def make_rows_for_date(spark, event_date, *ids):
    return spark.range(1).select(
        explode(lit(list(ids))).alias("id"), lit(event_date).alias("event_date")
    )


def test_missing_table_raises_but_empty_table_is_readable(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(spark.range(0)).read().dtypes == [("id", "bigint")]


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(2))
    with pytest.raises(Exception, match="last row"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('last row'), id) AS id"
            )
        )
    with stopped_at("t"):
        table.append(spark.range(5), note="lost")
    assert collect_column(warehouse.read("t"), "id") == [0, 1]
    assert table.mark("note") is None


def test_reader_snapshot_is_isolated_from_later_writes(spark, warehouse):
    snapshot_df = warehouse.table("t").replace(spark.range(2)).read()
    for row_count in range(3, 9):
        warehouse.table("t").replace(spark.range(row_count))
    assert (snapshot_df.count(), warehouse.read("t").count()) == (2, 8)


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, warehouse, monkeypatch
):
    slow_writer = warehouse.table("t").replace(spark.range(1))
    original_write = slow_writer._write

    def write_after_concurrent_append(df):
        warehouse.table("t").append(spark.range(1, 2))
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(2, 3))
    assert collect_column(warehouse.read("t"), "id") == [0, 1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="has columns"):
        warehouse.table("t").replace(spark.range(1)).append(
            spark.range(1).toDF("other")
        )


def test_upsert_overwrites_and_insert_missing_preserves_existing_rows(spark, warehouse):
    def make_versioned_rows(version, *bounds):
        return spark.range(*bounds).withColumn("version", lit(version))

    table = (
        warehouse.table("t")
        .upsert(make_versioned_rows("a", 2), ["id"])
        .upsert(make_versioned_rows("b", 1, 3), ["id"])
    )
    table.insert_missing(make_versioned_rows("c", 4), ["id"])
    assert collect_column(table.read(), "version", "id") == ["a", "b", "b", "c"]


def test_replace_where_keeps_rows_when_condition_is_null(spark, warehouse):
    table = warehouse.table("t").replace(
        spark.range(3).selectExpr("nullif(id, 0) AS id")
    )
    assert collect_column(
        table.replace_where(col("id") > 1, spark.range(7, 8)).read(), "id"
    ) == [None, 1, 7]


def test_commit_metadata_persists_until_table_is_replaced(spark, warehouse):
    table = (
        warehouse.table("t").append(spark.range(1), note="kept").append(spark.range(1))
    )
    table.compact()
    assert (len(table.current().folders), table.read().count(), table.mark("note")) == (
        1,
        2,
        "kept",
    )
    assert table.replace(spark.range(1)).mark("note") is None


def test_partition_read_and_overwrite_do_not_touch_other_partitions(spark, warehouse):
    table = warehouse.dated_table("t").append(
        make_rows_for_date(spark, FIRST, 1).union(make_rows_for_date(spark, SECOND, 2))
    )
    first_partition_files = table.read_dates([FIRST]).inputFiles()
    assert [Path(path).parent.name for path in first_partition_files] == [
        f"event_date={FIRST}"
    ]

    table.replace_dates([SECOND], make_rows_for_date(spark, SECOND, 3))
    assert collect_rows(table.read(), "id") == [
        {"id": 1, "event_date": FIRST},
        {"id": 3, "event_date": SECOND},
    ]
    assert table.read_dates([FIRST]).inputFiles() == first_partition_files
    assert table.dates_changed_since(1) == {SECOND}


def test_append_compacts_only_fragmented_partitions_without_deleting_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.tables.MAX_UNMERGED_WRITES", 1)
    table = warehouse.dated_table("t")
    for event_date, row_id in ((FIRST, 1), (SECOND, 2), (SECOND, 3)):
        table.append(make_rows_for_date(spark, event_date, row_id))
    assert table.dates_changed_since(3) == {SECOND}
    assert collect_column(table.read(), "id") == [1, 2, 3]
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True, True]

    files_after_first_compaction = set(table.read().inputFiles())
    table.append(make_rows_for_date(spark, SECOND, 4)).append(
        make_rows_for_date(spark, SECOND, 5)
    )
    assert (
        files_after_first_compaction < set(table.read().inputFiles())
        and len(table.current().folders) == 3
    )
    assert collect_column(table.read(), "id") == [1, 2, 3, 4, 5]


def test_warehouse_discovers_tables(spark, warehouse):
    assert warehouse.tables() == {}
    warehouse.table("group/plain").replace(spark.range(1))
    warehouse.dated_table("events").append(make_rows_for_date(spark, FIRST, 1))
    spark.range(1).write.parquet(warehouse.path("no_table"))
    is_partitioned = {
        name: isinstance(table, DatePartitionedTable)
        for name, table in warehouse.tables().items()
    }
    assert is_partitioned == {"events": True, "group/plain": False}


def test_scratch_space_uses_checkpoint_directory(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    materialized_df = materialize(spark.range(3), "kept")
    with Workspace(spark) as workspace:
        assert workspace.materialize(materialized_df).count() == 3
        assert Path(workspace.path).is_relative_to(tmp_path)
    assert not Path(workspace.path).exists()
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster(
    spark, configure, monkeypatch
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "anything")
