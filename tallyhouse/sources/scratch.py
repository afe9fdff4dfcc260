"""Scratch storage in the cluster's shared checkpoint directory."""

from functools import cache
from tempfile import mkdtemp
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder, write_parquet


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``scratch_root``."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def scratch_root(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_root()
    return f"{root.rstrip('/')}/tallyhouse-{sc.applicationId}"


@cache
def _create_local_root() -> str:
    return mkdtemp(prefix="tallyhouse-")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    The result survives executor loss, has no upstream lineage, and gives the optimizer accurate size
    statistics for join planning. The files are retained because the caller may read them at any time.
    """
    return _materialize_to_parquet(df, scratch_path(df.sparkSession, prefix))


class Workspace(Folder):
    """A temporary directory for a job's intermediate results.

    Each job gets its own directory, which is deleted when the ``with`` block exits so that
    frequent runs do not accumulate files.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, scratch_path(spark, "work"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this workspace. The result is valid until the ``with`` block exits."""
        return _materialize_to_parquet(df, f"{self.path}/{uuid4().hex}")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
