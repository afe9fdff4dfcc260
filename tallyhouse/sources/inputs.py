"""Readers for Parquet tables delivered by upstream systems."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from io import BytesIO
from posixpath import split

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.instants import utc_date
from tallyhouse.sources import schemas
from tallyhouse.sources.files import Folder

# Cap the micro-batch size so that interrupting a backlog loses at most one batch of work.
BYTES_PER_BATCH = 512 * 2**30

# Sentinel partition date for rows with a null event time.
NO_DATE = date.min

# Parquet readers take the dataset schema from this summary file when it exists.
_SCHEMA_FILE = "_common_metadata"

# Session config key and default for the maximum bytes scanned per task.
MAX_SCAN_BYTES = "spark.tallyhouse.maxScanBytes"
_DEFAULT_SCAN_BYTES = "32m"


def limit_scan_tasks(spark: SparkSession) -> None:
    """Cap the session's file split size at ``MAX_SCAN_BYTES`` so that the task count scales with the log size.

    Staging sorts each task's entire input, and an event is about ten times as large in that sort as in Parquet.
    Spark plans file splits at execution time, so the setting must remain on the session.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    limit = spark.conf.get(MAX_SCAN_BYTES, _DEFAULT_SCAN_BYTES)
    if _parse_byte_size(spark.conf.get(conf_key)) > _parse_byte_size(limit):
        spark.conf.set(conf_key, limit)


@contextmanager
def shuffles_sized_for(scan: DataFrame, *others: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count of ``scan``'s session to at least the total input partition count.

    This keeps post-shuffle tasks no larger than scan tasks, regardless of input size. Spark coalesces small
    partitions but never splits those of a window or an aggregation.
    """
    conf = scan.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(conf.get(conf_key))
    scan_partitions = sum(df.rdd.getNumPartitions() for df in (scan, *others))
    conf.set(conf_key, max(original_partitions, scan_partitions))
    try:
        yield
    finally:
        conf.set(conf_key, original_partitions)


def read_table(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).selectExpr(*schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single file as a streaming source.

    Each micro-batch reads up to ``bytes_per_batch``, but always at least one file.
    """
    parent, name = split(path.rstrip("/"))
    if Folder(spark, parent or ".").has_file(name):
        # The file stream source only accepts directories and globs, so match a single file with a glob.
        path = f"{parent or '.'}/{{{name}}}"
    # The default maxFileAge would silently skip files delivered with a modification time over a week old.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schemas.to_ddl(schema)).parquet(path).selectExpr(*schema)


def parquet_scan_sql(
    base_path: str, folders: Sequence[str], schema: Mapping[str, str]
) -> str:
    """Build SQL selecting the ``schema`` columns from zero or more Parquet subdirectories. Stored types must match."""
    if not folders:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in schema.items())} WHERE false"
    pattern = f"{base_path}/{{{','.join(folders)}}}"
    return f"SELECT {', '.join(schema)} FROM {_parquet_relation(pattern)} WITH (basePath = {_quote_sql_string(base_path)})"


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(parquet_scan_sql("", [], schema))


def partition_date() -> Column:
    """Return the partition date of a raw or staged row, or ``NO_DATE`` if its event time is null."""
    return coalesce(utc_date("event_time"), expr(f"DATE'{NO_DATE}'"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


@dataclass(frozen=True)
class ParquetLog:
    """A raw event log in a plain Parquet file or directory that an upstream system appends to."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the files currently in the log."""
        limit_scan_tasks(self.spark)
        return read_table(self.spark, self.path, schemas.RAW_EVENTS)

    def query(self, schema_folder: str) -> str:
        """Build SQL that reads the log with its declared schema and lists its files again on every run.

        A table created with a schema caches its first file listing, and a direct path query cannot specify a
        schema. As a workaround, the schema is stored in ``schema_folder``, which is read along with the log.
        """
        folder = Folder(self.spark, schema_folder)
        if not folder.has(_SCHEMA_FILE):
            pq.write_metadata(
                to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schemas.RAW_EVENTS))),
                footer := BytesIO(),
            )
            with suppress(FileExistsError):
                folder.create_file(_SCHEMA_FILE, footer.getvalue())
        relation = f"{_parquet_relation(self.path)} WITH (path = {_quote_sql_string(schema_folder)}, mergeSchema = 'false')"
        return f"SELECT {', '.join(schemas.RAW_EVENTS)} FROM {relation}"

    def files(self) -> DataFrame:
        """List each file's ``path`` and ``stamp`` (a hash of path, size and modification time) without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.select("path", _file_fingerprint())

    def file_dates(self, *paths: str) -> DataFrame:
        """Return distinct file fingerprint (``stamp``) and date (``dt``) pairs for ``paths``, or for all files."""
        df = self.spark.read.schema(schemas.to_ddl(schemas.RAW_EVENTS)).parquet(
            *(paths or [self.path])
        )
        return df.select(_file_fingerprint(), partition_date().alias("dt")).distinct()


def _parse_byte_size(size: str) -> int:
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"{size!r} is no size in bytes")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")


def _file_fingerprint() -> Column:
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")


def _parquet_relation(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
