"""Export a full log to JSON lines and read it back, for archiving or transfer to another system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, xxhash64

from tallyhouse.functions.json_values import repeated_keys_allowed
from tallyhouse.operators.event_lines import to_json_line
from tallyhouse.sources.files import Folder

# Gzip is not splittable (one task reads the whole file), so keep files small.
LINES_PER_FILE = 250_000


def export_lines(raw: DataFrame, path: str) -> None:
    """Append log rows to a directory as gzipped JSON lines, skipping any ``event_id`` already exported."""
    spark = raw.sparkSession
    if Folder(spark, path).has(""):
        event_id = (
            get_json_object("value", "$.event_id").try_cast("bigint").alias("event_id")
        )
        raw = raw.join(spark.read.text(path).select(event_id), "event_id", "left_anti")
    with repeated_keys_allowed(spark):
        writer = (
            raw.select(to_json_line())
            .write.mode("append")
            .option("maxRecordsPerFile", LINES_PER_FILE)
        )
        writer.text(path, compression="gzip")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped text files as event lines. ``line_id`` hashes the file name and line."""
    return spark.read.text(path).select(
        xxhash64("_metadata.file_name", "value").alias("line_id"),
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("body"),
    )
