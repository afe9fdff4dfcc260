"""Access to the text tables read by the queries and the corpus pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.skew import ensure_min_parallelism
from tallyhouse.sources.inputs import read_table

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table in ``TABLES`` as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(
            self.spark, f"{str(self.folder).rstrip('/')}/{name}.parquet", TABLES[name]
        )

    def spread_documents(self) -> DataFrame:
        """Read the documents with at least one partition per core, for CPU-intensive processing."""
        return ensure_min_parallelism(self.table("documents"), "doc_id")
