"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last returns the ``documents`` schema and drops any extra columns. All stages accept empty input and process
texts of any length without truncation.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import TABLES, Corpus
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import plan_mix, write_shards
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.queries import SOURCE_WEIGHTS, corpus_lexicon
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialize

_COLUMNS = list(TABLES["documents"])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from ``labels``. Null texts and non-toxic duplicates are kept."""
    return drop_toxic(docs.select(_COLUMNS), corpus_lexicon(Corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and uncontaminated duplicates are kept."""
    return drop_contaminated(
        docs.select(_COLUMNS), Corpus(spark, sf_dir).table("benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_pii(docs.select(_COLUMNS)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per word span sampled from a document, with its shard and position.

    A document may be sampled up to three times, partially or not at all. Documents with no words are never sampled.
    """
    spans = plan_mix(docs, SOURCE_WEIGHTS).texts(docs, "lang", "source")
    placement_columns = [name for name in spans.columns if name not in _COLUMNS]
    return spans.withColumn("n_chars", length("text").cast("bigint")).select(
        *_COLUMNS, *placement_columns
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is stored as Parquet under ``spark.checkpoint.dir``."""
    docs = Corpus(spark, sf_dir).spread_documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards of the mix")
    options = parser.parse_args()
    with build_session() as session:
        write_shards(run(session, options.tables), options.output)
