"""Token counting with a persistent cache keyed by content digest and tokenizer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from tallyhouse.llm.columns import body
from tallyhouse.llm.tasks import map_chunks
from tallyhouse.llm.tokenizer import TokenizerFile
from tallyhouse.operators.skew import lookup_join, salted_join
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import create_empty_df, read_table
from tallyhouse.sources.scratch import Workspace, materialize

_CACHE_ENTRY_SCHEMA = {"digest": "binary", "n_tokens": "bigint"}


class TokenCountCache:
    """Cache of token counts keyed by content digest, stored as Parquet partitioned by tokenizer digest.

    Entries are immutable, so partial or retried appends are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: TokenizerFile
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{path}/tokenizer={tokenizer.digest()}")

    def read(self) -> DataFrame:
        """Read this tokenizer's entries, deduplicated by ``digest``."""
        if not self._folder.has(""):
            return create_empty_df(self._spark, _CACHE_ENTRY_SCHEMA)
        entries = read_table(self._spark, self._folder.path, _CACHE_ENTRY_SCHEMA)
        return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, entries: DataFrame) -> None:
        """Append entries to the cache."""
        entries.select(*_CACHE_ENTRY_SCHEMA).write.mode("append").parquet(
            self._folder.path
        )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each document's ``doc_id`` with the ``digest``, ``n_bytes`` and ``n_tokens`` of its normalised text.

    Digests are joined against the cache. For each cache miss, one document is tokenized and its count is
    appended before this function returns. Duplicate and cached texts only cost a SHA-256 hash.

    Normalisation replaces null with an empty string, repairs invalid UTF-8, and then applies ``normalise`` (e.g.
    to unify line endings). The digest covers exactly the text that is tokenized, so callers with different
    normalisation can share a cache. Empty text has 0 tokens and long texts are not truncated. Returns one row
    per input row, including duplicates and rows with a null ID.
    """
    cache = TokenCountCache(documents.sparkSession, cache_path, tokenizer)
    texts = (
        documents.select(
            "doc_id", body(normalise(body()) if normalise else "text").alias("text")
        )
        .withColumn("digest", unhex(sha2("text", 256)))
        .withColumn("ticket", xxhash64("doc_id", "digest"))
    )
    with Workspace(documents.sparkSession) as workspace:
        digests = workspace.materialize(
            texts.withColumn("n_bytes", octet_length("text").cast("bigint")).drop(
                "text"
            )
        )
        # Deduplicate by digest, using the document with the smallest ``ticket`` hash as the representative.
        unique_digests = digests.groupBy("digest").agg(F.min("ticket").alias("ticket"))
        cache_lookup = workspace.materialize(
            unique_digests.join(cache.read(), "digest", "left")
        )
        counts = cache_lookup.filter(isnotnull("n_tokens")).select(*_CACHE_ENTRY_SCHEMA)
        cache_misses = cache_lookup.filter(isnull("n_tokens")).select("ticket")
        if not cache_misses.isEmpty():
            n_tokens = map_chunks(col("text"), tokenizer.counter, "bigint").alias(
                "n_tokens"
            )
            uncached_texts = lookup_join(
                texts, cache_misses, ["ticket"], sample=digests
            )
            new_counts = workspace.materialize(
                uncached_texts.select("digest", n_tokens).distinct()
            )
            cache.append(new_counts)
            counts = counts.union(new_counts)
        document_counts = salted_join(digests, counts, ["digest"], "left")
        return materialize(
            document_counts.select("doc_id", "digest", "n_bytes", "n_tokens"),
            "token-counts",
        )
