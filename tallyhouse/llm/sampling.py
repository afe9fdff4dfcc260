"""Reproducible folds and bounded samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_texts_by_label(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample up to ``per_label`` documents per label and return distinct rows of ``label`` and full ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. The IDs with the
    smallest hashes are selected, so the sample is deterministic. Selection happens before any text is read, and
    frequent labels are downsampled before their IDs are aggregated.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    counts = materialize(valid_labels.groupBy("label").count(), "label-counts")
    sampled_ids = (
        lookup_join(valid_labels, counts, ["label"])
        .filter(_is_sample_candidate(per_label, col("count")))
        .groupBy("label")
        .agg(
            F.slice(
                sort_array(collect_set(struct(_uniform_hash(), "doc_id"))), 1, per_label
            ).alias("least")
        )
        .select("label", explode("least.doc_id").alias("doc_id"))
    )
    return _join_texts(documents, sampled_ids)


def sample_texts(documents: DataFrame, size: int) -> DataFrame:
    """Return the distinct full ``text`` of up to ``size`` documents, sampled as in ``sample_texts_by_label``."""
    ids = documents.select("doc_id").dropna()
    return _join_texts(
        documents,
        ids.filter(_is_sample_candidate(size, lit(ids.count())))
        .orderBy(_uniform_hash())
        .limit(size),
    )


def _uniform_hash() -> Column:
    return xxhash64("doc_id") / 2.0**64 + 0.5


def _is_sample_candidate(sample_size: int, population_size: Column) -> Column:
    return _uniform_hash() * population_size <= 2 * sample_size + 32


def _join_texts(documents: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    texts = lookup_join(
        documents.select("doc_id", "text"),
        materialize(sampled_ids, "sample-ids"),
        ["doc_id"],
    )
    return texts.select(*sampled_ids.drop("doc_id").columns, "text").distinct()
