"""Queries that run each text operator with production settings over the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.chat import rotate_perspectives
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.decontamination import find_matches
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.lexicon import Lexicon
from tallyhouse.llm.licenses import fit_license_model, scan_licenses
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.pii import BASE_DETECTORS, find_pii
from tallyhouse.llm.repetition import evaluate_repetition
from tallyhouse.llm.sampling import in_fold
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import TokenizerFile
from tallyhouse.llm.toxicity import THRESHOLD, fit_lexicon, toxicity
from tallyhouse.sources.scratch import scratch_path

# Weights assigned round-robin to sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# The (fold, number of folds) held out from each model's training data to measure its accuracy.
LANGUAGE_TEST_FOLD = (2, 4)
TOXICITY_TEST_FOLD = (1, 3)


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
    cache_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens.

    Pass a persistent ``cache_path`` to reuse counts from earlier runs; by default the cache starts empty.
    """
    documents = Corpus(spark, folder).spread_documents()
    counts = count_tokens(
        documents,
        TokenizerFile.load(tokenizer),
        cache_path or scratch_path(spark, "token-counts"),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language family, excluding ``held_out`` documents from training."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    model = fit_language_model(corpus.table("documents").filter(~held_out))
    predicted = corpus.spread_documents().select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    return rotate_perspectives(Corpus(spark, folder).table("conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the canonical document to keep."""
    clusters = near_duplicate_classes(Corpus(spark, folder).spread_documents())
    return clusters.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(Corpus(spark, folder).spread_documents())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and matched terms, using a lexicon fitted without ``held_out`` labels."""
    corpus = Corpus(spark, folder)
    scored = corpus.spread_documents().select(
        "doc_id", toxicity(corpus_lexicon(corpus)).alias("found")
    )
    predicted = (col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = in_fold(*TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "found.score", predicted, "found.terms")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix weighted by source."""
    return plan_mix(Corpus(spark, folder).table("documents"), SOURCE_WEIGHTS).usage()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, with the matched benchmark items and their positions.

    Only ``leaks`` count as contamination. ``short_hits`` (items of a few words in a longer text) may be coincidental.
    """

    def collect_matches(condition: Column) -> Column:
        return sort_array(
            collect_list(
                when(condition, struct("item_id", "edits", "first_word", "n_words"))
            )
        )

    corpus = Corpus(spark, folder)
    leaks = (
        find_matches(corpus.spread_documents(), corpus.table("benchmark"))
        .groupBy("doc_id")
        .agg(
            collect_matches(col("is_leak")).alias("leaks"),
            collect_matches(~col("is_leak")).alias("short_hits"),
        )
        .withColumnRenamed("doc_id", "leaked_id")
    )
    joined = corpus.table("documents").join(
        leaks, col("doc_id").eqNullSafe(col("leaked_id")), "left"
    )
    array_exprs = (
        f"coalesce({name}, array()) AS {name}" for name in ("leaks", "short_hits")
    )
    return joined.selectExpr(
        "doc_id", "coalesce(size(leaks) > 0, false) AS contaminated", *array_exprs
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license and the paragraphs that contain a license declaration."""
    corpus = Corpus(spark, folder)
    return scan_licenses(
        corpus.spread_documents(), fit_license_model(corpus.table("documents"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of its email, IP, card and phone spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_pii(Corpus(spark, folder).table("documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def corpus_lexicon(corpus: Corpus) -> Lexicon:
    """Fit a toxicity lexicon on the corpus labels, excluding the test fold."""
    return fit_lexicon(
        corpus.table("documents"),
        corpus.table("labels").filter(~in_fold(*TOXICITY_TEST_FOLD)),
    )
