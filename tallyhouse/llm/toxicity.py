"""Toxicity scoring with a weighted lexicon, and lexicon fitting from labelled documents.

Each term occurrence is independent evidence: for a text of n words whose matched weights sum to w, the score is
1 - exp(-w / sqrt(1 + n/200)). The square root discounts isolated matches in long texts without masking sustained
toxicity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    left,
    length,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import sum_columns
from tallyhouse.llm.columns import body
from tallyhouse.llm.lexicon import ENGLISH_LEXICON, Lexicon, fold
from tallyhouse.llm.sampling import sample_texts_by_label
from tallyhouse.llm.tasks import map_chunks, map_texts
from tallyhouse.sources.scratch import Workspace

THRESHOLD = 0.7

_SHORT_TEXT_WORDS = 200
# A candidate term must occur in this many toxic texts, and be this many times as frequent there as in clean texts.
_MIN_SUPPORT, _MIN_LIFT = 3, 12
# Candidate stem lengths, and the minimum number of distinct words that a stem must match.
_STEM_LENGTHS, _MIN_STEM_WORDS = range(3, 11), 3
_MAX_TERM_CHARS = 40
# The noisy-OR leak weight for toxicity that no term explains, and each term's prior exposure to clean text,
# which smooths the weights of terms with only a few coincidental matches.
_UNEXPLAINED, _PRIOR_EXPOSURE = 0.01, 2.0
# Weights are fitted to predict probabilities, then rescaled so that a probability of 0.5 scores ``THRESHOLD``.
_SCORE_SCALE = np.log(1 - THRESHOLD) / np.log(0.5)
_MIN_WEIGHT = 0.1


def toxicity(lexicon: Lexicon = ENGLISH_LEXICON, text: Column | str = "text") -> Column:
    """Return a struct of the full text's toxicity ``score`` (0 to 1) and its distinct matched ``terms``.

    Text with no matches, including null or empty text, scores 0.
    """
    matches = _matches(lexicon, text)
    score = 1 - exp(-matches["weight"] * _length_normalisation(matches["n_words"]))
    return struct(
        score.alias("score"),
        sort_array(array_distinct(matches["terms"])).alias("terms"),
    )


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to rows that score below ``threshold``. Rows are scored independently, and null texts are kept."""
    return documents.filter(toxicity(lexicon)["score"] < threshold)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_LEXICON,
    per_class: int = 10_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Reweight the seed lexicon and extend it with words and stems that predict toxicity in any language.

    ``labels`` has ``doc_id`` and ``toxic`` columns; rows where ``toxic`` is not 0 or 1 are ignored. Samples up to
    ``per_class`` documents per class, deduplicates them, and evaluates up to ``max_terms`` new terms. Returns the
    seed lexicon unchanged if either class has no examples.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", (col("toxic") == 1).alias("label")
    )
    with Workspace(documents.sparkSession) as workspace:
        sample = workspace.materialize(
            sample_texts_by_label(documents, valid_labels, per_class)
        )
        n_toxic, n_clean = sample.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        if not n_toxic or not n_clean:
            return seed
        seed_terms = {fold(term) + "*" * term.endswith("*") for term in seed.weights}
        new_terms = [
            term
            for term in _select_candidate_terms(sample, n_clean / n_toxic, max_terms)
            if term not in seed_terms
        ]
        candidate_lexicon = Lexicon(
            {**dict.fromkeys(new_terms, 0.0), **seed.weights}, seed.exceptions
        )
        matches = sample.select(
            "label",
            xxhash64("text").alias("order"),
            _matches(candidate_lexicon, "text").alias("found"),
        )
        exposure = _length_normalisation(col("found.n_words")).alias("exposure")
        training_data = matches.select(
            "label", "order", exposure, "found.terms"
        ).toArrow()

    weights = _fit_weights(
        training_data.sort_by([("order", "ascending"), ("label", "ascending")]),
        candidate_lexicon,
    )
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight >= _MIN_WEIGHT},
        seed.exceptions,
    )


def _matches(lexicon: Lexicon, text: Column | str) -> Column:
    return map_chunks(
        body(text),
        lexicon.matcher,
        "n_words bigint, terms array<string>, weight double",
    )


def _length_normalisation(n_words: Column) -> Column:
    """Return the scaling factor for one term occurrence in a text of ``n_words`` words."""
    return 1 / sqrt(1 + n_words / _SHORT_TEXT_WORDS)


def _select_candidate_terms(
    sample: DataFrame, clean_per_toxic: float, limit: int
) -> list[str]:
    """Return words and stems that are far more frequent in toxic than in clean texts, by descending support."""
    word = col("word")
    stems = (
        when(length(word) > size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LENGTHS
    )
    terms = (
        sample.select(
            "label", split(map_texts(body(), fold, "string"), " ").alias("words")
        )
        .select("label", explode(array_distinct("words")).alias("word"))
        .filter(length(word).between(1, _MAX_TERM_CHARS))
        .groupBy("word")
        .agg(count_if("label").alias("toxic"), count_if(~col("label")).alias("clean"))
        .select(
            "toxic", "clean", explode(array_compact(array(word, *stems))).alias("term")
        )
        .groupBy("term")
        .agg(*sum_columns("toxic", "clean"), count_if(col("toxic") > 0).alias("words"))
        .filter(
            (col("toxic") >= _MIN_SUPPORT)
            & (col("toxic") * clean_per_toxic >= _MIN_LIFT * col("clean"))
        )
        .filter(~col("term").endswith("*") | (col("words") >= _MIN_STEM_WORDS))
    )
    return [
        row.term
        for row in terms.orderBy(desc("toxic"), "term").select("term").take(limit)
    ]


def _fit_weights(
    training_data: pa.Table, lexicon: Lexicon, iterations: int = 300
) -> dict[str, float]:
    """Fit term weights to the labels by expectation maximisation (EM) for a noisy-OR model.

    The E-step splits responsibility for each toxic text among its terms by weight. The M-step sets each weight to
    the term's responsibility per unit of exposure. Words that merely co-occur with toxic terms therefore lose
    weight to terms that explain more texts.
    """
    terms = list(lexicon.weights)
    prior = np.array(list(lexicon.weights.values())) / _SCORE_SCALE
    term_lists = training_data["terms"].combine_chunks()
    term_idx = pc.index_in(
        term_lists.flatten(), pa.array(terms, pa.string())
    ).to_numpy()
    text_idx = pc.list_parent_indices(term_lists).to_numpy()
    exposure = training_data["exposure"].to_numpy()[text_idx]
    total_exposure = np.bincount(term_idx, exposure, len(terms)) + _PRIOR_EXPOSURE

    is_toxic = training_data["label"].to_numpy()[text_idx]
    term_idx = term_idx[is_toxic]
    text_idx = text_idx[is_toxic]
    exposure = exposure[is_toxic]
    weights = np.maximum(prior, _UNEXPLAINED)
    for _ in range(iterations):
        evidence = weights[term_idx] * exposure
        p_toxic = -np.expm1(-_UNEXPLAINED - np.bincount(text_idx, evidence))
        weights = (
            np.bincount(term_idx, evidence / p_toxic[text_idx], len(terms))
            + _PRIOR_EXPOSURE * prior
        ) / total_exposure
    return dict(zip(terms, (_SCORE_SCALE * weights).round(4).tolist()))
