"""Licence notice detection: classify each paragraph by licence family, then confirm it by template matching.

The classifier is a multinomial logistic regression on binary word n-gram features. It is trained on licence templates
augmented with noise and text sampled from the corpus. The sampled text and hard negatives form the ``unknown`` class,
whose probability is calibrated on a held-out set.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product, repeat
from random import Random

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    explode,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.columns import body
from tallyhouse.llm.license_notices import HARD_NEGATIVES, TEMPLATES
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.tasks import map_chunks, ngram_hashes

UNKNOWN = "unknown"

# A line break ends a paragraph if it follows a sentence or precedes an empty line. Others are line wrapping.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_WORD = re.compile(r"[^\W_]+")
_GRAM_WIDTHS = (1, 2, 3)
_EXAMPLES_PER_CLASS = 160
# Limits on the number and length of negative examples taken from each sampled document.
_PARAGRAPHS_PER_DOCUMENT = 4
_MAX_EXAMPLE_CHARS = 2000
_NOTICES_SCHEMA = "array<struct<start: int, end: int, family: string, probability: double, similarity: double>>"


class Vocabulary:
    """Maps the word n-grams of a set of texts to feature indices."""

    def __init__(self, texts: Sequence[str]) -> None:
        words = sorted({word for text in texts for word in _WORD.findall(text.lower())})
        self._numbers = {word: word_id for word_id, word in enumerate(words, 1)}
        self._grams = np.unique(self._known_grams(texts)[1])

    def __len__(self) -> int:
        return len(self._grams)

    def features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse binary feature matrix as sorted, distinct (text index, n-gram index) coordinates."""
        rows, hashes = self._known_grams(texts)
        columns = np.minimum(np.searchsorted(self._grams, hashes), len(self) - 1)
        flat_indices = np.sort(
            (rows * len(self) + columns)[self._grams[columns] == hashes]
        )
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self))

    def feature_lists(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the n-gram feature indices of each text."""
        rows, columns = self.features(texts)
        return np.split(columns, np.searchsorted(rows, np.arange(len(texts))))[1:]

    def _known_grams(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram whose words are all in the vocabulary.

        An out-of-vocabulary sentinel ends each text, so no n-gram spans two texts.
        """
        tokenized = [[*_WORD.findall(text.lower()), ""] for text in texts]
        word_ids = np.fromiter(
            map(self._numbers.get, chain.from_iterable(tokenized), repeat(0)), np.uint64
        )
        text_indices = np.repeat(
            np.arange(len(texts)), [len(tokens) for tokens in tokenized]
        )
        starts, ngrams = np.arange(len(word_ids)), []
        for width in _GRAM_WIDTHS:
            starts = starts[word_ids[starts + width - 1] > 0]
            ngrams.append((text_indices[starts], ngram_hashes(word_ids, width)[starts]))
        rows, hashes = zip(*ngrams)
        return np.concatenate(rows), np.concatenate(hashes)


class Templates:
    """Scores paragraphs against the notice templates of each licence family."""

    def __init__(
        self, template_texts: Mapping[str, Sequence[str]], vocabulary: Vocabulary
    ) -> None:
        features = {
            family: vocabulary.feature_lists(texts)
            for family, texts in template_texts.items()
        }
        family_counts = Counter(
            ngram
            for lists in features.values()
            for ngram in set(np.concatenate(lists).tolist())
        )
        self._shares = {}
        for family, lists in features.items():
            weights = np.zeros((len(vocabulary), len(lists)), np.float32)
            for template_idx, ngrams in enumerate(lists):
                weights[ngrams, template_idx] = [
                    1 / family_counts[ngram] for ngram in ngrams.tolist()
                ]
            self._shares[family] = weights / weights.sum(axis=0)

    def similarity(self, family: str, ngrams: np.ndarray) -> float:
        """Return the highest weighted fraction of any of the family's templates that ``ngrams`` covers.

        N-grams are weighted by inverse family frequency, so the name of a licence outweighs shared boilerplate.
        """
        return round(float(self._shares[family][ngrams].sum(axis=0).max()), 4)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated paragraph classifier and its licence templates. The first class is ``unknown``."""

    classes: Sequence[str]
    vocabulary: Vocabulary
    templates: Templates
    weights: np.ndarray
    intercepts: np.ndarray

    def notices(self, texts: list[str]) -> list[list[tuple]]:
        """Return the licence notices in each text: the paragraphs whose ``unknown`` probability is below 0.5."""
        split_texts = [_PARAGRAPH_BREAK.split(text) for text in texts]
        paragraphs = list(chain.from_iterable(split_texts))
        rows, columns = self.vocabulary.features(paragraphs)
        indptr = np.searchsorted(rows, np.arange(len(paragraphs) + 1))
        nonempty_rows = np.flatnonzero(np.diff(indptr))
        probs = _softmax(
            np.add.reduceat(self.weights[columns], indptr[nonempty_rows])
            + self.intercepts
        )

        first_rows = np.cumsum([0, *map(len, split_texts)])
        offsets = np.cumsum([0, *(len(paragraph) + 1 for paragraph in paragraphs)])
        results = [[] for _ in texts]
        is_notice = probs[:, 0] < 0.5
        for row, row_probs in zip(nonempty_rows[is_notice], probs[is_notice]):
            text_idx = first_rows.searchsorted(row, "right") - 1
            best_class = 1 + row_probs[1:].argmax()
            start = offsets[row] - offsets[first_rows[text_idx]]
            family = self.classes[best_class]
            similarity = self.templates.similarity(
                family, columns[indptr[row] : indptr[row + 1]]
            )
            end = start + len(paragraphs[row])
            probability = round(float(row_probs[best_class]), 4)
            results[text_idx].append((start, end, family, probability, similarity))
        return results


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Classify every paragraph of every document in a single scan, without a shuffle.

    * ``notices``: each paragraph that the classifier assigns to a ``family``, with its ``start`` and exclusive ``end``
      in code points, the ``probability``, and its ``similarity`` to the family's nearest template.
    * ``families``: the distinct families of confirmed notices, those with a similarity of at least ``min_similarity``.
    * ``license``: the family of the most probable confirmed notice (the earliest on ties), or ``unknown`` if none.

    Each paragraph is assigned a single family. Null and empty texts have no notices. Every input row produces one
    output row, including duplicates and rows with a null id.
    """
    scanned = documents.select(
        "doc_id",
        map_chunks(body(), lambda: model.notices, _NOTICES_SCHEMA).alias("notices"),
    )
    confirmed = F.filter("notices", lambda notice: notice.similarity >= min_similarity)
    ranked = transform(
        confirmed, lambda x: struct(-x.probability, x.start, x.family.alias("family"))
    )
    return scanned.select(
        "doc_id",
        coalesce(array_min(ranked)["family"], lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )


def fit_license_model(
    documents: DataFrame,
    template_texts: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_size: int = 500,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on each family's ``template_texts`` and paragraphs from up to ``sample_size`` documents.

    With an empty table, the hard negatives are the only ``unknown`` examples, which still gives a working model.
    """
    classes = [UNKNOWN, *template_texts]
    vocabulary = Vocabulary(
        [*HARD_NEGATIVES, *chain.from_iterable(template_texts.values())]
    )
    templates = Templates(template_texts, vocabulary)
    sampled = _sample_paragraphs(documents, sample_size)
    negatives = [
        paragraph
        for paragraph, ngrams in zip(sampled, vocabulary.feature_lists(sampled))
        if all(templates.similarity(family, ngrams) < 0.5 for family in template_texts)
    ]

    rng = Random(seed)
    examples = [(0, paragraph) for paragraph in negatives]
    for label, texts in [
        *enumerate([HARD_NEGATIVES, *template_texts.values()]),
        *repeat((0, HARD_NEGATIVES), 3),
    ]:
        examples += [
            (label, _augment_template(texts[i % len(texts)], negatives, rng))
            for i in range(_EXAMPLES_PER_CLASS)
        ]
    rng.shuffle(examples)
    labels = np.array([label for label, _ in examples])
    features = vocabulary.feature_lists([text for _, text in examples])

    n_holdout = len(examples) // 5
    rows = [
        (float(label), SparseVector(len(vocabulary), ids, np.ones(len(ids))))
        for label, ids in zip(labels, features)
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(
        documents.sparkSession.createDataFrame(
            rows[n_holdout:], ["label", "features"]
        ).coalesce(1)
    )
    weights, intercepts = (
        model.coefficientMatrix.toArray().T,
        model.interceptVector.toArray(),
    )

    logits = (
        np.array([weights[ids].sum(axis=0) for ids in features[:n_holdout]])
        + intercepts
    )
    scale, bias = _fit_calibration(logits, labels[:n_holdout])
    weights = np.ascontiguousarray(scale * weights, np.float32)
    return LicenseModel(
        classes,
        vocabulary,
        templates,
        weights,
        (scale * intercepts + bias).astype(np.float32),
    )


def _sample_paragraphs(documents: DataFrame, sample_size: int) -> list[str]:
    sample = sample_texts(documents, sample_size)
    split_text = split(body(), _PARAGRAPH_BREAK.pattern)
    eligible = F.filter(split_text, lambda x: length(x).between(1, _MAX_EXAMPLE_CHARS))
    shuffled = sort_array(
        transform(eligible, lambda x: struct(xxhash64(x), x.alias("paragraph")))
    )
    paragraphs = sample.select(
        explode(F.slice(shuffled["paragraph"], 1, _PARAGRAPHS_PER_DOCUMENT))
    )
    return sorted(paragraph for (paragraph,) in paragraphs.collect())


def _augment_template(template: str, paragraphs: Sequence[str], rng: Random) -> str:
    """Apply random truncation and word dropout if the template is long, and randomly prepend a corpus paragraph."""
    words = template.split()
    if len(words) >= 18 and rng.random() < 0.3:
        words = words[: rng.randint(len(words) // 3, len(words))]
    retained = [word for word in words if len(words) < 12 or rng.random() > 0.08]
    return " ".join(
        [rng.choice(paragraphs), *retained]
        if paragraphs and rng.random() < 0.5
        else retained
    )


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and ``unknown`` class bias that minimize log loss on held-out examples.

    As in Platt scaling, targets are smoothed by assuming one mislabelled example per class. Otherwise, perfectly
    separable data would push the probabilities to 0 and 1.
    """
    one_hot = np.eye(logits.shape[1])[labels]
    smoothing = 1 / (one_hot.sum(axis=0)[labels, None] + 2)
    targets = one_hot * (1 - smoothing) + (1 - one_hot) * smoothing / (
        logits.shape[1] - 1
    )
    biases = [np.eye(logits.shape[1])[0] * offset for offset in np.linspace(-3, 3, 13)]
    return min(
        product(np.geomspace(0.25, 4, 17), biases),
        key=lambda params: -np.sum(
            targets * np.log(_softmax(params[0] * logits + params[1]) + 1e-300)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
