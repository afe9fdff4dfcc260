"""Hierarchical language identification: predict the family first, then the language within it.

Both stages vote among one-vs-one linear support vector machines (SVMs) on character n-grams. The classifier
for two related languages is trained on only those two, so its weights focus on their few differences.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from tallyhouse.llm.columns import body
from tallyhouse.llm.sampling import sample_texts_by_label
from tallyhouse.llm.tasks import map_texts, ngram_hashes
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.scratch import Workspace

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_FEATURE_BITS = 14
# Each classifier has 64 KiB of weights, so this caps the size of the model sent to the executors.
_MAX_CLASSIFIERS = 1024
# Scales margins to log-odds, so that a text exactly on a classifier's margin gets a probability of 95%.
_SLOPE = 3.0
# Assigns a language to the positive or negative class of a binary classifier.
_LABEL_ASSIGNMENT_SCHEMA = {"label": "string", "machine": "int", "sign": "int"}

Features = tuple[np.ndarray, np.ndarray]


def ngram_features(text: str) -> Features | None:
    """Return hashed character 1- to 3-grams of the words as a sparse unit vector, or None if there are no letters."""
    words = _WORD.findall(text.lower())
    if not words:
        return None
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    hashes = np.concatenate([ngram_hashes(code_points, width) for width in (1, 2, 3)])
    counts = np.bincount((hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64))
    indices = np.flatnonzero(counts)
    return indices, np.sqrt(counts[indices] / len(hashes)).astype(np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one ``weights`` column per class pair. A positive margin favours the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, features: Features) -> tuple[str, float]:
        """Return the class with the most votes and its probability. Break ties by total margin, then class order."""
        indices, values = features
        margins = np.zeros((len(self.classes),) * 2)
        for (i, j), margin in zip(
            combinations(range(len(margins)), 2), values @ self.weights[indices]
        ):
            margins[i, j], margins[j, i] = margin, -margin
        best = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        return self.classes[best], float(1 / np.exp(-_SLOPE * margins[best]).sum())


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` (0 to 1) and ``family``, using the full text as the only input.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_texts(
            body(text), self._identify, "lang_pred string, score double, family string"
        )

    def _identify(self, text: str) -> tuple[str, float, str]:
        features = ngram_features(text)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0, UNDETERMINED
        family, family_prob = self.families.winner(features)
        language, language_prob = self.languages[family].winner(features)
        return language, family_prob * language_prob, family


def fit_language_model(
    documents: DataFrame,
    max_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_per_language`` documents per language.

    Rows with no ``doc_id``, no ``lang`` or no letters are ignored, and duplicates count once. Each binary classifier
    is trained in its own task on the samples of its two classes. It receives only their features, which are
    computed once and take at most 96 KiB per text, regardless of length.
    """
    spark = documents.sparkSession
    sample = sample_texts_by_label(
        documents,
        documents.select("doc_id", col("lang").alias("label")),
        max_per_language,
    )
    with Workspace(spark) as workspace:
        features = map_texts(
            body(), ngram_features, "present array<smallint>, values array<float>"
        ).alias("features")
        sample = workspace.materialize(
            sample.select("label", xxhash64("text").alias("order"), features)
        )
        sample = sample.filter(isnotnull("features")).select(
            "label", "order", "features.*"
        )
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        family_members = defaultdict(list)
        for (language,) in sorted(
            sample.select("label").distinct().take(_MAX_CLASSIFIERS + 2)
        ):
            family_members[family_by_language.get(language, language)].append(language)

        # The classes of each one-vs-one model, as lists of languages: first the families, then each family's members.
        model_classes = [
            list(family_members.values()),
            *(
                [[language] for language in members]
                for members in family_members.values()
            ),
        ]
        class_pairs = [
            (model_id, pair)
            for model_id, classes in enumerate(model_classes)
            for pair in combinations(classes, 2)
        ]
        if len(class_pairs) > _MAX_CLASSIFIERS:
            raise ValueError(
                f"the labels need over {_MAX_CLASSIFIERS} machines; group them into families"
            )
        assignments = [
            (language, classifier_id, sign)
            for classifier_id, (_, pair) in enumerate(class_pairs)
            for class_languages, sign in zip(pair, (1, -1))
            for language in class_languages
        ]
        examples = sample.join(
            broadcast(create_literal_df(spark, assignments, _LABEL_ASSIGNMENT_SCHEMA)),
            "label",
        )
        trained = examples.groupBy("machine").applyInArrow(
            _train_binary_classifier, "machine int, weights array<float>"
        )
        weights = np.zeros((1 << _FEATURE_BITS, len(class_pairs)), np.float32)
        for classifier_id, classifier_weights in trained.collect():
            weights[:, classifier_id] = classifier_weights

    model_ids = np.array([model_id for model_id, _ in class_pairs], int)
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            classes, np.ascontiguousarray(weights[:, model_ids == model_id])
        )
        for model_id, classes in enumerate(
            [list(family_members), *family_members.values()]
        )
    )
    return LanguageModel(
        family_classifier, dict(zip(family_members, language_classifiers))
    )


def _train_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("order", "ascending"), ("sign", "ascending")])
    indices, values = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("present", "values")
    )
    weights = fit_svm(list(zip(indices, values)), examples["sign"].to_pylist())
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.astype(np.float32)]}
    )


def fit_svm(
    samples: Sequence[Features],
    labels: Sequence[int],
    cost: float = 1.0,
    epochs: int = 40,
) -> np.ndarray:
    """Fit linear SVM weights with hinge loss on unit vectors, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = [0.0] * len(samples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(samples)):
            indices, values = samples[i]
            neg_gradient = 1 - labels[i] * float(weights[indices] @ values)
            if step := min(max(duals[i] + neg_gradient, 0.0), cost) - duals[i]:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights
