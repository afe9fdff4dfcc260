"""Tests for language identification on held-out texts, including closely related languages."""

import pytest
from pyspark.sql.functions import col, count, count_if

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.language import fit_language_model
from tests.llm.builders import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    collect_tuples,
    write_corpus,
)

# Synthetic languages with real codes: three that differ by two syllables each, a similar pair, and an unrelated one.
LANGUAGES = {
    "da": [*SYLLABLES, "øj", "æg"],
    "no": [*SYLLABLES, "øy", "kj"],
    "sv": [*SYLLABLES, "öj", "äg"],
    "ru": "пра во сти ны эк ый".split(),
    "uk": "пра во сті ни єк ий".split(),
    "xx": "qu wy ix oz".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (generate_text(60, (lang, seed), syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(40)
    ]
    return fit_language_model(
        table(
            spark, "documents", [(doc_id, *row) for doc_id, row in enumerate(samples)]
        ),
        30,
    )


def predict_languages(df, model):
    return df.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def test_each_family_has_one_classifier_per_language_pair(model):
    classifier_counts = {
        family: one_vs_one.weights.shape[1]
        for family, one_vs_one in model.languages.items()
    }
    assert classifier_counts == {"germanic": 3, "slavic": 1, "xx": 0}
    assert model.families.weights.shape[1] == 3


def test_distinguishes_closely_related_languages(spark, model):
    cases = [
        (lang, generate_text(40, ("unseen", seed), syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(20)
    ]
    predictions = collect_tuples(
        predict_languages(documents(spark, *(text for _, text in cases)), model)
    )
    assert [lang for _, lang, _, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.4 < score <= 1 for _, _, score, _ in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(2000, 0, LANGUAGES['ru'])} {generate_text(30_000, 0, LANGUAGES['sv'])}"
    assert collect_tuples(
        predict_languages(documents(spark, text), model), "lang_pred"
    ) == [("sv",)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_tuples(
        predict_languages(documents(spark, None, "", " 12 ½ ² _ !", "漢"), model),
        "doc_id",
        "lang_pred",
    )
    assert [lang == "und" for _, lang in predictions] == [True, True, True, False]


def test_predicts_language_for_every_edge_case_row(odd_documents, no_documents):
    predictions = collect_tuples(
        predict_languages(odd_documents, fit_language_model(odd_documents)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions] == [
        ("en", 1.0),
        *[("und", 0.0)] * 3,
        *[("en", 1.0)] * 5,
    ]

    empty_model = fit_language_model(no_documents)
    assert predict_languages(no_documents, empty_model).isEmpty()
    assert set(
        collect_tuples(
            predict_languages(odd_documents, empty_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.language_id(spark, medium_dir).join(
        Corpus(spark, medium_dir).table("documents"), "doc_id"
    )
    total, correct = (
        predictions_df.filter("held_out")
        .agg(count("*"), count_if(col("lang") == col("lang_pred")))
        .first()
    )
    assert 200 < total < 300 and correct >= 0.99 * total


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    splits = spark.range(40).selectExpr("id", "crc32(string(id)) % 4 = 2").collect()
    rows = [
        (doc_id, generate_text(20, doc_id), "secret" if held_out else "en")
        for doc_id, held_out in splits
    ]
    predictions_df = queries.language_id(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert collect_tuples(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (*row, "en") for row in splits
    ]
