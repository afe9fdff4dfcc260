"""Tests for toxicity detection: obfuscated terms, false positives and fitting a lexicon from labels.

The abusive sentences and obfuscated spellings in this file are synthetic test data.
"""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.lexicon import ENGLISH_LEXICON, Lexicon, fold
from tallyhouse.llm.toxicity import THRESHOLD, drop_toxic, fit_lexicon, toxicity
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    documents,
    generate_text,
    table,
    collect_tuples,
    words,
    write_corpus,
)


def find_terms(text, lexicon=ENGLISH_LEXICON):
    return sorted(lexicon.matcher()([text])[0][1])


def compute_toxicity_scores(spark, *texts, lexicon=ENGLISH_LEXICON):
    return [
        score
        for _, score in collect_tuples(
            documents(spark, *texts).select("doc_id", toxicity(lexicon)["score"])
        )
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "10ser",
        "lo$er",
        "ｌｏｓｅｒ",
        "lоsеr",
        f"lo{chr(0x200B)}ser",
        "loser!!",
        "loser$$$",
    ],
)
def test_matches_obfuscated_spellings(disguise):
    assert find_terms(f"what a {disguise} he is") == ["loser"]
    assert fold(fold(disguise)) == fold(disguise)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("\N{GREEK CAPITAL LETTER MU}ORO\N{GREEK CAPITAL LETTER NU}", ["moron"]),
        ("S\N{GREEK CAPITAL LETTER ETA}UT UP", ["shut up"]),
        ("\N{COMBINING LONG STROKE OVERLAY}".join("idiot"), ["idiot"]),
        ("id\N{LEFT-TO-RIGHT MARK}iot", ["idiot"]),
        ("dis6ustin6", ["disgusting"]),
        ("@moron and @sshole", ["asshole", "moron"]),
        ("stupid!moron, stupid id!ot", ["idiot", "moron", "stupid", "stupid"]),
    ],
)
def test_matches_despite_uppercase_homoglyphs_unicode_marks_and_adjacent_symbols(
    text, terms
):
    assert find_terms(text) == terms


def test_non_latin_terms_match_whole_words_case_insensitively():
    lexicon = Lexicon({"μήνυμα": 1, "किताब": 1})
    assert find_terms("ΜΉΝΥΜΑ किताब कातिब", lexicon) == ["μήνυμα", "किताब"]


@pytest.mark.parametrize(
    "text",
    [
        "closer",
        "an oxymoron",
        "the TRASH-can",
        "pond scum and soap scum",
        "room 455",
        "",
    ],
)
def test_ignores_substrings_numbers_and_exception_phrases(text):
    assert (
        find_terms(
            text,
            Lexicon({**ENGLISH_LEXICON.weights, "ass": 1}, ENGLISH_LEXICON.exceptions),
        )
        == []
    )


def test_exception_phrase_only_suppresses_matches_within_its_span():
    assert find_terms("trash can trash, I will kill you") == [
        "i will kill you",
        "trash",
    ]


def test_automaton_matches_brute_force_search():
    rng = Random(0)
    lexicon = Lexicon(
        {"a": 1, "a b": 1, "b a b": 1, "ab*": 1, "ab": 1}, ["c a", "abc c"]
    )
    for _ in range(500):
        tokens = rng.choices(["a", "b", "c", "ab", "abc"], k=12)
        exception_starts = [
            start
            for start in range(12)
            if " ".join(tokens[start : start + 2]) in lexicon.exceptions
        ]
        exception_positions = {
            start + offset for start in exception_starts for offset in (0, 1)
        }
        expected = [
            term
            for term in lexicon.weights
            for start in range(12)
            if tokens[start : start + (size := len(term.split()))]
            == term.replace("*", "c").split()
            and not exception_positions >= set(range(start, start + size))
        ]
        assert find_terms(" ".join(tokens), lexicon) == sorted(expected)
    assert find_terms("a", Lexicon({})) == []


def test_scores_increase_with_abuse_and_decrease_with_length(spark):
    abuse = "You stupid idiot. "
    clean, mild, severe, diluted, repeated = compute_toxicity_scores(
        spark,
        generate_text(9),
        "How stupid.",
        abuse,
        abuse + generate_text(3000),
        f"{LONG_TEXT} {abuse * 30}",
    )
    assert (
        0
        == clean
        < diluted
        < mild
        < THRESHOLD
        <= min(severe, repeated)
        <= max(severe, repeated)
        <= 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_fit_lexicon_learns_stem_without_overfitting_to_duplicated_text(spark):
    def append_toxic_words(text, seed):
        return " ".join([text, *(f"grox{word}" for word in words(3, seed))])

    duplicated_text = generate_text(80, "copied")
    toxic_texts = [
        append_toxic_words(generate_text(80, seed), -seed) for seed in range(1, 40)
    ] + [append_toxic_words(duplicated_text, seed) for seed in range(20)]
    docs_df = documents(
        spark, *toxic_texts, *(generate_text(80, seed) for seed in range(100, 500))
    )
    labels_df = table(
        spark,
        "labels",
        [(doc_id, 1, int(doc_id < len(toxic_texts))) for doc_id in range(459)],
    )
    lexicon = fit_lexicon(docs_df, labels_df, per_class=300)
    unseen_score, harmless_score, english_score = compute_toxicity_scores(
        spark,
        append_toxic_words(generate_text(80, "x"), "y"),
        duplicated_text,
        "stupid idiot",
        lexicon=lexicon,
    )
    assert harmless_score < THRESHOLD <= min(unseen_score, english_score)


def test_held_out_precision_and_recall(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        Corpus(spark, large_dir).table("labels"), "doc_id"
    )
    true_positives_expr = F.sum(col("toxic") * col("predicted"))
    true_positives, actual_positives, predicted_positives = (
        scored_df.filter("held_out")
        .agg(true_positives_expr, F.sum("toxic"), F.sum("predicted"))
        .first()
    )
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.95 * predicted_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    split_assignments = (
        spark.range(90).selectExpr("id", "crc32(string(id)) % 3 = 1").collect()
    )
    rows = [
        (doc_id, generate_text(20, doc_id) + " grox grox" * held_out)
        for doc_id, held_out in split_assignments
    ]
    labels = [(doc_id, 1, int(held_out)) for doc_id, held_out in split_assignments]
    scored_df = queries.toxicity_scores(
        spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
    )
    assert collect_tuples(scored_df, "doc_id", "held_out", "score", "predicted") == [
        (*row, 0.0, 0) for row in split_assignments
    ]


def test_handles_edge_case_rows_and_labels(spark, odd_documents, no_documents):
    labels_df = table(
        spark,
        "labels",
        [(None, 1, 1), (1, None, 1), (2, 1, None), (4, 1, 0), (7, 1, 0), (7, 1, 0)],
    )
    filtered_df = drop_toxic(odd_documents, fit_lexicon(odd_documents, labels_df))
    assert filtered_df.columns == odd_documents.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(doc_id,) for doc_id in EDGE_CASE_IDS]
    assert (
        fit_lexicon(no_documents, labels_df) is ENGLISH_LEXICON
        and drop_toxic(no_documents).isEmpty()
    )
    assert compute_toxicity_scores(spark, None, "") == [0, 0]
