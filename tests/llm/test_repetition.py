"""Tests that suffix-array repeat detection matches brute-force n-gram counting and that thresholds are enforced."""

import re
from collections import Counter
from random import Random

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.repetition import find_repeats, evaluate_repetition
from tests.comparison import get_physical_plan
from tests.llm.builders import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_tuples,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def find_repeated_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def compute_base_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_symbols, n_repeat_words = len(re.findall("[#*$%&|<>]", text or "")), len(
        find_repeated_positions(words, 5)
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_repeats_match_brute_force_ngram_counts():
    rng = Random(0)
    for _ in range(1500):
        words = rng.choices(
            ["a", "bé", "🙂🙂🙂"][: rng.randint(1, 3)], k=rng.randrange(40)
        )
        text, width = "".join(
            word + rng.choice([" ", "\n", "\t "]) for word in words
        ), rng.randint(1, 6)
        positions = sorted(find_repeated_positions(words, width))
        expected_longest = max(
            (size for size in range(width, 40) if find_repeated_positions(words, size)),
            default=0,
        )
        _, _, n_repeat_words, repeat_chars, longest_repeat, spans = find_repeats(
            text, width
        )
        assert (n_repeat_words, longest_repeat) == (len(positions), expected_longest)
        assert repeat_chars == sum(len(words[pos]) for pos in positions)
        assert [word for start, end in spans for word in text[start:end].split()] == [
            words[pos] for pos in positions
        ]


def test_query_computes_base_metrics_without_extra_shuffle(spark, medium_dir):
    docs_df = Corpus(spark, medium_dir).table("documents")
    expected = [
        compute_base_metrics(*row) for row in collect_tuples(docs_df, "doc_id", "text")
    ]
    assert (
        collect_tuples(queries.repetition_rules(spark, medium_dir), *BASE_COLUMNS)
        == expected
    )
    plan = get_physical_plan(evaluate_repetition(docs_df))
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1


def test_splits_words_only_on_ascii_whitespace_and_lines_only_on_line_feeds(spark):
    texts = [
        f"a{chr(0xA0)}b\x1cc\x0bd\x0ce",
        "x\r\nx\nx\n\n \n \nx\r\n",
        "<#> a|b $%&*",
        "a " * 50_000,
    ]
    expected = [compute_base_metrics(*row) for row in enumerate(texts)]
    assert (
        collect_tuples(evaluate_repetition(documents(spark, *texts)), *BASE_COLUMNS)
        == expected
    )


def test_each_threshold_rejects_independently(spark):
    def with_repeat(n_filler_words, passage):
        return f"{passage} {generate_text(n_filler_words, 'rest')} {passage}"

    long_words = " ".join(letter * 60 for letter in "abcde")
    texts = [
        with_repeat(2000, generate_text(100)),
        with_repeat(2000, generate_text(101)),
        with_repeat(100, long_words),
        generate_text(9),
    ]
    actual = collect_tuples(
        evaluate_repetition(documents(spark, *texts)),
        "doc_id",
        "longest_repeat",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, 100, False, True),
        (1, 101, False, False),
        (2, 5, False, False),
        (3, 0, True, False),
    ]


def test_evaluates_every_edge_case_row(odd_documents, no_documents):
    result_df = evaluate_repetition(odd_documents)
    assert collect_tuples(result_df, *BASE_COLUMNS) == [
        compute_base_metrics(*row[:2]) for row in EDGE_CASE_ROWS
    ]
    assert collect_tuples(result_df, "doc_id", "kept") == [
        (doc_id, doc_id not in (1, 2, 3)) for doc_id in EDGE_CASE_IDS
    ]
    assert evaluate_repetition(no_documents).isEmpty()
