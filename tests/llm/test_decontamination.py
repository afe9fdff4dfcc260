"""Tests that leak detection meets the target recall and that every reported match is exact."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.cgk import best_alignment, embed
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
    normalised_words,
)
from tests.comparison import get_physical_plan
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
    words,
    write_corpus,
)


def min_edit_distance(pattern, text, match_substring=True):
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(item, num_edits, rng):
    tokens = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        operation = rng.choice(["change", "add", "drop"])
        tokens[pos : pos + (operation != "add")] = [f"new{rng.getrandbits(30)}"] * (
            operation != "drop"
        )
    return tokens


@pytest.fixture
def aligned_words(monkeypatch):
    """Record the length of each text segment passed to best_alignment."""
    lengths = []

    def record_and_align(pattern, text, max_edits):
        lengths.append(len(text))
        return best_alignment(pattern, text, max_edits)

    monkeypatch.setattr(decontamination, "best_alignment", record_and_align)
    return lengths


def test_embedding_preserves_symbol_order_and_maps_few_edits_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    sequence, unrelated = rng.integers(1, 2**32, (2, 50), dtype=np.uint32)
    hash_multipliers = rng.integers(
        2**32, size=(100, 300), dtype=np.uint32
    ) | np.uint32(1)
    embedded = embed(
        np.array([sequence, [*np.delete(sequence, 25), 7], unrelated], np.uint32),
        hash_multipliers,
    )
    visited = [symbol for symbol in dict.fromkeys(embedded[:, 0, 0].tolist()) if symbol]
    assert len(visited) > 30 and visited == sequence[: len(visited)].tolist()
    edited_distance, unrelated_distance = (
        np.mean(embedded[:, :, 0] != embedded[:, :, i]) for i in (1, 2)
    )
    assert edited_distance < 0.25 and unrelated_distance > 0.9


def test_best_alignment_has_minimum_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(500):
        pattern = rng.integers(3, size=rng.integers(1, 9))
        text = rng.integers(3, size=rng.integers(20))
        distance = min_edit_distance(pattern, text)
        match = best_alignment(pattern, text, 2)
        assert (match is None) == (distance > 2)
        assert match is None or match[0] == distance == min_edit_distance(
            pattern, text[match[1] : match[2]], False
        )


def test_meets_target_recall_at_max_edit_distance(monkeypatch):
    rng = Random(0)
    settings = DecontaminationSettings()
    items = [words(length, ("item", length)) for length in (*range(5, 70), 129, 400)]
    leaked_ids = [i % len(items) for i in range(600)]
    texts = [
        [
            *words(rng.randrange(9), n),
            *apply_random_edits(items[item_id], len(items[item_id]) // 5, rng),
            *words(n % 3, -n),
        ]
        for n, item_id in enumerate(leaked_ids)
    ]
    index = BenchmarkIndex(list(enumerate(map(" ".join, items))), settings)
    results = index.search([" ".join(text) for text in texts])
    assert sum(map(bool, results)) >= settings.recall * len(texts)
    for item_id, text, leaks in zip(leaked_ids, texts, results):
        assert [leak[:2] for leak in leaks] in (
            [],
            [(item_id, min_edit_distance(items[item_id], text))],
        )

    monkeypatch.setattr(decontamination, "_GRAM_WIDTHS", ())
    assert index.search([" ".join(text) for text in texts[:60]]) == results[:60]


def test_aligns_only_leaked_item_when_items_share_template(monkeypatch, aligned_words):
    monkeypatch.setattr(decontamination, "_ENTRIES_PER_BATCH", 700)
    template = generate_text(12, "template")
    items = [
        (item_id, f"{template} {generate_text(8, item_id)}") for item_id in range(500)
    ]
    results = BenchmarkIndex(items, DecontaminationSettings()).search(
        [f"{template} {generate_text(30, 'other')}", f"so {items[77][1]}"]
    )
    assert results == [[], [(77, 0, 1, 20)]] and len(aligned_words) == 1


def test_finds_best_match_without_aligning_gaps_between_candidates(aligned_words):
    item = words(30, "item")
    text = " ".join([*item[:-1], LONG_TEXT, *item, LONG_TEXT, *item])
    assert BenchmarkIndex([(1, " ".join(item))], DecontaminationSettings()).search(
        [text]
    ) == [[(1, 0, 60_029, 30)]]
    assert sum(aligned_words) < 500


def test_enforces_edit_limit_and_ignores_case_and_punctuation(spark):
    item = words(20)
    variants = [
        [word if i % 4 or i >= 4 * num_edits else "x" for i, word in enumerate(item)]
        for num_edits in (4, 5)
    ]
    texts = [
        f"{generate_text(7, 1)} {'!! '.join(item).upper()}",
        *map(" ".join, variants),
        " ".join(item[:15]),
        generate_text(90, 2),
    ]
    leaks_df = find_leaks(
        documents(spark, *texts), table(spark, "benchmark", [(9, " ".join(item))])
    )
    assert collect_tuples(
        leaks_df, "doc_id", "item_id", "edits", "first_word", "n_words"
    ) == [(0, 9, 0, 7, 20), (1, 9, 4, 0, 20)]


def test_finds_all_items_of_multi_block_benchmark(spark):
    items = [(item_id, generate_text(20, item_id)) for item_id in range(30)]
    docs_df = documents(spark, " ".join(text for _, text in items))
    leaks_df = find_leaks(
        docs_df,
        table(spark, "benchmark", items),
        DecontaminationSettings(block_bytes=2000),
    )
    assert collect_tuples(leaks_df, "item_id", "first_word") == [
        (item_id, 20 * item_id) for item_id in range(30)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("block_bytes", "joined"), [(10_000, False), (2000, True)])
def test_drops_all_leaks_and_shuffles_only_with_multiple_blocks(
    spark, block_bytes, joined
):
    items = [(item_id, generate_text(20, item_id)) for item_id in range(30)]
    docs_df = with_clashing_columns(
        documents(spark, None, generate_text(50, "clean"), *(text for _, text in items))
    )
    clean_df = drop_contaminated(
        docs_df,
        table(spark, "benchmark", items),
        DecontaminationSettings(block_bytes=block_bytes),
    )
    assert clean_df.columns == docs_df.columns and collect_tuples(
        clean_df, "doc_id"
    ) == [(0,), (1,)]
    assert ("Exchange" in get_physical_plan(clean_df)) == joined


@pytest.mark.parametrize("block_bytes", [10_000, 25])
def test_short_item_drops_only_whole_document_matches(spark, block_bytes):
    items = [(length, generate_text(length, length)) for length in range(1, 5)]
    docs_df = documents(
        spark, "", f"so {items[3][1]}", *(f"{text.upper()}!" for _, text in items)
    )
    clean_df = drop_contaminated(
        docs_df,
        table(spark, "benchmark", [*items, (5, "?")]),
        DecontaminationSettings(block_bytes=block_bytes),
    )
    assert collect_tuples(clean_df, "doc_id") == [(0,), (1,)]


def test_query_reports_short_item_substring_matches_separately_from_leaks(
    spark, tmp_path
):
    short = generate_text(3, "short")
    long = generate_text(20, "long")
    rows = list(
        enumerate(
            [
                short,
                f"so {short} and {short}",
                f"{long} {short}",
                short.rpartition(" ")[0],
                None,
            ]
        )
    )
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, short), (2, long)]
    )
    assert collect_tuples(queries.benchmark_leaks(spark, corpus_dir)) == [
        (0, True, [(1, 0, 0, 3)], []),
        (1, False, [], [(1, 0, 1, 3)]),
        (2, True, [(2, 0, 0, 20)], [(1, 0, 20, 3)]),
        (3, False, [], []),
        (4, False, [], []),
    ]


def test_query_matches_brute_force_comparison(spark, medium_dir):
    corpus, expected = Corpus(spark, medium_dir), []
    items = [
        (item_id, normalised_words(text))
        for item_id, text in collect_tuples(corpus.table("benchmark"))
    ]
    for doc_id, text in collect_tuples(corpus.table("documents"), "doc_id", "text"):
        tokens = normalised_words(text)
        vocab = set(tokens)
        candidates = [
            (item_id, item)
            for item_id, item in items
            if 5 * sum(w not in vocab for w in item) <= len(item)
        ]
        leaked_ids = [
            item_id
            for item_id, item in candidates
            if min_edit_distance(item, tokens) <= len(item) // 5
        ]
        expected.append((doc_id, bool(leaked_ids), leaked_ids))
    assert (
        collect_tuples(
            queries.benchmark_leaks(spark, medium_dir),
            "doc_id",
            "contaminated",
            "leaks.item_id",
        )
        == expected
    )
    assert 5 < sum(contaminated for _, contaminated, _ in expected) < 100


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_documents_and_benchmark_items(
    spark, odd_documents, no_documents
):
    repeated = EDGE_CASE_ROWS[-1][1]
    short = " ".join(EDGE_CASE_ROWS[5][1].split()[:4])
    items = [(None, LONG_TEXT[-300:]), (1, None), (2, ""), (3, repeated), (3, repeated)]
    items += [(4, EDGE_CASE_ROWS[0][1]), (5, short)]
    benchmark_df = with_clashing_columns(table(spark, "benchmark", items))
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns and collect_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (5,), (6,)]
    assert drop_contaminated(no_documents, benchmark_df).isEmpty()
    assert drop_contaminated(
        odd_documents, table(spark, "benchmark", [])
    ).count() == len(EDGE_CASE_ROWS)
