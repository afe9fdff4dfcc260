"""Tests that every pipeline stage is applied and that clean documents reach the training mix unchanged."""

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import TABLES
from tallyhouse.sources.scratch import materialize
from tests.llm.builders import (
    documents,
    generate_text,
    collect_tuples,
    with_clashing_columns,
    write_corpus,
)


def test_filters_bad_documents_redacts_pii_and_preserves_clean_text(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    clean_texts = {doc_id: generate_text(120, doc_id) for doc_id in range(6)}
    # The toxic text and the email address are synthetic test data.
    dirty_texts = {
        10: f"{generate_text(50, 10)} you stupid 1diot, you moron",
        11: clean_texts[1],
        12: f"{clean_texts[2]} and so on",
        13: f"{generate_text(80, 13)} {benchmark_text.replace(benchmark_text.split()[9], 'other')} {generate_text(9, 'end')}",
        14: f"{generate_text(60, 14)}\nwrite to kim@example.org ",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    mix = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]),
    )

    reassembled_texts = {}
    for doc_id, _, text, n_chars in collect_tuples(
        mix, "doc_id", "first_word", "text", "n_chars"
    ):
        assert n_chars == len(text)
        reassembled_texts[doc_id] = reassembled_texts.get(doc_id, "") + text
    assert reassembled_texts == clean_texts | {
        14: f"{generate_text(60, 14)}\nwrite to [EMAIL] "
    }


@pytest.mark.parametrize(
    ("rows", "kept"), [("odd_documents", [9, 5, 5, 5]), ("no_documents", [0, 0, 0, 0])]
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, request, tmp_path, rows, kept
):
    docs = request.getfixturevalue(rows)
    data_dir = write_corpus(spark, tmp_path)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, kept, strict=True):
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir), name)
        assert (docs.dtypes, docs.count()) == (
            list(TABLES["documents"].items()),
            expected_count,
        )
    assert (
        mix_stage(spark, with_clashing_columns(docs), data_dir).isEmpty()
        == docs.isEmpty()
    )


def test_removes_near_duplicates_among_similar_documents_without_shuffling_by_shingle(
    spark, tmp_path, written_plans
):
    texts = [
        f"{generate_text(120, 'passage')} {generate_text(20, seed)}"
        for seed in range(600)
    ]
    similar_docs = documents(spark, *texts, *(f"{text} more" for text in texts[:20]))
    deduplicated = corpus_pipeline.remove_near_duplicates(
        spark, similar_docs, str(tmp_path)
    )
    assert collect_tuples(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in range(600)
    ]
    [shingle_count_plan] = [plan for plan in written_plans if "unique_share" in plan]
    assert "hashpartitioning(shingle" not in shingle_count_plan
