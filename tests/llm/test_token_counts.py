"""Token counts match the reference tokenizer libraries, and duplicate content is encoded only once."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit, replace, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.tokenizer import TokenizerFile
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text, collect_tuples

BYTE_BPE = "byte_bpe_50k.json"


def make_reference_token_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_reference_tokenizer_on_edge_case_texts(name):
    spaces = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        *map(chr, (0x1C, 0x85, 0xA0, 0x180E, 0x2028, 0x3000, 0xFEFF)),
    ]
    fragments = [
        *spaces,
        "the",
        "'s",
        "'",
        "ll",
        "12",
        "!?",
        "é",
        "漢字",
        "🙂",
        "<|endoftext|>",
        "<s>",
        "\0",
        "x" * 80,
    ]
    rng = Random(0)
    reference_counter = make_reference_token_counter(name)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    counter = TokenizerFile.load(name).counter()
    assert counter(texts[:2000]) + counter(texts[2000:]) == [
        reference_counter(text) for text in texts
    ]


def test_token_counts_query_covers_every_document(spark, small_dir):
    reference_counter = make_reference_token_counter(BYTE_BPE)
    texts = collect_tuples(
        Corpus(spark, small_dir).table("documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 1024,
        )
        for doc_id, text in texts
    ]
    result_df = queries.token_counts(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert (
        collect_tuples(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = TokenizerFile.load(BYTE_BPE)
    reference_counter = make_reference_token_counter(BYTE_BPE)
    for texts, expected_cache_size in (
        (["one two"] * 300 + ["three"], 2),
        (["three", "four five six"], 3),
        (["one two"], 3),
    ):
        counts_df = count_tokens(documents(spark, *texts), tokenizer, str(tmp_path))
        assert collect_tuples(counts_df, "doc_id", "n_tokens") == list(
            enumerate(map(reference_counter, texts))
        )
        assert spark.read.parquet(str(tmp_path)).count() == expected_cache_size


def test_cached_counts_are_scoped_to_tokenizer(spark, tmp_path):
    tokenizer = TokenizerFile.load(BYTE_BPE)
    other_tokenizer_name = "piece_bpe_32k.model"
    docs_df = documents(spark, generate_text(9))
    # Seed the cache with a fake count, duplicated to simulate a retried append.
    fake_entry_df = docs_df.select(
        unhex(sha2("text", 256)).alias("digest"),
        lit(777).cast("bigint").alias("n_tokens"),
    )
    TokenCountCache(spark, str(tmp_path), tokenizer).append(
        fake_entry_df.union(fake_entry_df)
    )
    assert collect_tuples(
        count_tokens(docs_df, tokenizer, str(tmp_path)), "n_tokens"
    ) == [(777,)]
    other_counts_df = count_tokens(
        docs_df, TokenizerFile.load(other_tokenizer_name), str(tmp_path)
    )
    assert collect_tuples(other_counts_df, "n_tokens") == [
        (make_reference_token_counter(other_tokenizer_name)(generate_text(9)),)
    ]


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, tmp_path):
    docs_df = documents(spark, "a\r\nb", "a\nb", None, "")
    tokenizer = TokenizerFile.load(BYTE_BPE)
    counts_df = count_tokens(
        docs_df, tokenizer, str(tmp_path), lambda text: replace(text, lit("\r"))
    )
    assert collect_tuples(counts_df, "n_tokens") == [(0,), (0,), (3,), (3,)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_handles_empty_input_and_edge_case_rows(odd_documents, no_documents, tmp_path):
    tokenizer = TokenizerFile.load(BYTE_BPE)
    reference_counter = make_reference_token_counter(BYTE_BPE)
    assert count_tokens(no_documents, tokenizer, str(tmp_path)).isEmpty()
    counts_df = count_tokens(odd_documents, tokenizer, str(tmp_path))
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [
        (row[0], reference_counter(row[1])) for row in EDGE_CASE_ROWS
    ]


def test_invalid_utf8_is_repaired_before_counting(spark, tmp_path):
    # Synthetic input: 0xFF is not valid in UTF-8.
    docs_df = spark.sql("SELECT id AS doc_id, string(X'61FF') AS text FROM range(1)")
    assert collect_tuples(
        count_tokens(docs_df, TokenizerFile.load(BYTE_BPE), str(tmp_path)), "n_bytes"
    ) == [(4,)]
