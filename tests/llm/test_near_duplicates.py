"""Tests that signatures estimate similarity and near-duplicate clusters match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.llm.probminhash import (
    SimilarityBounds,
    probability_jaccard,
    shingle_bag,
    compute_signatures,
)
from tests.llm.builders import documents, generate_text, collect_tuples, words

SMALL_BLOCKS = SimilaritySettings(block_load=12_000)


def shingles(text, width=5):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    )


def reference_probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pairs.items()
        )
        for (xi, yi), count_i in weight_pairs.items()
        if xi and yi
    )


def cluster_by_brute_force(texts):
    bags, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and bags[i].keys() & bags[j].keys():
            if reference_probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def make_variant(original, num_edits, seed):
    rng, tokens = Random(seed), list(original)
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"new{rng.getrandbits(40)}"
    return tokens


def generate_weighted_texts(count):
    rng = Random(1)
    return [
        " ".join(rng.choices("abcdefghij", range(1, 11), k=rng.choice([1, 8, 300])))
        for _ in range(count)
    ]


def test_probability_jaccard_matches_reference_and_respects_upper_bound():
    texts = generate_weighted_texts(30)
    bags = [shingle_bag(text, 1) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(bags[i], bags[j])
        assert exact == pytest.approx(
            reference_probability_jaccard(shingles(texts[i], 1), shingles(texts[j], 1))
        )
        assert SimilarityBounds(bags).bounds(i, j)[0] >= exact - 1e-9


def test_signature_collision_rate_approximates_probability_jaccard():
    bags = [
        shingle_bag(text, 1)
        for text in [*generate_weighted_texts(12), "a " * 50 + "b", "a " + "b " * 50]
    ]
    signatures = compute_signatures(bags, 4096)
    for i, j in combinations(range(len(bags)), 2):
        exact = probability_jaccard(bags[i], bags[j])
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            exact, abs=0.035
        )


def test_signature_is_independent_of_other_texts_in_chunk():
    bags = [
        shingle_bag(generate_text(length, length), 5) for length in (0, 7, 90, 4000)
    ]
    assert (
        compute_signatures(bags, 125)
        == np.vstack([compute_signatures([bag], 125) for bag in bags])
    ).all()


def test_clustering_respects_threshold_and_shingle_weights(spark):
    original = words(44)
    repeated_phrase = " ".join(words(5, "refrain"))
    long_text = f"{generate_text(200, 'song')} {repeated_phrase} {repeated_phrase}"
    extended = [
        " ".join(tokens)
        for tokens in (original, original + words(10, 1), words(11, 2) + original)
    ]
    texts = [
        *extended,
        long_text,
        long_text + f" {repeated_phrase}" * 60,
        " \n".join(original).upper(),
    ]
    clusters_df = near_duplicate_classes(documents(spark, *texts))
    assert collect_tuples(clusters_df, "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_oversized_buckets_miss_no_duplicates(spark, texts_sent):
    base, chain = words(150), [words(150, "chain")]
    variants = [make_variant(base, seed % 7, seed) for seed in range(70)]
    near_copies = [make_variant(text, 1, -seed) for seed, text in enumerate(variants)]
    for seed in range(25):
        chain.append(make_variant(chain[-1], 2, seed))
    texts = [
        " ".join(tokens)
        for tokens in (
            *near_copies,
            *variants,
            *chain,
            *(base + words(60, seed) for seed in range(30)),
        )
    ]
    clusters_df = near_duplicate_classes(documents(spark, *texts), SMALL_BLOCKS)
    assert collect_tuples(clusters_df, "doc_id", "class_id") == cluster_by_brute_force(
        texts
    )
    assert texts_sent[1] > 0


def test_finds_duplicate_pairs_split_across_blocks(spark):
    """With one single-row band, most texts share a bucket and no duplicate pair has a second bucket to match in."""
    variants = [words(200, "passage") + words(30, seed) for seed in range(60)]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *(text + ["more"] for text in variants))
    ]
    single_block, multi_block = (
        SimilaritySettings(bands=1, rows_per_band=1, block_load=load)
        for load in (10**6, 12_000)
    )
    expected = collect_tuples(
        near_duplicate_classes(documents(spark, *texts), single_block)
    )
    assert (
        collect_tuples(near_duplicate_classes(documents(spark, *texts), multi_block))
        == expected
    )
    assert 60 <= len({class_id for _, class_id, _ in expected}) < 63


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts sent to tasks in each verification step."""
    counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(members_df, *args):
        counts.append(members_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0])
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    return counts


def test_verifies_variants_about_once_and_skips_exact_duplicates(spark, texts_sent):
    base = words(150)
    texts = [
        " ".join(tokens)
        for tokens in (
            *(make_variant(base, 3, seed) for seed in range(300)),
            *[base] * 300,
        )
    ]
    assert (
        collect_tuples(
            near_duplicate_classes(documents(spark, *texts), SMALL_BLOCKS), "class_id"
        )
        == [(0,)] * 600
    )
    assert sum(texts_sent) < 350


@pytest.mark.parametrize("own_words", [40, 20])
def test_texts_sharing_only_a_passage_are_not_compared_across_blocks(
    spark, texts_sent, own_words
):
    texts = [
        f"{generate_text(120, 'passage')} {generate_text(own_words, seed)}"
        for seed in range(300)
    ]
    clusters_df = near_duplicate_classes(documents(spark, *texts), SMALL_BLOCKS)
    assert collect_tuples(clusters_df, "class_id") == [
        (doc_id,) for doc_id in range(300)
    ]
    assert texts_sent[0] < 1.5 * len(texts) and texts_sent[1] == 0


def test_shingle_counts_of_shared_passage_are_pre_aggregated(spark):
    texts = [
        f"{generate_text(120, 'passage')} {generate_text(10, seed)}"
        for seed in range(600)
    ]
    docs_df = documents(spark, *texts).select("doc_id", "text")
    members_df = docs_df.selectExpr(
        "doc_id", "0L AS home", "explode(array(0L, 1L)) AS anchor"
    )
    counts_df = near_duplicates._shingle_tallies(
        members_df, docs_df, SimilaritySettings()
    )
    assert counts_df.count() < len(texts) / 10
    counts_pdf = counts_df.selectExpr(
        "inline(arrays_zip(shingle, holders, doc_id, share))"
    ).toPandas()

    bags = [shingles(text) for text in texts]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    assert len(counts_pdf) < 1.5 * len(doc_freq)
    assert sorted(counts_pdf.groupby("shingle").holders.sum()) == sorted(
        doc_freq.values()
    )
    unique_pdf = counts_pdf[counts_pdf.groupby("shingle").holders.transform("sum") == 1]
    expected = [
        sum(count for shingle, count in bag.items() if doc_freq[shingle] == 1)
        / bag.total()
        for bag in bags
    ]
    assert list(unique_pdf.groupby("doc_id").share.sum()) == pytest.approx(expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_unique_shares_are_exact_across_chunks_without_a_row_per_shingle(
    spark, configure, monkeypatch, partitions
):
    """Texts 300 apart share a prefix, the last text has no unique shingles, and repeated passages get more weight."""
    configure("spark.sql.shuffle.partitions", partitions)
    passage = generate_text(60, "passage")
    prefixes = [generate_text(9, f"opening{seed % 300}") for seed in range(600)]
    texts = [
        f"{prefix} {passage}" + f" {generate_text(90, seed)}" * (1 + seed % 2)
        for seed, prefix in enumerate(prefixes)
    ]
    bags = [shingles(text) for text in (*texts, passage)]
    docs_df = documents(spark, *texts, passage).select("doc_id", "text")
    members_df = docs_df.selectExpr(
        "doc_id", "1160L AS load", "0L AS home", "explode(array(0L, 1L)) AS anchor"
    )
    rows = []
    count_shingles = near_duplicates._shingle_tallies

    def record_shingle_counts(*args):
        rows.extend(count_shingles(*args).select("range", "shingle").collect())
        return count_shingles(*args)

    monkeypatch.setattr(near_duplicates, "_shingle_tallies", record_shingle_counts)
    actual = dict(
        near_duplicates._unique_shingle_shares(
            members_df, docs_df, SimilaritySettings(block_load=1000)
        ).collect()
    )

    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    expected = [
        sum(count for shingle, count in bag.items() if doc_freq[shingle] == 1)
        / bag.total()
        for bag in bags
    ]
    assert [actual.get(doc_id, 0) for doc_id in range(len(bags))] == pytest.approx(
        expected, abs=1e-12
    )
    assert len(rows) < len(doc_freq) / 20
    assert (
        max(
            Counter(
                range_id for range_id, range_shingles in rows for _ in range_shingles
            ).values()
        )
        < 4000
    )


def test_query_matches_brute_force_clustering(spark, small_dir):
    texts = [
        text
        for _, text in collect_tuples(
            Corpus(spark, small_dir).table("documents"), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, label, doc_id == label)
        for doc_id, label in cluster_by_brute_force(texts)
    ]
    assert collect_tuples(queries.near_duplicates(spark, small_dir)) == expected


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_documents, no_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert (
        deduplicated_df.columns == odd_documents.columns
        and deduplicated_df.exceptAll(odd_documents).isEmpty()
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (7,),
    ]
    assert drop_near_duplicates(no_documents).isEmpty()
