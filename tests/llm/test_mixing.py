"""Tests that source targets, quotas and mixed text match a sequential reference implementation."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.mixing import MixSettings, plan_mix, write_shards
from tests.comparison import get_physical_plan
from tests.llm.builders import EDGE_CASE_ROWS, generate_text, table, collect_tuples

SETTINGS = MixSettings(max_block_words=16, min_source_blocks=1, blocks_per_shard=25)
WEIGHTS = {"hot": 1, "scarce": 9, "plain": 3, None: 3}
SOURCES = ["hot"] * 12 + ["plain"] * 3 + [None] * 3 + ["scarce", "unwanted"]
ROWS = [
    (doc_id, generate_text(doc_id * 7 % 45, doc_id), "en", SOURCES[doc_id % 20])
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(table(spark, "documents", ROWS), WEIGHTS, SETTINGS)


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    return dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0])))


def compute_expected_targets(sizes, weights):
    """Allocate words by weight, capping each source at 3x its size and redistributing until none exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_near_targets(usage_df, rows, weights, tolerance):
    sizes = compute_source_sizes(rows)
    totals_df = usage_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max(expr("taken - 3 * size"))
    )
    targets = compute_expected_targets(
        sizes, weights or dict(zip(sizes, cycle((5, 2, 1))))
    )
    totals = totals_df.collect()
    assert {source: size for source, size, *_ in totals} == sizes
    for source, _, target, sampled_words, excess in totals:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_words - target) <= tolerance
            and excess <= 0
        )


def test_each_source_meets_its_target(mix):
    assert_near_targets(mix.usage(), ROWS, WEIGHTS, tolerance=16)


def test_quotas_match_sainte_lague_apportionment(mix):
    sizes = compute_source_sizes(ROWS)
    allocated = Counter()
    expected = Counter()
    targets = dict(mix.usage().select("source", "target").distinct().collect())
    for block_index in range(round(sum(sizes.values()) / 16)):
        eligible_sources = [
            source
            for source, size in sizes.items()
            if allocated[source] < 3 * size // 16
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        expected[block_index // 25, selected_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    } == expected


def test_blocks_are_full_and_match_document_text(spark, mix):
    blocks = defaultdict(list)
    sampled_words = Counter()
    usage_counts = Counter()
    for segment in (
        mix.texts(table(spark, "documents", ROWS), "source")
        .orderBy("word_in_block")
        .collect()
    ):
        _, text, _, source = ROWS[segment.doc_id]
        assert (
            segment.text.split()
            == text.split()[segment.first_word :][: segment.n_words]
            and segment.source == source
        )
        assert segment.word_in_block == len(blocks[segment.shard, segment.slot])
        blocks[segment.shard, segment.slot] += segment.text.split()
        sampled_words[segment.doc_id] += segment.n_words
        usage_counts.update(
            (source, segment.doc_id, segment.first_word + offset)
            for offset in range(segment.n_words)
        )
    assert {len(block) for block in blocks.values()} == {16}
    assert sampled_words == dict(
        collect_tuples(mix.usage().where("taken > 0"), "doc_id", "taken")
    )
    assert {
        count for (source, *_), count in usage_counts.items() if source == "hot"
    } == {1}
    assert (
        sum(source == "plain" for source, *_ in usage_counts)
        == compute_source_sizes(ROWS)["plain"]
    )


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_shuffled_once(spark, mix):
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        get_physical_plan(mix.texts(table(spark, "documents", ROWS))),
    )
    assert (
        sum(bool(re.search("(text|first)#", exchange)) for exchange in exchanges) == 1
    ), exchanges


def test_writes_one_file_per_shard_sorted_by_slot(spark, mix, tmp_path):
    write_shards(mix.texts(table(spark, "documents", ROWS)), str(tmp_path / "mix"))
    [shard_path] = (tmp_path / "mix" / "shard=0").glob("*.parquet")
    segments = pq.read_table(shard_path).to_pydict()
    assert (
        segments["slot"] == sorted(segments["slot"])
        and sum(segments["n_words"]) == 25 * 16
    )


@pytest.mark.usefixtures("as_if_large")
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    reordered_df = table(spark, "documents", ROWS[::-1]).repartition(3)
    assert collect_tuples(
        plan_mix(reordered_df, WEIGHTS, SETTINGS).usage()
    ) == collect_tuples(mix.usage())
    assert collect_tuples(
        plan_mix(reordered_df, WEIGHTS, replace(SETTINGS, seed=1)).usage()
    ) != collect_tuples(mix.usage())


def test_query_cycles_through_weights_without_python_udfs(
    spark, medium_dir, written_plans
):
    rows = collect_tuples(Corpus(spark, medium_dir).table("documents"))
    usage_df = queries.source_mix(spark, medium_dir)
    assert [dtype for _, dtype in usage_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert collect_tuples(usage_df, "doc_id", "size") == [
        (doc_id, len(text.split())) for doc_id, text, *_ in rows
    ]
    assert_near_targets(
        usage_df, rows, None, tolerance=usage_df.agg(F.min("target")).first()[0] / 100
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        " ".join([*written_plans, get_physical_plan(usage_df)]),
    )


def test_block_size_shrinks_for_small_source_down_to_lower_bound():
    sizes = [
        MixSettings().block_words(*word_counts)
        for word_counts in ((1e6, 5e4), (1e6, 3), (1e13, 3), (1e13, 1e12), (0, 0))
    ]
    assert sizes == [500, 10, 2048, 2048, 1]


def test_sources_smaller_than_block_meet_targets_without_oversampling_large_source(
    spark,
):
    sizes = {"large": 400_000, "over a block": 1300} | {
        f"small {i}": 600 - 7 * i for i in range(80)
    }
    rows = [
        (doc_id, generate_text(size, doc_id), "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    # A low enough_blocks setting gives the same block size as a multi-gigabyte corpus.
    mix = plan_mix(
        table(spark, "documents", rows),
        (5, 2, 1),
        MixSettings(enough_blocks=100, blocks_per_shard=50),
    )
    sampled_words = dict(collect_tuples(mix.usage(), "source", "taken"))
    small_targets = {
        source: 3 * size for source, size in sizes.items() if source != "large"
    }
    assert mix.block_words == 2048
    assert sampled_words == small_targets | {
        "large": pytest.approx(
            sum(sizes.values()) - sum(small_targets.values()), abs=1024
        )
    }
    large_quotas = collect_tuples(
        mix.quotas().where("source = 'large' AND shard < 4"), "blocks"
    )
    assert len(large_quotas) == 4 and all(
        25 <= blocks <= 42 for (blocks,) in large_quotas
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_target_ends_in_one_partial_block_with_correct_text(spark):
    docs_df = table(spark, "documents", ROWS)
    mix = plan_mix(
        docs_df, WEIGHTS, replace(SETTINGS, min_source_blocks=100, enough_blocks=1)
    )
    block_sizes = defaultdict(Counter)
    usage_counts = defaultdict(Counter)
    for segment in (
        mix.texts(docs_df, "source").orderBy("shard", "slot", "word_in_block").collect()
    ):
        block_index = 25 * segment.shard + segment.slot
        assert (
            segment.text.split()
            == ROWS[segment.doc_id][1].split()[segment.first_word :][: segment.n_words]
        )
        assert segment.word_in_block == block_sizes[segment.source][block_index]
        block_sizes[segment.source][block_index] += segment.n_words
        usage_counts[segment.source].update(
            (segment.doc_id, segment.first_word + offset)
            for offset in range(segment.n_words)
        )
    sizes = compute_source_sizes(ROWS)
    block_indices = sorted(
        block_index for blocks in block_sizes.values() for block_index in blocks
    )
    assert block_indices == list(range(len(block_indices)))
    for source, target in compute_expected_targets(sizes, WEIGHTS).items():
        full_blocks, remainder = divmod(round(target), 16)
        assert list(block_sizes[source].values()) == [16] * full_blocks + [
            remainder
        ] * bool(remainder)
        assert len(usage_counts[source]) == min(round(target), sizes[source])


def test_mixes_edge_case_rows(odd_documents):
    mix = plan_mix(odd_documents, (5, 2, 1), replace(SETTINGS, max_block_words=50))
    assert collect_tuples(mix.usage(), "doc_id", "size") == [
        (row[0], len((row[1] or "").split())) for row in EDGE_CASE_ROWS
    ]
    assert_near_targets(mix.usage(), EDGE_CASE_ROWS, None, tolerance=100)
    mixed_words = sum(
        len(segment.text.split()) for segment in mix.texts(odd_documents).collect()
    )
    assert mixed_words == mix.usage().agg(F.sum("taken")).first()[0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[1:4]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(table(spark, "documents", rows), (5, 2, 1))
    assert collect_tuples(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
