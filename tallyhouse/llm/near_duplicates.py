"""Near-duplicate clustering: connected components of texts whose weighted shingle similarity meets a threshold.

1. A single scan computes each text's digest and ProbMinHash LSH band keys. Exact duplicates are merged by digest.
2. Texts that share a bucket are candidates. Candidate pairs are never materialized: each bucket is assigned to its
   most central text, its *anchor*, and all buckets with the same anchor form a *group*.
3. Groups are split into blocks of bounded size, each including the anchor. A task verifies a block's candidates
   exactly and emits at most one edge per text, and the edges are merged into components. A text in *oversized* groups,
   which span several blocks, is sent only to the largest, its primary group (``home``). This resolves all other
   groups, as well as any number of variants of one original at one comparison each.
4. If a group with such texts still spans several components, members outside its largest component are compared with
   the rest of the group, block against block. Pairs are pruned only when they have too much unique content to be
   similar, so no candidate pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallyhouse.functions.numbers import sum_columns
from tallyhouse.llm.columns import body
from tallyhouse.llm.probminhash import (
    ROUNDING_TOLERANCE,
    ShingleBag,
    SimilarityBounds,
    band_keys,
    probability_jaccard,
    shingle_bag,
)
from tallyhouse.llm.tasks import map_chunks, text_chunks
from tallyhouse.operators.identity import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

# Fixed per-text overhead, in shingles, counted towards the block size. It bounds the number of texts per block.
_TEXT_LOAD = 1000
# Bit flags for a member's kind. Two members need no comparison if they share a flag.
_TIED, _PERIPHERAL, _KINDS = 1, 2, 4
# Approximate maximum size of a hash range, in blocks. A task counts the shingles of one range at a time.
_BLOCKS_PER_RANGE = 4
# Array columns of the partial shingle counts and their element types. Each array has one element per shingle.
_TALLY_LISTS = {
    "shingle": "bigint",
    "holders": "bigint",
    "doc_id": "bigint",
    "share": "double",
    "claim": "double",
}


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is 1 in 20,000. ``block_load`` is
    the block size in shingles; it only affects how the work is distributed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    block_load: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.bands < 64:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and there must be 1 to 63 bands"
            )

    def sketch(self, texts: list[str]) -> list[tuple]:
        """Return each text's shingle-count digest, load and LSH bucket keys."""
        bags = [shingle_bag(text, self.shingle_words) for text in texts]
        return [
            (
                xxh3_128_digest(bag.shingles.tobytes() + bag.counts.tobytes()),
                len(bag.shingles) + _TEXT_LOAD,
                keys,
            )
            for bag, keys in zip(bags, band_keys(bags, self.bands, self.rows_per_band))
        ]

    def tally(
        self, batches: Iterator[pa.RecordBatch], ranges: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield shingle counts for each chunk of texts, with at most one row for each of the ``ranges`` hash ranges."""
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for chunk in text_chunks(batch["text"]):
                bags = [shingle_bag(text, self.shingle_words) for text in chunk]
                yield _count_chunk_shingles(
                    np.fromiter(doc_ids, np.int64, len(bags)), bags, ranges
                )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates and return label pairs that form a spanning forest of the matches.

        Texts with the same label are already connected. Texts are candidates if their ``bands`` bitmasks overlap.
        In a tile with two sides, only texts on opposite sides are compared.
        """
        tile = tile.sort_by(
            [
                ("side", "ascending"),
                ("is_anchor", "descending"),
                ("doc_id", "ascending"),
            ]
        )
        bags = [shingle_bag(text.as_py(), self.shingle_words) for text in tile["text"]]
        bands = tile["bands"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        n_probes = tile["side"].to_pylist().count(0)
        prefilter = SimilarityBounds(bags)
        cutoff = self.threshold - ROUNDING_TOLERANCE
        edges = []
        for probe in range(n_probes):
            start = probe + 1 if n_probes == len(bags) else n_probes
            is_candidate = (bands[start:] & bands[probe] != 0) & (
                labels[start:] != labels[probe]
            )
            if is_candidate.any():
                for other in start + np.flatnonzero(
                    is_candidate & (prefilter.bounds(probe, start) >= cutoff)
                ):
                    if (
                        labels[other] != labels[probe]
                        and probability_jaccard(bags[probe], bags[other]) >= cutoff
                    ):
                        edges.append((labels[probe], labels[other]))
                        labels[labels == labels[other]] = labels[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the lowest id among its exact and near duplicates, and ``n_rows``.

    Case and whitespace are normalized. Texts shorter than a shingle match only exact duplicates, and all null, empty
    and blank texts are duplicates of each other. Rows with the same id are treated as one document. Rows with a null
    id are not clustered: together they produce one row with a null ``class_id``.
    """
    texts = documents.select("doc_id", body().alias("text"))
    sketch = map_chunks(
        col("text"),
        lambda: similarity.sketch,
        "digest binary, load bigint, buckets array<bigint>",
    )
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.materialize(
            texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        exact_dups = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), count("doc_id").alias("copies")
        )
        exact_dups = workspace.materialize(
            exact_dups.filter("copies > 1").drop("copies")
        )
        sketches = lookup_join(sketches, exact_dups, ["digest"], "left").withColumn(
            "original", when(isnotnull("doc_id"), coalesce("original", "doc_id"))
        )

        members = _candidate_groups(sketches.filter("doc_id = original"), workspace)
        candidate_ids = workspace.materialize(members.select("doc_id").distinct())
        candidates = workspace.materialize(
            lookup_join(texts, candidate_ids, ["doc_id"])
        )
        components = _verified_components(members, candidates, similarity, workspace)

        class_ids = workspace.materialize(
            components.groupBy("component").agg(F.min("node").alias("class_id"))
        )
        mapping = lookup_join(components, class_ids, ["component"]).select(
            col("node").alias("original"), "class_id"
        )
        classes = (
            lookup_join(
                sketches.select("doc_id", "original"),
                workspace.materialize(mapping),
                ["original"],
                "left",
            )
            .groupBy("doc_id")
            .agg(
                F.min(coalesce("class_id", "original")).alias("class_id"),
                count("*").alias("n_rows"),
            )
        )
        return materialize(classes, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate class, preserving all columns.

    Rows with the same id are deduplicated. Rows with a null id belong to no class, so they are all kept.
    """
    classes = near_duplicate_classes(documents, similarity)
    duplicate_ids = classes.filter("doc_id != class_id OR n_rows > 1").select("doc_id")
    deduped = lookup_join(documents, duplicate_ids, ["doc_id"], "anti")
    multi_row_ids = classes.filter("doc_id = class_id AND n_rows > 1").select("doc_id")
    if not multi_row_ids.isEmpty():
        deduped = deduped.unionByName(
            lookup_join(documents, multi_row_ids, ["doc_id"]).dropDuplicates(["doc_id"])
        )
    return deduped.to(documents.schema)


def _candidate_groups(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per ``anchor`` and ``doc_id``, with the text's ``load`` and a bitmask of their shared ``bands``."""
    entries = sketches.select(
        "doc_id", "load", posexplode("buckets").alias("band", "bucket")
    )
    bucket_sizes = workspace.materialize(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    collisions = workspace.materialize(lookup_join(entries, bucket_sizes, ["bucket"]))
    # An original is in the largest bucket of every band, while each of its variants hashes elsewhere in some bands.
    anchors = (
        collisions.groupBy("doc_id")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .select("doc_id", "company", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(min_by("doc_id", struct(-col("company"), "doc_id")).alias("anchor"))
    )
    return workspace.materialize(
        lookup_join(collisions, workspace.materialize(anchors), ["bucket"])
        .groupBy("anchor", "doc_id")
        .agg(
            F.max("load").alias("load"),
            expr("bit_or(shiftleft(1L, band))").alias("bands"),
        )
    )


def _verified_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components (``node``, ``component``) of the candidate pairs that meet the threshold."""
    oversized = (
        members.groupBy("anchor")
        .agg(F.sum("load").alias("size"))
        .filter(col("size") > similarity.block_load)
    )
    in_oversized = lookup_join(members, workspace.materialize(oversized), ["anchor"])
    primary_groups = in_oversized.groupBy("doc_id").agg(
        max_by("anchor", struct("size", "anchor")).alias("home")
    )
    members = workspace.materialize(members.join(primary_groups, "doc_id", "left"))
    edges = workspace.materialize(
        _verify(_intra_block_tiles(members, similarity, workspace), texts, similarity)
    )
    components = connected_components(edges)

    labelled = members.join(components, col("doc_id") == col("node"), "left")
    labelled = labelled.select(
        *members.columns, coalesce("component", "doc_id").alias("label")
    )
    unresolved = workspace.materialize(
        labelled.groupBy("anchor", "label")
        .agg(count("*").alias("size"), count("home").alias("crowded"))
        .groupBy("anchor")
        .agg(
            max_by("label", struct("size", "label")).alias("core"),
            count("*").alias("labels"),
            *sum_columns("crowded"),
        )
        .filter("labels > 1 AND crowded > 0")
    )
    if unresolved.isEmpty():
        return components
    remaining = workspace.materialize(
        lookup_join(labelled, unresolved, ["anchor"], sample=members)
    )
    remaining = workspace.materialize(_classify_members(remaining, texts, similarity))
    edges = workspace.materialize(
        _verify(_cross_block_tiles(remaining, similarity, workspace), texts, similarity)
    )
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _intra_block_tiles(
    members: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Assign members to single-block tiles, skipping those with a different primary group.

    The anchor is replicated to every tile of its group.
    """
    is_anchor = col("doc_id") == col("anchor")
    eligible = members.filter(is_anchor | expr("home IS NULL OR home = anchor"))
    counts = (
        eligible.groupBy("anchor")
        .agg(_block_count(~is_anchor, similarity).alias("blocks"))
        .filter("blocks > 0")
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    tiles = transform(
        when(is_anchor, all_blocks).otherwise(assigned_block),
        lambda block: _tile_key(block, block),
    )
    with_counts = lookup_join(eligible, workspace.materialize(counts), ["anchor"])
    return with_counts.withColumns({"label": col("doc_id"), "tiles": tiles})


def _classify_members(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Prune members that cannot match and add ``kind`` flags. Members of the group's ``core`` component are ``_TIED``.

    A text's uniqueness ratio is the weight of the shingles that no other member has, divided by its remaining weight.
    The similarity of two texts is at most 1 / (1 + the sum of their ratios). A text whose ratio alone exceeds the
    allowed sum therefore has no match, and one that exceeds half of it is ``_PERIPHERAL``: it cannot match another
    peripheral text. This avoids quadratic cost when millions of texts quote one passage or fill in one template.
    """

    def uniqueness_exceeds(ratio: float) -> Column:
        return zeroifnull("unique_share") > ratio / (1 + ratio) + ROUNDING_TOLERANCE

    max_ratio = 1 / similarity.threshold - 1
    in_core = (col("label") == col("core")).cast("int")
    is_peripheral = uniqueness_exceeds(max_ratio / 2).cast("int")
    scored = members.join(
        _unique_shingle_shares(members, texts, similarity), "doc_id", "left"
    )
    return scored.filter(~uniqueness_exceeds(max_ratio)).withColumn(
        "kind", _TIED * in_core + _PERIPHERAL * is_peripheral
    )


def _unique_shingle_shares(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute ``unique_share``, the fraction of each text's weight in shingles that no other member has.

    Texts with no unique shingles may be omitted. Each text starts with the weight that is unique within its chunk,
    and shingles that also occur in another chunk are subtracted. Only those need a row each; globally unique shingles,
    which are most of an oversized group's distinct shingles, need none.
    """
    total_shingles = (
        members.dropDuplicates(["doc_id"])
        .agg(F.sum(col("load") - _TEXT_LOAD))
        .first()[0]
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    ranges = max(
        parallelism, total_shingles // (_BLOCKS_PER_RANGE * similarity.block_load) + 1
    )
    return (
        _shingle_tallies(members, texts, similarity, ranges)
        .groupBy("range")
        .applyInArrow(_merge_unique_shares, "doc_id bigint, share double")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("unique_share"))
    )


def _shingle_tallies(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    ranges: int = 1,
) -> DataFrame:
    """Compute partial document frequencies (``holders``) per shingle, counting each text once across all groups.

    The texts of a group are co-located, so their shared shingles are emitted once per chunk rather than once per text.
    """
    groups = members.groupBy("doc_id").agg(
        F.min(coalesce("home", "anchor")).alias("anchor")
    )
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _TALLY_LISTS.items()
    )
    return (
        texts.join(groups, "doc_id")
        .repartitionByRange("anchor", "doc_id")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: similarity.tally(batches, ranges),
            f"range bigint, {array_fields}",
        )
    )


def _count_chunk_shingles(
    doc_ids: np.ndarray, bags: list[ShingleBag], ranges: int
) -> pa.RecordBatch:
    """List each distinct shingle by hash ``range``, with its document frequency, first text and weight in that text.

    One shingle per text also stores its ``claim``: the fraction of the text's weight that is unique within the chunk.
    """
    all_shingles = np.concatenate([bag.shingles for bag in bags])
    shingles, first_idx, doc_freqs = np.unique(
        all_shingles, return_index=True, return_counts=True
    )
    first_doc_ids = np.repeat(doc_ids, [len(bag.shingles) for bag in bags])[first_idx]
    shares = np.concatenate([bag.counts / bag.counts.sum() for bag in bags])[first_idx]
    _, first_per_doc, doc_idx = np.unique(
        first_doc_ids, return_index=True, return_inverse=True
    )
    unique_shares = np.zeros(len(shingles))
    unique_shares[first_per_doc] = np.bincount(doc_idx, shares * (doc_freqs == 1))

    shift = np.uint64(32)
    range_ids, starts = np.unique(
        (shingles >> shift) * np.uint64(ranges) >> shift, return_index=True
    )
    offsets = pa.array(np.append(starts, len(shingles)), pa.int32())
    columns = shingles.view(np.int64), doc_freqs, first_doc_ids, shares, unique_shares
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.record_batch(
        [range_ids.view(np.int64), *list_arrays], ["range", *_TALLY_LISTS]
    )


def _merge_unique_shares(tallies: pa.Table) -> pa.Table:
    """For one hash range, return each text's chunk-local unique share minus its shingles also seen in other chunks."""
    shingles, doc_freqs, doc_ids, shares, unique_shares = (
        pc.list_flatten(tallies[name]).to_numpy() for name in _TALLY_LISTS
    )
    _, shingle_idx, chunk_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    deltas = unique_shares - shares * (
        (doc_freqs == 1) & (chunk_counts[shingle_idx] > 1)
    )
    distinct_ids, doc_idx = np.unique(doc_ids[deltas != 0], return_inverse=True)
    return pa.table(
        {
            "doc_id": distinct_ids,
            "share": np.bincount(doc_idx, deltas[deltas != 0]).astype(float),
        }
    )


def _cross_block_tiles(
    members: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Assign tiles that cover every pair of group members whose ``kind`` flags still allow a new edge.

    Each kind has its own blocks: kind k uses block ids k, k + 4, k + 8 and so on.
    """
    kind, blocks = col("kind"), col("blocks")
    blocks_per_kind = array(
        *(_block_count(kind == k, similarity) for k in range(_KINDS))
    )
    counts = workspace.materialize(
        members.groupBy("anchor").agg(blocks_per_kind.alias("blocks"))
    )

    def get_paired_blocks(other_kind: int) -> Column:
        block_ids = sequence(
            lit(other_kind), _KINDS * blocks[other_kind] - 1, lit(_KINDS)
        )
        return when(
            (kind.bitwiseAND(other_kind) == 0) & (blocks[other_kind] > 0), block_ids
        ).otherwise(array())

    block = _KINDS * _assign_block(blocks[kind]) + kind
    paired_blocks = concat(*map(get_paired_blocks, range(_KINDS)))
    tiles = transform(paired_blocks, lambda other_block: _tile_key(block, other_block))
    return lookup_join(members, counts, ["anchor"]).withColumn("tiles", tiles)


def _verify(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replicate each member's text to its ``tiles`` and return the verified edges within each tile."""
    # Range partitioning balances texts across tasks. The partition count is fixed, since a tile costs far more to
    # process than its size in bytes suggests.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.join(texts, "doc_id")
        .select("anchor", "doc_id", "bands", "label", "text", inline("tiles"))
        .withColumn("is_anchor", col("doc_id") == col("anchor"))
        .repartitionByRange(num_partitions, "anchor", "low", "high")
        .groupBy("anchor", "low", "high")
        .applyInArrow(lambda tile: similarity.verify(tile), "one bigint, other bigint")
    )


def _block_count(condition: Column, similarity: SimilaritySettings) -> Column:
    """Count the blocks needed for members matching ``condition``. A text is never split, so it needs at most one."""
    load = when(condition, least("load", lit(similarity.block_load))).otherwise(0)
    return ceil(F.sum(load) / similarity.block_load)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _tile_key(block: Column, other_block: Column) -> Column:
    low = least(block, other_block)
    high = greatest(block, other_block)
    return struct(
        low.alias("low"),
        high.alias("high"),
        (block > other_block).cast("int").alias("side"),
    )
