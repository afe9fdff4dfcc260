"""Mix data sources by target weight into shards that each preserve the target proportions.

1. Convert the weights to a target word count per source, capped by the maximum number of passes over it.
2. Concatenate each source's documents in seeded order, once per allowed pass, and split them into fixed-size blocks.
3. Apply Sainte-Lague apportionment: a source's blocks get the quotients target/1, target/3, target/5, ..., and slots
   are allocated to the highest quotients. Consecutive slots form a shard, which gives integer quotas per shard.
4. Fill each source's slots with its blocks in seeded order, exhausting one pass before starting the next.

Full blocks are too coarse for a target of a few blocks or less. Such a source is truncated to its exact target, with
the remainder as a final partial block. Its blocks are guaranteed a slot, and their quotients only determine which.

Only built-in functions are used, and only sizes are shuffled until the text is requested. Rankings of documents,
quotients and blocks are partitioned into slices, so a source can be of any size; only the list of sources is ranked
in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import NON_SPACE, SPACE, body, let, word_count
from tallyhouse.operators.running import running_sum, with_running_measures
from tallyhouse.operators.skew import Slices, lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

# A mapping by source name (missing sources get 0), or a sequence cycled over sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SLICE_BITS = 10
_BLOCKS_PER_ROW = 4096


@dataclass(frozen=True)
class MixSettings:
    """Size, repetition and sharding settings for a mix.

    The mix contains ``share`` times the corpus word count and uses no word more than ``max_passes`` times. The block
    size starts at ``max_block_words`` and is reduced until the mix fills a shard and the smallest target spans
    ``min_source_blocks`` blocks. It is not reduced further once the mix has ``enough_blocks``; a source whose target
    still spans too few blocks is allocated its exact word count instead.
    """

    share: float = 1.0
    max_passes: int = 3
    max_block_words: int = 2048
    min_source_blocks: int = 100
    enough_blocks: int = 100_000
    blocks_per_shard: int = 1024
    seed: int = 0

    def block_words(self, total_words: float, min_target: float) -> int:
        """Return the block size, in words, for a mix of ``total_words`` words."""
        preferred_size = min(
            min_target / self.min_source_blocks, total_words / self.blocks_per_shard
        )
        return max(
            1,
            min(
                self.max_block_words,
                int(max(preferred_size, total_words / self.enough_blocks)),
            ),
        )


@dataclass(frozen=True)
class Mix:
    """A mix plan: each document's word offset within its source, and the selected blocks."""

    layout: DataFrame
    blocks: DataFrame
    block_words: int
    settings: MixSettings

    def quotas(self) -> DataFrame:
        """Count the ``blocks``, full or partial, per ``shard`` and ``source``. Zero counts are omitted."""
        return self.blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return the document spans that fill the blocks: ``n_words`` words from the zero-based ``first_word``.

        ``shard``, ``slot`` and ``word_in_block`` give their order in the mix. ``pass_no`` is the zero-based pass index.
        """
        size = self.block_words
        return (
            self.layout.filter("size > 0")
            .withColumn(
                "pass_no", explode(sequence(lit(0), lit(self.settings.max_passes - 1)))
            )
            .withColumn("start", expr("pass_no * source_size + reach - size"))
            .withColumn(
                "block",
                expr(
                    f"explode(sequence(start DIV {size}, (start + size - 1) DIV {size}))"
                ),
            )
            .join(self.blocks.drop("source"), ["source_no", "block"])
            .selectExpr(
                *("source_no", "position", "row_key", "shard", "slot", "pass_no"),
                f"greatest(start - block * {size}, 0) AS word_in_block",
                f"greatest(block * {size} - start, 0) AS first_word",
                f"least(start + size, block * {size} + block_size) - greatest(start, block * {size}) AS n_words",
            )
            .filter("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``, including repeats."""
        words_used = (
            self.pieces()
            .groupBy("source_no", "position")
            .agg(F.sum("n_words").alias("taken"))
        )
        doc_usage = self.layout.join(
            words_used, ["source_no", "position"], "left"
        ).fillna(0, "taken")
        return doc_usage.select(
            "row_key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, documents: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each span of the mix with its ``doc_id``, its ``text`` and the ``extra_cols`` of its document.

        ``documents`` must be the input the mix was planned from. Spans preserve whitespace, so concatenating those
        from one pass over a document reconstructs its text.
        """
        fields = ["shard", "slot", "word_in_block", "pass_no", "first_word", "n_words"]
        spans_by_key = (
            self.pieces()
            .groupBy("row_key")
            .agg(collect_list(struct(*fields)).alias("pieces"))
        )
        # Match the stored key's type exactly, so the deduplication and the join share one shuffle of the texts.
        row_key = (
            _row_key().cast(self.layout.schema["row_key"].dataType).alias("row_key")
        )
        keyed_docs = documents.select(
            row_key,
            body().alias("text"),
            struct("doc_id", *extra_cols).alias("document"),
        )

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                # Index words individually, since slice would copy the whole word array for each span of a long text.
                indices = sequence(span.first_word, span.first_word + span.n_words - 1)
                return span.withField(
                    "text", array_join(transform(indices, lambda i: words[i]), "")
                )

            return transform("pieces", with_text)

        tokens = regexp_extract_all("text", lit(f"{SPACE}*+{NON_SPACE}++{SPACE}*+"), 0)
        return (
            keyed_docs.dropDuplicates(["row_key"])
            .join(spans_by_key, "row_key")
            .select("document", inline(let(tokens, extract_spans)))
            .select(
                "document.doc_id",
                "text",
                *(col("document")[name].alias(name) for name in extra_cols),
                *fields,
            )
        )


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan which words go to which shard and slot. ``documents`` must have ``doc_id``, ``text`` and ``source``.

    Tokens are words delimited by ASCII whitespace. Each source meets its target to within about one block, or to the
    nearest word if the target is under ``min_source_blocks`` blocks. The mix is deterministic for a given input and
    seed. Null is treated as a regular source. Null and empty texts have size 0 and are never selected, long texts span
    multiple blocks, and each duplicate row or row with a null id counts as a separate document. Ties between quotients
    go to the source that sorts first. An empty table produces an empty mix.
    """
    # Wrap keys in structs to make equality null-safe.
    sizes = documents.select(
        _row_key(),
        struct("source").alias("source_key"),
        word_count(body()).alias("size"),
    )
    with Workspace(documents.sparkSession) as workspace:
        sizes = workspace.materialize(sizes)
        sources = workspace.materialize(
            _compute_source_targets(sizes, weights, settings)
        )
        active = sources.filter("target > 0")
        total_words, min_target = active.agg(
            zeroifnull(F.sum("target")), zeroifnull(F.min("target"))
        ).first()
        block_words = settings.block_words(total_words, min_target)

        sort_key = xxhash64(lit(settings.seed), "row_key")
        hashed = lookup_join(sizes, sources, ["source_key"]).withColumn(
            "draw", sort_key
        )
        measures = {"position": running_sum(lit(1)), "reach": running_sum(col("size"))}
        layout = with_running_measures(
            hashed,
            ["source_no"],
            ["draw", "row_key"],
            _build_slices(_top_bits("draw")),
            **measures,
        )

        supply = _compute_source_supply(active, block_words, settings)
        # Apportion only the non-exact sources' targets, capped by their supply, so none absorbs another's share.
        [word_budget] = (
            supply.filter("NOT is_exact")
            .agg(zeroifnull(F.sum(least("target", "offered"))))
            .first()
        )
        candidates = workspace.materialize(_enumerate_blocks(supply, block_words))
        slots = _allocate_shard_slots(
            candidates, round(word_budget / block_words), block_words, settings
        )
        blocks = slots.join(
            _permute_blocks(candidates, block_words, settings.seed),
            ["source_no", "turn"],
        ).drop("turn")
        layout = materialize(layout.drop("source_key", "draw"), "mix-layout")
        return Mix(layout, materialize(blocks, "mix-blocks"), block_words, settings)


def write_shards(spans: DataFrame, path: str) -> None:
    """Write the output of ``Mix.texts`` to a new Parquet directory, with one file per shard sorted in read order."""
    ordered = spans.repartition("shard").sortWithinPartitions(
        "shard", "slot", "word_in_block"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute each source's index, size and ``target``: its weight times a common level, capped at its supply.

    This is weighted water-filling: the sources exhausted first are used in full, and the rest split the remaining
    words by weight. Capping too few or too many sources underestimates the level, so the correct level is the maximum
    over all cutoffs.
    """
    window = Window.orderBy(
        try_divide("supply", "weight").asc_nulls_last(), "source_no"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = settings.share * F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum("supply").over(preceding)
    )
    weight_left = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    return (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("source_key.source"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumns(
            {
                "weight": _source_weight(weights),
                "supply": settings.max_passes * col("source_size"),
            }
        )
        .withColumn(
            "level", when(col("weight") > 0, words_left / weight_left).otherwise(0)
        )
        .withColumn(
            "target", least("supply", col("weight") * F.max("level").over(all_rows))
        )
        .select("source_key", "source", "source_no", "source_size", "target")
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return coalesce(*cases, lit(0.0))
    return lit(values)[col("source_no") % len(values)]


def _compute_source_supply(
    sources: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Add each source's available word count as ``offered``: its target if ``is_exact``, else all its full blocks."""
    is_exact = col("target") < settings.min_source_blocks * block_words
    full_blocks = expr(f"{settings.max_passes} * source_size DIV {block_words}")
    available_words = when(is_exact, F.round("target").cast("bigint")).otherwise(
        full_blocks * block_words
    )
    return sources.withColumns({"is_exact": is_exact, "offered": available_words})


def _enumerate_blocks(supply: DataFrame, block_words: int) -> DataFrame:
    """Return one row per candidate ``block`` with its ``block_size``, exploding in two stages for parallelism."""
    num_partitions = int(supply.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        supply.withColumn(
            "blocks", expr(f"(offered + {block_words - 1}) DIV {block_words}")
        )
        .filter("blocks > 0")
        .withColumn(
            "first", expr(f"explode(sequence(0, blocks - 1, {_BLOCKS_PER_ROW}))")
        )
        .repartition(num_partitions, "source_no", "first")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first, least(first + {_BLOCKS_PER_ROW}, blocks) - 1))"
            ),
        )
        .withColumn(
            "block_size", expr(f"least({block_words}, offered - block * {block_words})")
        )
        .select(
            "source",
            "source_no",
            "source_size",
            "target",
            "is_exact",
            "block",
            "block_size",
        )
    )


def _allocate_shard_slots(
    candidates: DataFrame, slot_budget: int, block_words: int, settings: MixSettings
) -> DataFrame:
    """Allocate each ``shard`` and ``slot`` to a source by quotient. ``turn`` numbers a source's slots from 1.

    The divisors 1, 3, 5, ... are twice the midpoint of each block. A partial block uses a seeded random point within
    it instead; otherwise all sources smaller than one block would cluster in the middle shards.
    """
    uniform = (pmod(xxhash64(lit(settings.seed), "source"), lit(1 << 32)) + 0.5) / (
        1 << 32
    )
    offset = when(
        col("block_size") < block_words, uniform * col("block_size") / block_words
    ).otherwise(0.5)
    neg_quotient = (-col("target") / (2 * (col("block") + offset))).alias(
        "minus_quotient"
    )
    quotients = candidates.select(
        "source",
        "source_no",
        "is_exact",
        (col("block") + 1).alias("turn"),
        neg_quotient,
    )
    counts = {
        "contested": running_sum(expr("int(NOT is_exact)")),
        "reserved": running_sum(expr("int(is_exact)")),
    }
    slices = _build_slices(floor(-log(-col("minus_quotient")) * (1 << _SLICE_BITS)))
    return (
        with_running_measures(
            quotients, [], ["minus_quotient", "source_no"], slices, **counts
        )
        .filter(f"is_exact OR contested <= {slot_budget}")
        .withColumn("place", expr(f"least(contested, {slot_budget}) + reserved"))
        .selectExpr(
            *("source", "source_no", "turn"),
            f"(place - 1) DIV {settings.blocks_per_shard} AS shard",
            f"(place - 1) % {settings.blocks_per_shard} AS slot",
        )
    )


def _permute_blocks(candidates: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Rank each source's blocks as ``turn``, ordered by pass and randomly within each pass.

    A block that spans two passes is ordered between them, so no word is repeated before all have been used.
    A partial block comes last.
    """
    first_pass, last_pass = (
        expr(f"(block * {block_words} + {end}) DIV source_size")
        for end in (0, block_words - 1)
    )
    sort_key = xxhash64(lit(seed), "source", "block")
    phase = first_pass + last_pass + (col("block_size") < block_words).cast("int")
    hashed = candidates.select(
        "source_no", "block", "block_size", phase.alias("phase"), sort_key.alias("draw")
    )
    slices = _build_slices(shiftleft("phase", _SLICE_BITS) + _top_bits("draw"))
    ranked = with_running_measures(
        hashed, ["source_no"], ["phase", "draw"], slices, turn=running_sum(lit(1))
    )
    return ranked.select("source_no", "turn", "block", "block_size")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content")).alias(
        "row_key"
    )


def _top_bits(hash_col: str) -> Column:
    return shiftright(hash_col, 64 - _SLICE_BITS)


def _build_slices(index: Column) -> Slices:
    return Slices(index, is_cut=lit(True))
