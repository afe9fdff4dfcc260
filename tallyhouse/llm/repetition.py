"""Quality rules that reject repetitive texts, using a word-level suffix array to measure repetition."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    greatest,
    lit,
    regexp_count,
    split,
)

from tallyhouse.llm.columns import NON_SPACE, body, let
from tallyhouse.llm.tasks import map_texts

_SYMBOL = "[#*$%&|<>]"
_REPEAT_STATS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for detecting repeats and rejecting repetitive texts. Limits are inclusive."""

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.15
    max_longest_repeat: int = 100


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for each text, in a single scan with no shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a sequence of at least
    ``min_repeat_words`` words that occurs more than once in the same text; occurrences may overlap.

    * ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines``: counts of words, code points in words,
      markup characters, and non-blank lines that duplicate an earlier line.
    * ``repeat_spans``: the union of all occurrences of all maximal repeats, as end-exclusive code point offsets.
    * ``n_repeat_words`` and ``covered_fraction``: the word count of those spans and their fraction of ``word_chars``.
    * ``longest_repeat``: the length of the longest repeat in words, or 0.
    * ``base_failed``: the text has too few words or too high a percentage of repeated words.
    * ``kept``: ``base_failed`` is false, and ``covered_fraction`` and ``longest_repeat`` are within their limits.

    Null or empty text gets 0 for every metric and fails. Long texts are not truncated. Returns one row per
    input row, including duplicates and rows with a null ID.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    metrics = documents.select("doc_id", body().alias("text")).select(
        "doc_id",
        regexp_count(text, lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
        let(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr)))
        .cast("bigint")
        .alias("n_dup_lines"),
        map_texts(
            text,
            lambda value: find_repeats(value, rules.min_repeat_words),
            _REPEAT_STATS_SCHEMA,
        ).alias("repeats"),
    )
    n_words = col("n_words")
    longest_repeat = col("longest_repeat")
    coverage = col("repeat_chars") / greatest("word_chars", lit(1))
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    passes_rules = (
        ~failed
        & (coverage <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_longest_repeat)
    )
    return metrics.select("*", "repeats.*").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        passes_rules.alias("kept"),
        coverage.alias("covered_fraction"),
        *("longest_repeat", "repeat_spans"),
    )


def find_repeats(text: str, min_words: int) -> tuple:
    """Return a text's repetition statistics and repeat spans as a tuple matching ``_REPEAT_STATS_SCHEMA``."""
    words = text.encode().split()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    word_chars = word_ends - word_starts

    starts, lengths = maximal_repeats(words, min_words)
    if not len(starts):
        return len(words), word_chars.sum(), 0, 0, 0, []
    n_starts, n_ends = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts, starts + lengths)
    )
    covered = np.cumsum(n_starts - n_ends) > 0
    span_starts, span_ends = (
        np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    )
    spans = list(zip(word_starts[span_starts], word_ends[span_ends - 1]))
    return (
        len(words),
        word_chars.sum(),
        covered.sum(),
        word_chars[covered[:-1]].sum(),
        lengths.max(),
        spans,
    )


def maximal_repeats(
    words: list[bytes], min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence that is not contained in a longer one.

    Suffixes that begin with the same repeat form an interval of the suffix array. The longest repeat starting at
    a suffix is its deepest such interval, whose depth is the larger longest common prefix (LCP) with its two
    neighbours. That repeat is maximal unless it is contained in the repeat starting one word earlier.
    """
    if len(words) <= min_words:
        return np.zeros(0, int), np.zeros(0, int)
    order, lcp = suffix_array(words)
    depth = np.empty(len(words), int)
    depth[order] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero((depth >= min_words) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def suffix_array(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix against its predecessor, plus a trailing 0).

    Uses prefix doubling (Manber and Myers, 1993), with words ordered by their last occurrence. The ranks from
    every round are retained to compute the LCP lengths one bit at a time.
    """
    size = len(words)
    last_position = dict(zip(words, range(1, size + 1)))
    ranks = np.zeros(size + 1, np.int64)
    ranks[:size] = np.fromiter(map(last_position.__getitem__, words), np.int64, size)
    order = np.arange(size)
    n_distinct = len(last_position)
    rank_history = []
    while n_distinct < size:
        width = 1 << len(rank_history)
        rank_history.append(ranks.astype(np.int32))
        pairs = ranks[:size] * (size + 1)
        pairs[: size - width] += ranks[width:size]
        order = np.argsort(pairs)
        pairs = pairs[order]
        ranks[order[0]] = 1
        ranks[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1]) + 1
        n_distinct = ranks[order[-1]]

    lcp = np.zeros(size + 1, np.int64)
    inner_lcp = lcp[1:size]
    for level, level_ranks in reversed(list(enumerate(rank_history))):
        inner_lcp += (
            level_ranks[order[:-1] + inner_lcp] == level_ranks[order[1:] + inner_lcp]
        ) * (1 << level)
    return order, lcp
