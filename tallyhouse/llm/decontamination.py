"""Detect benchmark items leaked into documents, allowing for word substitutions, insertions and deletions.

Items are indexed in locality-sensitive hash tables for edit distance (see ``cgk``). The index is sent to the
executors, so documents are scanned without a shuffle. An item-sized sliding window starts at every word. Each window
is embedded and looked up, and each colliding item is verified by its exact edit distance to the surrounding text.

Embedding is expensive, so a window is skipped if it shares too few word bigrams or trigrams with the benchmark to be
within the edit limit of any item. Likewise, alignment is skipped if too many of an item's words are missing near the
window, as when thousands of items share a template. Neither filter drops a true match or adds a candidate.

Very short items allow no edits and need no embedding, so they use an exact-match lookup.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.cgk import EditHash, best_alignment
from tallyhouse.llm.columns import body
from tallyhouse.llm.tasks import map_chunks, ngram_hashes
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize

# Runs of letters and digits. Kana and ideographs are written without spaces, so each counts as one word.
_WORD = re.compile(r"[^\W_\u3040-\u9fff]+|[\u3040-\u9fff]")
# Item lengths are rounded down to these window sizes to share hash tables. Longer items are indexed in segments.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 64)
_GRAM_WIDTHS = (2, 3)
# Batch sizes within a task: the number of windows looked up, and the approximate number of bucket entries read.
_WINDOWS_PER_BATCH = 512
_ENTRIES_PER_BATCH = 1 << 20
# The out-of-vocabulary token id, and the odd multiplier that hashes token ids to pseudorandom symbols.
_FOREIGN, _SCATTER = 1, np.uint32(0x9E3779B1)
_LEAK = "array<struct<item_id: bigint, edits: int, first_word: int, n_words: int>>"
_MATCH = "array<struct<item_id: bigint, edits: int, first_word: int, n_words: int, is_leak: boolean>>"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Match thresholds and target recall for leak detection.

    A span of words is a leak of an item if their edit distance is at most ``max_edit_rate`` times the item's word
    count. Exact leaks are always found, and those at the edit limit are found with probability ``recall``. Items with
    fewer than ``min_item_words`` words can occur by chance, so they must match exactly and count as leaks only when
    they are the entire text. The benchmark is searched in blocks of about ``block_bytes`` of text. Each block needs
    an index roughly 40 times that size and a separate scan of the documents.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    block_bytes: int = 2 * 2**20
    seed: int = 0

    def max_edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return int(n_words * self.max_edit_rate + 1e-9)


def normalised_words(text: str) -> list[str]:
    """Tokenise text into NFKC-normalised, case-folded words, dropping punctuation."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


class _WindowHashTables:
    """Hash tables indexing the item windows of a single size."""

    def __init__(
        self, windows: np.ndarray, max_edits: int, settings: DecontaminationSettings
    ) -> None:
        (self._n_windows, self.size), self._edits = windows.shape, max_edits
        self._hash = EditHash.for_recall(
            self.size, max_edits, settings.recall, settings.seed
        )
        keys = np.hstack(
            [self._hash.keys(batch) for batch in _iter_batches(windows)]
        ).ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        self._keys = keys[order]
        self._owners = (order % len(windows)).astype(np.int32)

        self._gram_bits = max(16, (32 * windows.size).bit_length())
        self._has_gram = np.zeros(1 << self._gram_bits, bool)
        for width in _GRAM_WIDTHS:
            self._has_gram[self._cells(ngram_hashes(windows.ravel(), width))] = True

    def collisions(
        self, symbols: np.ndarray, ngrams: dict[int, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of start positions and colliding window ids for each short chunk of ``symbols``."""
        for starts in _iter_batches(self._possible_starts(len(symbols), ngrams)):
            keys = self._hash.keys(
                sliding_window_view(symbols, self.size)[starts]
            ).ravel()
            bucket_starts = np.searchsorted(self._keys, keys)
            hits = np.flatnonzero(self._keys.take(bucket_starts, mode="clip") == keys)
            counts = (
                np.searchsorted(self._keys, keys[hits], "right") - bucket_starts[hits]
            )
            rows = hits % len(starts)
            collision_mask = np.zeros((len(starts), self._n_windows), bool)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _ENTRIES_PER_BATCH)) + 1
            )
            for row, offset, count in np.split(
                np.array([rows, bucket_starts[hits], counts]), split_points, axis=1
            ):
                collision_mask[
                    np.repeat(row, count), self._owners[_concat_ranges(offset, count)]
                ] = True
            hit_rows = np.unique(rows)
            chunk_ids = starts[hit_rows] // _WINDOW_SIZES[-1]
            for chunk_rows in (
                hit_rows[chunk_ids == chunk_id] for chunk_id in np.unique(chunk_ids)
            ):
                row, window_ids = np.divmod(
                    np.flatnonzero(collision_mask[chunk_rows]), self._n_windows
                )
                yield starts[chunk_rows[row]], window_ids

    def _possible_starts(
        self, n_symbols: int, ngrams: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return the window starts that pass the q-gram count filter: one edit affects at most q q-grams."""
        is_candidate = np.ones(n_symbols - self.size + 1, bool)
        for width, hashes in ngrams.items():
            ngrams_per_window = self.size - width + 1
            if (min_hits := ngrams_per_window - width * self._edits) > 0:
                cumulative_hits = np.zeros(len(hashes) + 1, np.int32)
                np.cumsum(
                    self._has_gram.take(self._cells(hashes)), out=cumulative_hits[1:]
                )
                is_candidate &= (
                    cumulative_hits[ngrams_per_window:]
                    - cumulative_hits[:-ngrams_per_window]
                    >= min_hits
                )
        return np.flatnonzero(is_candidate)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._gram_bits)).view(np.int64)


class _ShortItemIndex:
    """An exact-match index of short items, built from (id, words) pairs."""

    def __init__(self, items: Iterable[tuple[int | None, list[str]]]) -> None:
        self._ids = defaultdict(list)
        self._lengths = defaultdict(set)
        for item_id, words in items:
            self._ids[tuple(words)].append(item_id)
            self._lengths[words[0]].add(len(words))

    def equal_to(self, words: list[str]) -> list[tuple]:
        """Return a match for each item equal to the entire ``words`` sequence."""
        return (
            [(item_id, 0, 0, len(words)) for item_id in self._ids.get(tuple(words), ())]
            if self._ids
            else []
        )

    def inside(self, words: list[str]) -> list[tuple]:
        """Return the first match of each item that is a contiguous span of ``words``, excluding full matches."""
        if not self._ids:
            return []
        starts = {}
        for start, word in enumerate(words):
            for length in self._lengths.get(word, ()):
                if (
                    length < len(words)
                    and (span := tuple(words[start : start + length])) in self._ids
                ):
                    starts.setdefault(span, start)
        return [
            (item_id, 0, start, len(span))
            for span, start in starts.items()
            for item_id in self._ids[span]
        ]


class BenchmarkIndex:
    """A search index of benchmark items, built from (id, text) pairs."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], settings: DecontaminationSettings
    ) -> None:
        tokenised = [(item_id, normalised_words(text)) for item_id, text in items]
        self._short = _ShortItemIndex(
            item for item in tokenised if 0 < len(item[1]) < settings.min_item_words
        )
        tokenised = [
            (item_id, words)
            for item_id, words in tokenised
            if len(words) >= max(1, settings.min_item_words)
        ]
        vocabulary = sorted({word for _, words in tokenised for word in words})
        self._numbers = {
            word: token_id for token_id, word in enumerate(vocabulary, _FOREIGN + 1)
        }
        self._ids = [item_id for item_id, _ in tokenised]
        self._words = self._spell(chain.from_iterable(words for _, words in tokenised))
        self._lengths = np.array([len(words) for _, words in tokenised], int)
        self._firsts = np.cumsum(self._lengths) - self._lengths
        self._max_edits = np.array(
            [settings.max_edits(length) for length in self._lengths], int
        )

        # By the pigeonhole principle, at least one segment of an item has at most max_edits // len(segments) edits.
        locations_by_size = defaultdict(list)
        edits_by_size = defaultdict(int)
        for item, length in enumerate(self._lengths):
            segments = np.array_split(
                np.arange(length), ceil(length / _WINDOW_SIZES[-1])
            )
            size = max(size for size in _WINDOW_SIZES if size <= len(segments[-1]))
            locations_by_size[size] += [
                (item, int(offset))
                for seg in segments
                for offset in {seg[0], seg[-size]}
            ]
            edits_by_size[size] = max(
                edits_by_size[size], settings.max_edits(length) // len(segments)
            )
        self._tables = []
        for size, locations in locations_by_size.items():
            item_indices, offsets = np.array(locations).T
            windows = (
                sliding_window_view(self._words, size)[
                    self._firsts[item_indices] + offsets
                ]
                * _SCATTER
            )
            self._tables.append(
                (
                    _WindowHashTables(windows, edits_by_size[size], settings),
                    item_indices,
                    offsets,
                )
            )

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, return the best match of each leaked item as (item_id, edits, first_word, n_words)."""
        return self._leaks([normalised_words(text) for text in texts])

    def search_all(self, texts: list[str]) -> list[list[tuple]]:
        """Like ``search``, but include short items inside longer texts and add an ``is_leak`` flag to each match."""
        tokenised = [normalised_words(text) for text in texts]
        return [
            [(*leak, True) for leak in leaks]
            + [(*hit, False) for hit in self._short.inside(words)]
            for words, leaks in zip(tokenised, self._leaks(tokenised))
        ]

    def _leaks(self, tokenised: list[list[str]]) -> list[list[tuple]]:
        # Concatenate the texts for a single search, with enough padding that no window spans two of them.
        padding = [""] * _WINDOW_SIZES[-1]
        token_ids = self._spell(
            chain(padding, *(words + padding for words in tokenised))
        )
        text_ends = np.cumsum([len(padding) + len(words) for words in tokenised])
        text_starts = text_ends - [len(words) for words in tokenised]

        candidate_starts = defaultdict(list)
        for start, item, offset in self._suspects(token_ids):
            text_idx = min(
                int(text_ends.searchsorted(start, "right")), len(tokenised) - 1
            )
            candidate_starts[text_idx, item].append(
                start - offset - text_starts[text_idx]
            )

        leaks = [self._short.equal_to(words) for words in tokenised]
        for (text_idx, item), starts in sorted(candidate_starts.items()):
            if match := min(
                self._matches(
                    item,
                    token_ids[text_starts[text_idx] : text_ends[text_idx]],
                    np.unique(starts),
                ),
                default=None,
            ):
                leaks[text_idx].append((self._ids[item], *match))
        return leaks

    def _suspects(self, token_ids: np.ndarray) -> Iterator[list[int]]:
        """Yield [start, item index, offset in item] for each collision with enough of the item's words nearby."""
        symbols = token_ids * _SCATTER
        ngrams = {width: ngram_hashes(symbols, width) for width in _GRAM_WIDTHS}
        for tables, item_indices, offsets in self._tables:
            for starts, window_ids in tables.collisions(symbols, ngrams):
                items, inverse = np.unique(
                    item_indices[window_ids], return_inverse=True
                )
                radius = 2 * self._lengths[items].max()
                missing_counts = self._absent(
                    items, token_ids[max(0, starts[0] - radius) : starts[-1] + radius]
                )
                is_candidate = (missing_counts <= self._max_edits[items])[inverse]
                yield from np.array(
                    [starts, item_indices[window_ids], offsets[window_ids]]
                ).T[is_candidate].tolist()

    def _absent(self, items: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Count each item's words that are missing from ``context``, a lower bound on the edit distance."""
        lengths = self._lengths[items]
        is_missing = np.isin(
            self._words[_concat_ranges(self._firsts[items], lengths)],
            context,
            invert=True,
            kind="table",
        )
        return np.add.reduceat(is_missing, np.cumsum(lengths) - lengths, dtype=int)

    def _matches(
        self, item: int, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, first_word, n_words) for the item's best match near each cluster of ascending ``starts``."""
        length = int(self._lengths[item])
        pattern = self._words[self._firsts[item] :][:length]
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * length) + 1
        ):
            low = max(0, int(cluster[0]) - length)
            high = max(0, int(cluster[-1]) + 2 * length)
            if match := best_alignment(pattern, text[low:high], self._max_edits[item]):
                edits, start, end = match
                yield edits, low + start, end - start

    def _spell(self, words: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self._numbers.get, words, repeat(_FOREIGN)), np.uint32)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair from ``starts`` and ``counts``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _WINDOWS_PER_BATCH]
        for start in range(0, len(rows), _WINDOWS_PER_BATCH)
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the best match for each distinct ``doc_id`` and ``item_id`` where the item leaked into the document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match spans ``n_words`` normalised words from the zero-based
    position ``first_word`` and has edit distance ``edits``; ties go to the earliest match. ``row_key`` combines the
    document's id with a hash of its text. Null and empty texts on either side never match, duplicate rows count
    once, null ids are preserved, and an empty benchmark returns no rows.
    """
    return _materialise_leaks(
        documents, _split_benchmark(benchmark, settings), settings
    ).distinct()


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Like ``find_leaks``, but include each short item's first match inside a longer text, with ``is_leak`` false."""
    return _materialise_matches(
        documents,
        (
            _block_matches(block, settings)
            for block in _split_benchmark(benchmark, settings)
        ),
    ).distinct()


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows with no benchmark leak, unchanged. Null texts are kept, and duplicate rows are treated alike.

    The first benchmark block is applied as a filter during the scan, with no join. A task holds one index at a
    time, so any remaining blocks are searched up front and their contaminated rows are removed with an anti join.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark, settings)
    filtered = documents.filter(F.size(_block_leaks(first_block, settings)) == 0)
    if not remaining_blocks:
        return filtered
    leaked_keys = materialize(
        _materialise_leaks(documents, remaining_blocks, settings)
        .select("row_key")
        .distinct(),
        "leaked",
    )
    keyed_rows = filtered.select(_row_key(), struct("*").alias("row"))
    return lookup_join(
        keyed_rows,
        leaked_keys,
        ["row_key"],
        "anti",
        sample=documents.select(_row_key()),
    ).select("row.*")


def _split_benchmark(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> list[DataFrame]:
    """Hash-partition the items into one or more deduplicated blocks of about ``block_bytes`` each."""
    items = benchmark.select("item_id", body().alias("text"))
    n_blocks = max(
        1,
        ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / settings.block_bytes
        ),
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == i).distinct() for i in range(n_blocks)]


def _block_leaks(block: DataFrame, settings: DecontaminationSettings) -> Column:
    """Build a column with the best match of each item in ``block`` that leaked into the row's text."""
    index = BenchmarkIndex(block.collect(), settings)
    return map_chunks(body(), lambda: index.search, _LEAK)


def _block_matches(block: DataFrame, settings: DecontaminationSettings) -> Column:
    """Build a column with the best match of each item in ``block`` found in the row's text, including non-leaks."""
    index = BenchmarkIndex(block.collect(), settings)
    return map_chunks(body(), lambda: index.search_all, _MATCH)


def _materialise_leaks(
    documents: DataFrame, blocks: Sequence[DataFrame], settings: DecontaminationSettings
) -> DataFrame:
    """Materialise one row per leak, scanning the documents once per block."""
    return _materialise_matches(
        documents, (_block_leaks(block, settings) for block in blocks)
    )


def _materialise_matches(
    documents: DataFrame, match_columns: Iterable[Column]
) -> DataFrame:
    """Materialise one row per match, scanning the documents once per match column."""

    def scan_documents(matches: Column) -> DataFrame:
        doc_matches = documents.select("doc_id", _row_key(), matches.alias("leaks"))
        # Use an outer explode: Spark adds a filter before an inner explode, which would run the search twice.
        leaks = doc_matches.select("doc_id", "row_key", inline_outer("leaks")).filter(
            isnotnull("edits")
        )
        return materialize(leaks, "leaks")

    return reduce(DataFrame.unionByName, map(scan_documents, match_columns))


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content")).alias("row_key")
