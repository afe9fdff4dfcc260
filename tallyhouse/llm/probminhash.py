"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

Probability Jaccard similarity (Moulton and Jiang, 2018) treats a text as a distribution over its shingles. It equals
standard Jaccard similarity when no shingle repeats, and is exactly the per-slot collision probability of two signatures.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tasks import GAMMA, ngram_hashes, mix64

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray


def shingle_bag(text: str, width: int) -> ShingleBag:
    """Build a bag of lowercase ``width``-word shingles. A shorter or empty text produces a single shingle."""
    words = text.lower().encode().split() or [b""]
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return ShingleBag(
        *np.unique(ngram_hashes(hashes, min(width, len(words))), return_counts=True)
    )


def compute_signatures(bags: Sequence[ShingleBag], n_slots: int) -> np.ndarray:
    """Compute each bag's signature: the earliest-arriving shingle per slot (ProbMinHash1; Ertl, 2020).

    Each shingle seeds a Poisson process with its count as the rate, and each arrival is assigned a random slot.
    A shingle is pruned once its arrival time exceeds the largest per-slot minimum in its bag, since it can no
    longer update any slot. Long texts therefore need about one draw per shingle, regardless of the slot count.
    """
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    seeds = mix64(np.concatenate([bag.shingles for bag in bags]))
    rates = np.concatenate([bag.counts for bag in bags])
    elapsed = np.zeros(len(seeds))
    min_arrivals = np.full(len(bags) * n_slots, np.inf)
    signatures = np.zeros(len(bags) * n_slots, np.uint64)

    n_draws = 0
    while len(seeds):
        draws = np.arange(n_draws, max(1, 2 * n_draws), dtype=np.uint64)
        bits = mix64(seeds + GAMMA * draws[:, None])
        interarrival_times = (
            -np.log(((bits >> np.uint64(16)).view(np.int64) + 0.5) / 2**48) / rates
        )
        arrivals = elapsed + np.cumsum(interarrival_times, axis=0)
        slot_ids = bag_ids * n_slots + ((bits.view(np.int64) & 0xFFFF) * n_slots >> 16)
        np.minimum.at(min_arrivals, slot_ids.ravel(), arrivals.ravel())
        draw_idx, shingle_idx = np.nonzero(arrivals == min_arrivals[slot_ids])
        signatures[slot_ids[draw_idx, shingle_idx]] = seeds[shingle_idx]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, n_slots).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        elapsed = arrivals[-1, active]
        n_draws += len(draws)
    return signatures.reshape(-1, n_slots)


def band_keys(
    bags: Sequence[ShingleBag], n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return each bag's LSH bucket keys, one per band of ``rows_per_band`` slots. Keys differ across bands."""
    signatures = compute_signatures(bags, n_bands * rows_per_band).reshape(
        len(bags), n_bands, rows_per_band
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys + signatures[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the sum over common shingles i of 1 / sum_j max(xj / xi, yj / yi), for counts x and y.

    With common shingles sorted by x / y, the maximum is the x ratio for j >= i and the y ratio for j < i.
    """
    indices = np.minimum(
        np.searchsorted(right.shingles, left.shingles), len(right.shingles) - 1
    )
    is_common = right.shingles[indices] == left.shingles
    x = left.counts[is_common]
    y = right.counts[indices[is_common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.counts.sum() - np.cumsum(x) + x
    y_prefix_sum = right.counts.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


class SimilarityBounds:
    """Vectorised upper bounds on the similarity between one bag and many others."""

    def __init__(self, bags: Sequence[ShingleBag]) -> None:
        shingles, self._columns = np.unique(
            np.concatenate([bag.shingles for bag in bags]), return_inverse=True
        )
        self._shares = np.concatenate([bag.counts / bag.counts.sum() for bag in bags])
        self._starts = np.cumsum([0, *(len(bag.shingles) for bag in bags)])
        self._probe = np.zeros(len(shingles))

    def bounds(self, probe_idx: int, start_idx: int) -> np.ndarray:
        """Return an upper bound on the similarity between bag ``probe_idx`` and each bag from ``start_idx`` on.

        If the common shingles account for fractions a and b of two bags, merging them into one shingle can only
        increase the similarity, to 1 / (1/a + 1/b - 1). The bound is exact when no shingle repeats.
        """
        probe_slice = slice(*self._starts[probe_idx : probe_idx + 2])
        candidate_slice = slice(self._starts[start_idx], None)
        self._probe[self._columns[probe_slice]] = self._shares[probe_slice]
        overlap = self._probe[self._columns[candidate_slice]]
        self._probe[self._columns[probe_slice]] = 0
        starts = self._starts[start_idx:-1] - self._starts[start_idx]
        a = np.add.reduceat(overlap, starts)
        b = np.add.reduceat(self._shares[candidate_slice] * (overlap > 0), starts)
        return a * b / np.maximum(a + b - a * b, ROUNDING_TOLERANCE)
