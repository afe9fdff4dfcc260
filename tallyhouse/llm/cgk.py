"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current symbol and advances the pointer by a random bit that depends on the step and the symbol. Two walks misaligned
by an edit drift until they realign and then stay aligned, so a small edit distance gives a small Hamming distance.
Hashing a few sampled coordinates makes similar strings collide with reasonable probability, and using multiple hash
tables increases recall (Zhang and Zhang, 2017).

Symbols are pseudorandom unsigned 32-bit integers. Zero is reserved for padding.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of hash tables per random walk, and number of sampled coordinates per table.
_TABLES_PER_WALK = 4
_COORDINATES = 4
# Walks are added and evaluated in batches, and recall is estimated on ``_TRIALS`` randomly edited strings.
_WALKS_PER_BATCH = 8
_MAX_WALKS = 1024
_TRIALS = 500


def embed(strings: np.ndarray, step_multipliers: np.ndarray) -> np.ndarray:
    """Compute the CGK embeddings of each row of ``strings``.

    ``step_multipliers`` has one column per walk and an odd multiplier per step. The result has shape
    (steps, walks, strings). Padding never advances the pointer, so a walk stops at the end of its string.
    """
    padded = np.zeros((len(strings), strings.shape[1] + 1), np.uint32)
    padded[:, :-1] = strings
    pointers = np.tile(
        np.arange(0, padded.size, padded.shape[1]), (step_multipliers.shape[1], 1)
    )
    embeddings = np.empty((len(step_multipliers), *pointers.shape), np.uint32)
    for symbols, multipliers in zip(embeddings, step_multipliers):
        padded.take(pointers, out=symbols, mode="clip")
        pointers += (symbols * multipliers[:, None]) >> np.uint32(31)
    return embeddings


@dataclass(frozen=True)
class EditHash:
    """LSH parameters for fixed-length strings.

    ``coins`` holds each walk's step multipliers; ``coordinates`` and ``multipliers`` define each table's hash function.
    """

    coins: np.ndarray
    coordinates: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def for_recall(cls, length: int, num_edits: int, recall: float, seed: int) -> Self:
        """Build enough hash tables to reach the target ``recall`` for strings with ``num_edits`` random edits.

        The theoretical bounds are too loose to be useful, so recall is measured on random strings as tables are added.
        """
        rng = np.random.default_rng([seed, length])
        shape = (_MAX_WALKS, _TABLES_PER_WALK, _COORDINATES)
        # A walk advances with probability 1/2, so it needs 2 * length steps on average to reach the end.
        pool = cls(
            rng.integers(2**32, size=(2 * length, _MAX_WALKS), dtype=np.uint32)
            | np.uint32(1),
            rng.integers(2 * length, size=shape),
            rng.integers(2**64, size=shape, dtype=np.uint64),
        )
        originals = rng.integers(1, 2**32, size=(_TRIALS, length), dtype=np.uint32)
        edited = np.array(
            [_apply_random_edits(string, num_edits, rng) for string in originals],
            np.uint32,
        )
        for num_walks in range(_WALKS_PER_BATCH, _MAX_WALKS + 1, _WALKS_PER_BATCH):
            batch = pool._some(slice(num_walks - _WALKS_PER_BATCH, num_walks))
            keys = batch.keys(originals)
            unmatched = ((keys != batch.keys(edited)) | (keys == 0)).all(axis=0)
            originals, edited = originals[unmatched], edited[unmatched]
            if len(originals) <= (1 - recall) * _TRIALS:
                return pool._some(slice(num_walks))
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach a recall of {recall} for {num_edits} edits in {length} words"
        )

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Compute hash keys with shape (tables, strings). A key is 0 if only padding was sampled."""
        embeddings = embed(strings, self.coins)
        walk_indices = np.arange(self.coins.shape[1])[:, None]
        keys = sum(
            embeddings[self.coordinates[:, :, i], walk_indices]
            * self.multipliers[:, :, i, None]
            for i in range(_COORDINATES)
        )
        return keys.reshape(-1, len(strings))

    def _some(self, walks: slice) -> Self:
        return type(self)(
            self.coins[:, walks].copy(),
            self.coordinates[walks].copy(),
            self.multipliers[walks].copy(),
        )


def _apply_random_edits(
    string: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then truncate or randomly pad to the original length."""
    symbols = string.tolist()
    new_symbols = rng.integers(1, 2**32, size=2 * num_edits).tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=num_edits), rng.random(num_edits)
    ):
        index = int(relative_position * len(symbols))
        symbols[index : index + (edit_type != 1)] = [new_symbols.pop()] * int(
            edit_type != 2
        )
    return (symbols + new_symbols)[: len(string)]


def best_alignment(
    pattern: np.ndarray, text: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the substring of ``text`` closest to ``pattern`` (Sellers, 1980).

    Return None if the distance exceeds ``max_edits``. Ties are broken by earliest end, then earliest start.
    """
    # Each cell encodes ``distance * edit_cost + start``, so a single minimum tracks both values.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for symbol in pattern:
        diagonal = row[:-1] + (text != symbol) * edit_cost
        row += edit_cost
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
        if row.min() >= (max_edits + 1) * edit_cost:
            return None
    end = int(np.argmin(row // edit_cost))
    return *divmod(int(row[end]), edit_cost), end
