"""A minimal perfect hash of 128-bit keys as a cascade of bit arrays (Limasset et al., 2017).

Each key hashes to one bit position per level. A key with no collision sets that bit, and colliding keys
move to the next level. A key's slot is its rank: the number of set bits before its own. This takes about
3.3 bits per key, and the keys themselves are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from snowloom.llm.arrays import lengths_to_offsets, splitmix64_mix

BITS_PER_UNPLACED_KEY = 2
MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Stores the bits of all levels (``words``), their sizes (``level_words``) and per-word prefix popcounts (``ranks``)."""

    words: np.ndarray
    level_words: list[int]
    ranks: np.ndarray

    @classmethod
    def of_bits(cls, words: np.ndarray, level_words: list[int]) -> PerfectHash:
        """Restore a hash from its stored bit array and level sizes."""
        return cls(words, level_words, lengths_to_offsets(np.bitwise_count(words)))

    @classmethod
    def of_keys(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash from distinct keys, given as rows of two uint64 values."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys aren't distinct")
            n_bits = -(-len(keys) * BITS_PER_UNPLACED_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls.of_bits(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return a unique slot in [0, n) for each of the n known keys. Unknown keys get -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            word_indices, bit_indices = np.divmod(
                _bit_positions(keys[unresolved], level, n_words * 64)
                + word_offset * 64,
                64,
            )
            prefix_bits = self.words[word_indices] << (63 - bit_indices).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self.ranks[word_indices[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            unresolved = unresolved[~is_set]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(keys[:, 0] + splitmix64_mix(keys[:, 1] + level)) % n_bits
    ).astype(np.int64)
