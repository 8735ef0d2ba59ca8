"""A minimal perfect hash function over a set of digests, using about 3.3 bits per digest.

The digests are hashed into a bit array with two bits per digest. Digests that don't collide set their bit, and the rest
are rehashed into the next, smaller level. A digest's slot is the rank of its bit, i.e. the number of set bits before it
(Limasset, Rizk, Chikhi and Peterlongo, *Fast and scalable minimal perfect hashing for massive key sets*, SEA 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastemap.llm.batches import lengths_to_offsets

NO_SLOT = -1

_DIGESTS_PER_WORD = 32
_ONE, _HALF = np.uint64(1), np.uint64(32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the ``bits`` of all levels in 64-bit words and the word count of each level.

    Each digest is passed as one row of unsigned 64-bit words.
    """

    bits: np.ndarray
    level_words: list[int]

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """Build a hash function that maps n distinct digests onto the slots 0 to n - 1."""
        levels = []
        while len(digests):
            n_words = len(digests) // _DIGESTS_PER_WORD + 1
            bit_positions = _places(digests, len(levels), n_words)
            is_collision_free = np.bincount(bit_positions, minlength=64 * n_words) == 1
            if not is_collision_free.any() and len(np.unique(digests, axis=0)) < len(
                digests
            ):
                raise ValueError("a perfect hash needs distinct digests")
            levels.append(np.packbits(is_collision_free, bitorder="little").view("<u8"))
            digests = digests[~is_collision_free[bit_positions]]
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]), list(map(len, levels))
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. An unknown digest gets ``NO_SLOT`` or, more often, another digest's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(digests), NO_SLOT)
        unresolved = np.arange(len(digests))
        for level, (word_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            word_index, bit_index = np.divmod(
                64 * word_offset + _places(digests[unresolved], level, n_words), 64
            )
            bit_mask = _ONE << bit_index.astype(np.uint64)
            is_set = self.bits[word_index] & bit_mask > 0
            slots[unresolved[is_set]] = (
                word_ranks[word_index]
                + np.bitwise_count(self.bits[word_index] & bit_mask - _ONE)
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _places(digests: np.ndarray, level: int, n_words: int) -> np.ndarray:
    """Hash each digest to a bit position within a level.

    Every word of the digest is mixed in, so any two distinct digests get different positions at some level.
    """
    hashes = np.full(len(digests), level + 1, np.uint64) * _HASH_MULTIPLIER
    for word in digests.T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> _HALF) * _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF
    return (hashes % np.uint64(64 * n_words)).astype(np.intp)
