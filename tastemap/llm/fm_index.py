"""An FM-index built per task over the passages of one shard (Ferragina and Manzini, FOCS 2000).

The text and its suffix array are discarded once the index is built, leaving the packed bit vectors of two wavelet
trees: one over the Burrows-Wheeler transform, for backward search, and one over the document array (the document of
each suffix), to check whether a match occurs in an earlier document. Searches are vectorized and run in lockstep.
"""

from __future__ import annotations

import numpy as np

from tastemap.llm.batches import lengths_to_offsets, concat_ranges

# Long passages are searched in chunks of this many windows, so that they don't become stragglers.
_WINDOWS_PER_SEARCH = 64
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of integers below ``n_values``, stored level by level without pointers (a wavelet matrix)."""

    def __init__(self, values: np.ndarray, n_values: int) -> None:
        self.levels = []
        for shift in reversed(range((n_values - 1).bit_length())):
            is_one = (values & (1 << shift)) != 0
            packed = np.packbits(is_one, bitorder="little")
            words = np.pad(packed, (0, (len(values) // 64 + 1) * 8 - len(packed))).view(
                "<u8"
            )
            n_ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self.levels.append(
                (shift, words, n_ones_before, len(values) - int(n_ones_before[-1]))
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def follow(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range (one per column of ``bounds``) down the tree to the leaf of the corresponding value.

        Returns the leaf-level range of the value's occurrences, and the number of smaller values in the input range.
        """
        n_smaller = np.zeros(len(values), dtype=np.int64)
        for shift, words, n_ones_before, n_zeros in self.levels:
            word_index = bounds >> 6
            rank1 = n_ones_before.take(word_index) + np.bitwise_count(
                words.take(word_index) & _LOW_BIT_MASKS.take(bounds & 63)
            )
            rank0 = bounds - rank1
            bit = (values >> shift) & 1
            n_smaller += bit * (rank0[1] - rank0[0])
            bounds = rank0 + bit * (n_zeros + rank1 - rank0)
        return bounds, n_smaller


class FmIndex:
    """An FM-index over passages, given their concatenated ``symbols`` and the rank of each passage's document."""

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        n_symbols: int,
        n_documents: int,
    ) -> None:
        # End each passage with a unique sentinel that sorts below all symbols, so comparisons never cross passages.
        text = np.insert(
            symbols.astype(np.int32), np.cumsum(lengths), -1 - np.arange(len(lengths))
        )
        suffixes = build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(
            np.where(text < 0, n_symbols, text)[suffixes - 1], n_symbols + 1
        )
        self.documents = WaveletTree(
            np.repeat(documents.astype(np.int32), lengths + 1)[suffixes], n_documents
        )
        bucket_starts = (
            len(lengths)
            + lengths_to_offsets(np.bincount(symbols, minlength=n_symbols))[:-1]
        )
        leaf_bounds, _ = self.transform.follow(
            np.arange(n_symbols), np.zeros((2, n_symbols), dtype=np.int64)
        )
        self.leaf_to_suffix = bucket_starts - leaf_bounds[0]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """For each window of ``threshold`` symbols, return the length of its longest suffix in an earlier document.

        Each search extends its match to the left while it still occurs in an earlier document, resolving one window
        per step. On a mismatch it restarts at the end of the next unresolved window.
        """
        n_windows = np.maximum(lengths - threshold + 1, 0)
        n_searches = -(-n_windows // _WINDOWS_PER_SEARCH)
        offsets = lengths_to_offsets(lengths)[:-1]
        chunk_start = (
            np.repeat(offsets, n_searches)
            + concat_ranges(np.zeros_like(offsets), n_searches) * _WINDOWS_PER_SEARCH
        )
        window = (
            np.minimum(
                chunk_start + _WINDOWS_PER_SEARCH,
                np.repeat(offsets + n_windows, n_searches),
            )
            - 1
        )
        document = np.repeat(documents, n_searches)
        n_matched = np.zeros_like(window)
        full_range = np.array([[0], [self.size]])
        bounds = np.repeat(full_range, len(window), axis=1)

        statistics = np.zeros(len(symbols), dtype=np.int32)
        while len(window):
            bounds = self._prepend(
                symbols[window + np.maximum(threshold - 1 - n_matched, 0)], bounds
            )
            has_match = self.documents.follow(document, bounds)[1] > 0
            n_matched += has_match
            # If a match longer than the window fails, the window itself may still match and must be retried.
            is_resolved = np.where(
                has_match, n_matched >= threshold, n_matched < threshold
            )
            statistics[window[is_resolved]] = np.minimum(
                n_matched[is_resolved], threshold
            )
            window = window - is_resolved
            n_matched = n_matched * has_match
            bounds = np.where(has_match, bounds, full_range)
            active = np.flatnonzero(window >= chunk_start)
            window = window[active]
            chunk_start = chunk_start[active]
            document = document[active]
            n_matched = n_matched[active]
            bounds = bounds.take(active, axis=1)
        return statistics[concat_ranges(offsets, n_windows)]

    def _prepend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one backward search step: return the suffix array range of each match after prepending its symbol."""
        return (
            self.transform.follow(symbols.astype(np.int64), bounds)[0]
            + self.leaf_to_suffix[symbols]
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), dtype=np.int64)
    tied, keys, depth = np.arange(len(text)), text, 1
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], suffixes[tied][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes
