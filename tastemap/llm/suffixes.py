"""Partial suffix and LCP arrays, restricted to suffixes that share a prefix of a minimum length.

Symbols are integers, and the last symbol must be a unique sentinel.
"""

from __future__ import annotations

import numpy as np

from tastemap.llm.batches import runs


def sort_repeated_suffixes(symbols: np.ndarray, min_prefix_len: int) -> np.ndarray:
    """Return the positions of suffixes that share their first ``min_prefix_len`` symbols with another, in suffix order.

    Uses prefix doubling (Manber and Myers, 1993), sorting only the suffixes that are still tied at each step.
    """
    rank = np.zeros(len(symbols), dtype=np.int64)
    tied = _break_ties(rank, np.arange(len(symbols)), symbols)
    prefix_len = 1
    while prefix_len < min_prefix_len:
        step = min(prefix_len, min_prefix_len - prefix_len)
        tied = _break_ties(rank, tied, rank[tied + step])
        prefix_len = prefix_len + step
    repeated = tied
    while len(tied):
        tied = _break_ties(rank, tied, rank[tied + prefix_len])
        prefix_len = 2 * prefix_len
    return repeated[np.argsort(rank[repeated])]


def compute_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, min_prefix_len: int
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with its predecessor, or 0 for the first.

    ``suffixes`` is the output of :func:`sort_repeated_suffixes`. Runs in linear time because, in text order, the LCP
    decreases by at most one from one suffix to the next (Kasai et al., 2001).
    """
    text = memoryview(symbols)
    text_order = np.argsort(suffixes)
    predecessors = np.concatenate([[len(symbols) - 1], suffixes[:-1]])
    lengths = np.zeros(len(suffixes), dtype=np.int64)
    lcp = 0
    for rank, position, predecessor in zip(
        *map(memoryview, (text_order, suffixes[text_order], predecessors[text_order]))
    ):
        lcp = lcp - 1 if lcp > min_prefix_len else 0
        while text[position + lcp] == text[predecessor + lcp]:
            lcp += 1
        lengths[rank] = lcp
    return lengths


def _break_ties(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Refine ``rank`` in place by ``key`` and return the positions that are still tied.

    Each tied position's rank increases by the number of positions with the same rank and a smaller key.
    """
    sort_key = rank[tied] * len(rank) + key
    order = np.argsort(sort_key)
    tied = tied[order]
    (old_starts, old_sizes), (starts, sizes) = runs(rank[tied]), runs(sort_key[order])
    rank[tied] += np.repeat(starts, sizes) - np.repeat(old_starts, old_sizes)
    return tied[np.repeat(sizes > 1, sizes)]
