"""Disjoint sorted sets of positions, where each union returns the pairs of positions that become adjacent."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import chain

# Positions are stored in sorted blocks of up to twice this size, so that an insertion shifts few elements.
BLOCK_POSITIONS = 512


class PositionSets:
    """Union-find in which element i starts as the singleton set containing ``positions[i]``.

    Uses union by size: the smaller set is merged into the larger, so no position moves more than log n times.
    """

    def __init__(self, positions: Sequence[int]) -> None:
        self._positions = positions
        self._parents = list(range(len(positions)))
        self._sets: dict[int, _OrderedSet] = {}

    def unite(self, left: int, right: int) -> list[tuple[int, int]]:
        """Merge two elements' sets, which must be distinct. Return the newly adjacent pairs, each in ascending order."""
        (small_root, small), (large_root, large) = self._take(left), self._take(right)
        if small.size > large.size:
            small_root, small, large_root, large = large_root, large, small_root, small
        self._parents[small_root], self._sets[large_root] = large_root, large
        return large.absorb(small)

    def _take(self, element: int) -> tuple[int, _OrderedSet]:
        parents = self._parents
        while parents[element] != element:
            parents[element] = parents[parents[element]]
            element = parents[element]
        return element, self._sets.pop(element, None) or _OrderedSet(
            self._positions[element]
        )


class _OrderedSet:
    """A set of positions stored in sorted ``blocks``. ``ends`` holds the maximum of every block except the last."""

    __slots__ = ("blocks", "ends", "size")

    def __init__(self, position: int) -> None:
        self.blocks = [[position]]
        self.ends = []
        self.size = 1

    def absorb(self, other: _OrderedSet) -> list[tuple[int, int]]:
        """Merge ``other`` into this set and return the adjacent pairs that have one position from each set."""
        adjacent_pairs, last_inserted = [], None
        for position in chain.from_iterable(other.blocks):
            predecessor, successor = self._insert(position)
            if predecessor is not None and predecessor != last_inserted:
                adjacent_pairs.append((predecessor, position))
            if successor is not None:
                if adjacent_pairs and adjacent_pairs[-1][1] == successor:
                    adjacent_pairs.pop()
                adjacent_pairs.append((position, successor))
            last_inserted = position
        self.size += other.size
        return adjacent_pairs

    def _insert(self, position: int) -> tuple[int | None, int | None]:
        block_index = bisect_left(self.ends, position)
        block = self.blocks[block_index]
        offset = bisect_left(block, position)
        predecessor = (
            block[offset - 1]
            if offset
            else self.ends[block_index - 1] if block_index else None
        )
        successor = block[offset] if offset < len(block) else None
        block.insert(offset, position)
        if len(block) > 2 * BLOCK_POSITIONS:
            self.blocks[block_index : block_index + 1] = (
                block[:BLOCK_POSITIONS],
                block[BLOCK_POSITIONS:],
            )
            self.ends.insert(block_index, block[BLOCK_POSITIONS - 1])
        return predecessor, successor
