"""Pre-tokenization: split texts into short words that can be encoded independently without changing the pieces."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tastemap.llm.batches import as_strings, lengths_to_offsets
from tastemap.llm.piece_table import SPACE_MARK

# Decoding a lattice is quadratic in the word length. This limit only affects split points, never the token ids.
MAX_WORD_CHARACTERS = 128

_PAIR_CACHE_SIZE = 2**16


class WordSplitter:
    """Splits text between any two code points that are not in ``pairs``, the bigrams that occur within a piece.

    A long span with no such split point, like a horizontal rule or a gene sequence, is split at piece boundaries of its
    own best path. The broadcast piece ``scores`` are only fetched in that case.
    """

    def __init__(
        self, pairs: np.ndarray, scores: Broadcast, max_length: int, is_bpe: bool
    ) -> None:
        self.scores, self.max_length = scores, max_length
        self.can_meet = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
            if is_bpe
            else lambda left, right: True
        )
        alphabet = np.unique(pairs)
        self.width = len(alphabet) + 1
        self.letter = np.zeros(0x110000, dtype=np.int32)
        self.letter[alphabet] = np.arange(1, self.width)
        self.is_inner = np.zeros(self.width**2, dtype=bool)
        self.is_inner[
            self.letter[pairs[:, 0]] * self.width + self.letter[pairs[:, 1]]
        ] = True

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and split it. Return the flattened words and per-text list offsets."""
        prefixed = [text and f" {text}" for text in as_strings(texts)]
        joined = "".join(prefixed).replace(SPACE_MARK, " ")
        text_offsets = lengths_to_offsets(list(map(len, prefixed)))
        char_indices = self.letter.take(
            np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        )
        is_boundary = np.ones(len(char_indices) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.is_inner.take(
            char_indices[:-1] * self.width + char_indices[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        long_spans = np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARACTERS)
        if len(long_spans):
            for start, end in zip(boundaries[long_spans], boundaries[long_spans + 1]):
                is_boundary[
                    [start + offset for offset in self._cuts_within(joined[start:end])]
                ] = True
            boundaries = np.flatnonzero(is_boundary)

        data = np.frombuffer(f"{joined} ".encode(), dtype=np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)[boundaries].astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words, np.searchsorted(boundaries, text_offsets)

    def _cuts_within(self, span: str) -> Iterator[int]:
        """Yield best-path boundaries, last first, that split ``span`` into chunks of up to ``MAX_WORD_CHARACTERS``."""
        lengths = self._last_piece_lengths(span)
        position = chunk_end = len(span)
        while position:
            start = position - lengths[position]
            if chunk_end - start > MAX_WORD_CHARACTERS:
                chunk_end = position
                yield position
            position = start

    def _last_piece_lengths(self, span: str) -> array:
        """Return the length of the last piece on the best path to each position (Viterbi, linear in the span length)."""
        scores = self.scores.value
        best_scores = array("d", [0])
        lengths = array("H", [0])
        for end in range(1, len(span) + 1):
            best_score, length = max(
                (best_scores[start] + scores[piece], end - start)
                for start in range(max(end - self.max_length, 0), end)
                if (piece := span[start:end]) in scores
                and (
                    start == 0
                    or self.can_meet(span[start - lengths[start] : start], piece)
                )
            )
            best_scores.append(best_score)
            lengths.append(length)
        return lengths

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces."""
        scores = self.scores.value
        symbols = list(left + right)
        while merges := [
            (-scores[a + b], index)
            for index, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == [left, right]
