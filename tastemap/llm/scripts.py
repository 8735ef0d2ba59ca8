"""Split texts into words (runs of letters in one Unicode script) and compute hashed character n-gram features."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from tastemap.llm.batches import lengths_to_offsets, runs

# The main Unicode ranges of each script. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1

MAX_NGRAM = 4

_COMBINING = 255
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Words:
    """The words in a batch of texts, stored as parallel ``row``, ``script``, ``begin`` and ``length`` arrays.

    ``begin`` is a code point offset into the concatenated texts.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), dtype="<u4"
        ).astype(np.intp)
        self.text_begins = lengths_to_offsets([len(text) + 1 for text in texts])

        counts = np.bincount(code_points)
        script_lookup = np.zeros(len(counts), dtype=np.uint8)
        lower_lookup = np.zeros(len(counts), dtype=np.uint32)
        for code_point in np.flatnonzero(counts).tolist():
            script_lookup[code_point], lower_lookup[code_point] = _get_script(
                code_point
            ), ord(chr(code_point).lower()[0])
        script_ids = script_lookup.take(code_points)
        if _COMBINING in script_lookup:
            base_indices = np.maximum.accumulate(
                np.where(script_ids == _COMBINING, -1, np.arange(len(code_points)))
            )
            script_ids = script_ids[base_indices]
        self.is_letter = script_ids != NO_LETTER
        self.letters = lower_lookup.take(code_points) * self.is_letter

        starts, lengths = runs(script_ids)
        is_word = self.is_letter[starts]
        self.begin = starts[is_word]
        self.length = lengths[is_word]
        self.script = script_ids[self.begin]
        self.n_words = np.diff(np.searchsorted(self.begin, self.text_begins))
        self.row = np.repeat(np.arange(len(texts)), self.n_words)

    def features(self, n_bits: int) -> Iterator[np.ndarray]:
        """For each n, yield hashes of the lowercased n-grams ending at each code point (``2 ** n_bits`` outside words).

        N-grams are truncated at the start of a word, and the end of a word counts as an extra character.
        """
        follows_letter = np.roll(self.is_letter, 1)
        non_word_indices = np.flatnonzero(~(self.is_letter | follows_letter))
        hashes = np.zeros_like(self.letters)
        for n in range(1, MAX_NGRAM + 1):
            hashes = (
                np.roll(hashes, 1) * follows_letter + self.letters + np.uint32(n << 24)
            ) * _HASH_MULTIPLIER
            features = (hashes >> (32 - n_bits)).view(np.int32)
            features[non_word_indices] = 1 << n_bits
            yield features


def _get_script(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return _COMBINING if category == "M" else NO_LETTER
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= code_point <= last for first, last in ranges):
            return script_id
    return OTHER_SCRIPT
