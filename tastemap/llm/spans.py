"""Utilities for merging word spans and removing them from text. A span is a ``(start, n_words)`` tuple."""

from __future__ import annotations

import re
from collections.abc import Iterable


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans and return them sorted by start."""
    intervals = []
    for start, n_words in sorted(spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], start + n_words)
        else:
            intervals.append([start, start + n_words])
    return [(start, end - start) for start, end in intervals]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove ``spans``, as returned by :func:`merge_spans`, from ``text``.

    Of the two whitespace separators around an interior span, the one with more line breaks is kept.
    """
    tokens = re.split(rb"(\S+)", text)
    parts, cursor = [], 0
    for start, n_words in spans:
        left_sep = 2 * start
        right_sep = 2 * (start + n_words)
        parts += tokens[cursor:left_sep]
        if left_sep > 0 and right_sep < len(tokens) - 1:
            parts.append(
                max(
                    tokens[left_sep],
                    tokens[right_sep],
                    key=lambda sep: sep.count(b"\n"),
                )
            )
        cursor = right_sep + 1
    return b"".join(parts + tokens[cursor:])
