"""Detect and collapse periodic runs (consecutive repetitions of a word sequence) of any period in a text.

Adjacent entries of a text's suffix array are connected by an edge weighted by their longest common prefix (LCP).
Processing the edges in descending weight order, as in Kruskal's algorithm, merges the suffixes into sets that share
ever shorter prefixes. Each set keeps its positions sorted. When a union at an LCP of L makes two positions q <= L apart
adjacent, the L + q words starting at the first have minimal period q: a shorter period would have put another position
between them. They form a run unless the period also holds one word earlier, in which case an earlier union found it.

A run of m words requires an LCP of at least m / 2, so lower-weight edges are never created, and ordinary prose has very
few edges. Texts are processed independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from tastemap.llm import spans
from tastemap.llm.batches import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    slice_by_bytes,
    split_words,
    to_struct_array,
)
from tastemap.llm.frames import unique_column_name, with_struct_fields
from tastemap.llm.position_sets import PositionSets
from tastemap.llm.suffixes import compute_lcp_array, sort_repeated_suffixes

MIN_RUN_WORDS = 12

_SLICE_BYTES = 2**19
_RUNS_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, n_dropped long, text string"


def collapse_runs(documents: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse each run in ``text`` to its first period, and add the ``runs`` and ``n_dropped`` columns.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. A run is a maximal periodic
    span of at least ``min_words`` words and two periods. ``runs`` lists the ``start``, ``length`` and minimal
    ``period`` of every run, including nested and overlapping ones, sorted by start and then period. A word is dropped
    if it lies after the first period of any run; ``n_dropped`` counts those. The remaining words keep their spacing.

    Texts with no runs, including null and empty ones, are unchanged. Long texts are searched in full. Rows are
    processed independently, so ids, nulls in other columns and duplicate rows have no effect. Other columns are
    preserved, and empty input gives an empty result.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least two words, not {min_words}")

    def collapse_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_batch(texts[row_slice], min_words)
                for row_slice in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    original_col = unique_column_name(documents, "original")
    collapsed = with_struct_fields(
        documents.withColumn(original_col, col("text")),
        arrow_udf(collapse_texts, _RUNS_RESULT_SCHEMA)("text"),
    )
    return collapsed.withColumn("text", coalesce("text", original_col)).drop(
        original_col
    )


def find_runs(symbols: np.ndarray, min_length: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for each run of at least ``min_length`` symbols. The last symbol must be unique."""
    min_lcp = (min_length + 1) // 2
    suffixes = sort_repeated_suffixes(symbols, min_lcp)
    lcp_array = compute_lcp_array(symbols, suffixes, min_lcp)
    edges = np.flatnonzero(lcp_array >= min_lcp)
    edges = edges[np.argsort(-lcp_array[edges], kind="stable")]

    text = memoryview(symbols)
    position_sets = PositionSets(memoryview(suffixes))
    for edge, lcp in zip(memoryview(edges), memoryview(lcp_array[edges])):
        for start, repeat_start in position_sets.unite(edge - 1, edge):
            period = repeat_start - start
            if (
                period <= lcp
                and text[start - 1] != text[repeat_start - 1]
                and lcp + period >= min_length
            ):
                yield start, period, lcp + period


def _collapse_batch(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return each text's runs, dropped word count and collapsed text (null if unchanged)."""
    symbols, text_offsets = _encode_words(texts)
    start, period, length = (
        np.array(sorted(find_runs(symbols, min_words)), dtype=np.int64)
        .reshape(-1, 3)
        .T.copy()
    )
    row_indices = np.searchsorted(text_offsets, start, side="right") - 1
    start -= text_offsets[row_indices]

    repeat_spans = list(zip((start + period).tolist(), (length - period).tolist()))
    n_dropped = np.zeros(len(texts), dtype=np.int64)
    collapsed_texts = [None] * len(texts)
    group_offsets, group_sizes = runs(row_indices)
    for offset, size, text in zip(
        group_offsets, group_sizes, as_bytes(texts.take(row_indices[group_offsets]))
    ):
        dropped_spans = spans.merge_spans(repeat_spans[offset : offset + size])
        n_dropped[row_indices[offset]], collapsed_texts[row_indices[offset]] = sum(
            n_words for _, n_words in dropped_spans
        ), spans.without(text, dropped_spans)
    return to_struct_array(
        runs=to_list_array(
            to_struct_array(start=start, length=length, period=period),
            np.bincount(row_indices, minlength=len(texts)),
        ),
        n_dropped=n_dropped,
        text=pa.array(collapsed_texts, pa.binary()).cast(pa.string(), safe=False),
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words of all texts as one integer array, and return it with each text's start offset.

    Each text gets its own symbol range and end sentinel, so one suffix array covers them all with no cross-text match.
    """
    words, n_words = split_words(texts)
    encoded = words.dictionary_encode()
    text_offsets = lengths_to_offsets(n_words + 1)[:-1]
    symbols = np.repeat(
        np.arange(len(texts)) * (len(encoded.dictionary) + 1), n_words + 1
    )
    symbols[concat_ranges(text_offsets, n_words)] += encoded.indices.to_numpy() + 1
    return symbols, text_offsets
