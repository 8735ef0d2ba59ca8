"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content:

1. A window's *anchor* is its word n-gram with the lowest hash (a minimizer). Equal windows have equal anchors,
   so a window whose anchor occurs in no other document cannot be a duplicate.
2. The remaining windows get a *route*, a partition key derived from the first document section that contains their
   anchor. Adjacent windows usually share a route and are shuffled together as one *passage*. A long, widely quoted
   source is therefore spread over many routes.
3. Each task indexes one size-bounded shard of routes at a time and queries the index with the passages. It emits a
   span wherever the matching statistics against earlier documents reach the window length.
4. Anchors shared by many documents are salted across several routes. The few windows that occur first within a
   salted route are then repartitioned by their full content and compared in a second pass of step 3.

Hashes are used only for partitioning. Matching compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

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
from tastemap.llm.fm_index import FmIndex
from tastemap.llm.frames import unique_column_name, with_struct_fields, join_lookup
from tastemap.llm.spans import merge_spans, without
from tastemap.operators.joins import shuffle_partitions

# Anchors are salted so that each route gets at most about this many documents per anchor. Does not affect results.
DOCUMENTS_PER_ROUTE = 128
# Number of windows per document section, which bounds the number of anchors per route.
SECTION_WINDOWS = 512
# Bytes of text that a task processes or indexes at a time.
SHARD_BYTES = 2**22

# Each row is a run of ``n_words`` words found at ``starts`` in a document. A null ``passage`` marks a known duplicate.
_RUNS = "route long, doc_id long, starts array<long>, n_words long, is_salted boolean, passage binary"
_WINDOWS_PER_BATCH = 2**16
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    documents: DataFrame, window_words: int = 13, anchor_words: int | None = None
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and all windows are matched against the
    original input. ``text`` preserves the spacing between the remaining words. ``removed_spans`` lists the ``start``
    and ``n_words`` of each removed span, measured in input words, and ``n_removed`` is the total word count removed.

    Null, empty and short texts are unchanged, as are repeats within a single document; long texts are not truncated.
    Duplicate rows are not matched against each other and get the same result. Rows with a null id are excluded from
    matching. Other columns are preserved, and empty input produces an empty result.

    ``anchor_words`` defaults to half the window and does not affect results: longer anchors are more likely to be
    unique, but there are more of them.
    """
    config = _WindowConfig(window_words, anchor_words or max(window_words // 2, 1))
    if not 1 <= config.anchor_words <= config.window_words:
        raise ValueError("anchor_words must be from 1 to window_words")
    passages = _route_passages(documents, config)
    duplicates = _search_passages(
        _search_passages(passages, window_words), window_words
    )

    spans_col = unique_column_name(documents, "spans")
    duplicates = duplicates.withColumn("start", explode("starts"))
    doc_spans = duplicates.groupBy("doc_id").agg(
        collect_set(struct("start", "n_words")).alias(spans_col)
    )
    remove_udf = arrow_udf(
        _remove_spans,
        "text string, removed_spans array<struct<start:long,n_words:long>>, n_removed long",
    )
    return with_struct_fields(
        join_lookup(documents, doc_spans, "doc_id"), remove_udf("text", spans_col)
    ).drop(spans_col)


@dataclass(frozen=True)
class _WindowConfig:
    window_words: int
    anchor_words: int


class _Windows:
    """Sliding word windows over an array of texts.

    For each window, ``row`` is the index of its text, ``start`` is its word offset within that text, and ``place``
    is its offset in the flattened word array.
    """

    def __init__(self, texts: pa.Array, window_words: int) -> None:
        self.window_words = window_words
        self.words, self.lengths = split_words(texts)
        encoded = self.words.dictionary_encode()
        self.symbols = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        counts = np.maximum(self.lengths - window_words + 1, 0)
        self.begins = lengths_to_offsets(self.lengths)[:-1]
        self.row, self.place = np.repeat(np.arange(len(texts)), counts), concat_ranges(
            self.begins, counts
        )
        self.start = self.place - self.begins[self.row]

    def anchors(self, anchor_words: int) -> np.ndarray:
        """Return each window's minimum hash over its n-grams of ``anchor_words`` words."""
        if not len(self.place):
            return np.zeros(0, dtype=np.int64)
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )[self.symbols]
        hashes = word_hashes
        for offset in range(1, anchor_words):
            hashes = hashes[:-1] * _MIXER + word_hashes[offset:]
        for _ in range(self.window_words - anchor_words):
            hashes = np.minimum(hashes[:-1], hashes[1:])
        return hashes[self.place].view(np.int64)

    def symbols_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids of the texts in ``rows`` and the length of each text."""
        return (
            self.symbols[concat_ranges(self.begins[rows], self.lengths[rows])],
            self.lengths[rows],
        )

    def stretches(
        self, indices: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent windows with equal labels; return each run's offset in ``indices`` and its word count."""
        run_starts, n_windows = runs(
            self.row[indices], indices - np.arange(len(indices)), *labels
        )
        return run_starts, n_windows + self.window_words - 1

    def text(self, first_windows: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Return the ``n_words`` words starting at each of ``first_windows``, joined by spaces."""
        words = self.words.take(concat_ranges(self.place[first_windows], n_words)).cast(
            pa.binary()
        )
        return pc.binary_join(to_list_array(words, n_words), b" ")


def _route_passages(documents: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return the passages that may be duplicates or their sources, each with a route that co-locates its matches."""
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    anchors = texts.mapInArrow(
        partial(_extract_anchors, shape=shape), "doc_id long, anchor long, section long"
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("section").alias("source"), count("*").alias("n_documents")
    )
    n_salts = ceil(col("n_documents") / DOCUMENTS_PER_ROUTE)
    # Round up to a power of two so that a passage's anchors get the same salt even if their counts differ slightly.
    n_bits = ceil(log2(n_salts)).alias("n_bits")
    shared_anchors = anchor_stats.filter(col("n_documents") > 1).select(
        "anchor", "source", n_bits
    )
    salt = pmod(xxhash64("doc_id"), F.pow(lit(2), "n_bits").cast("long"))
    route = struct(
        "anchor",
        xxhash64("source", salt).alias("route"),
        (col("n_bits") > 0).alias("is_salted"),
    )
    routes_col = unique_column_name(documents, "routes")
    # A derived join key forces a separate shuffle, so a hot anchor's skewed partition can be split.
    join_condition = bitwise_not("anchor") == bitwise_not("shared_anchor")
    matched_anchors = anchors.join(
        shared_anchors.withColumnRenamed("anchor", "shared_anchor"), join_condition
    )
    routes = matched_anchors.groupBy("doc_id").agg(
        collect_list(route).alias(routes_col)
    )

    # Keep all columns so that this join and the final one reuse a single shuffle of the documents.
    routed = join_lookup(documents, routes, "doc_id")
    column_map = {"doc_id": "doc_id", "text": "text", routes_col: "routes"}
    routed = routed.toDF(
        *[
            column_map.get(name, f"other_{index}")
            for index, name in enumerate(routed.columns)
        ]
    )
    return routed.mapInArrow(partial(_extract_passages, shape=shape), _RUNS)


def _search_passages(passages: DataFrame, window_words: int) -> DataFrame:
    """Return the duplicate spans in ``passages``, plus any windows left unresolved on salted routes."""
    # The search is expensive relative to its input size; an explicit partition count stops AQE from coalescing.
    partitioned = passages.repartition(
        shuffle_partitions(passages.sparkSession), "route"
    )
    ordered = partitioned.sortWithinPartitions("route", "doc_id", "starts")
    return ordered.mapInArrow(partial(_search_shards, window_words=window_words), _RUNS)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], SHARD_BYTES):
            windows = _Windows(batch["text"][chunk], shape.window_words)
            anchors = windows.anchors(shape.anchor_words)
            run_starts, _ = runs(windows.row, anchors)
            doc_id = batch["doc_id"][chunk].to_numpy()[windows.row[run_starts]]
            # Section ids are used only to derive routes, so overflow from a very large doc_id is harmless.
            section = (doc_id << 24) + windows.start[run_starts] // SECTION_WINDOWS
            occurrences = pa.table(
                {"doc_id": doc_id, "anchor": anchors[run_starts], "section": section}
            )
            earliest = occurrences.group_by(
                ["doc_id", "anchor"], use_threads=False
            ).aggregate([("section", "min")])
            yield from earliest.rename_columns(occurrences.column_names).to_batches()


def _extract_passages(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], SHARD_BYTES):
            rows = batch[chunk].select(["doc_id", "text", "routes"]).drop_null()
            if not len(rows):
                continue
            windows, routes = (
                _Windows(rows["text"], shape.window_words),
                rows["routes"].flatten(),
            )
            route_idx = (
                pc.index_in(windows.anchors(shape.anchor_words), routes.field("anchor"))
                .fill_null(-1)
                .to_numpy()
            )
            candidates = np.flatnonzero(route_idx >= 0)
            route, is_salted = (
                np.asarray(routes.field(name))[route_idx[candidates]]
                for name in ("route", "is_salted")
            )
            run_starts, n_words = windows.stretches(candidates, route, is_salted)
            first = candidates[run_starts]
            doc_id = rows["doc_id"].cast(pa.int64()).to_numpy()[windows.row[first]]
            starts = to_list_array(windows.start[first], np.ones_like(first))
            passages = windows.text(first, n_words)
            yield _build_runs_batch(
                route[run_starts],
                doc_id,
                starts,
                n_words,
                is_salted[run_starts],
                passages,
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by route and id into shards and search each one. Known duplicates pass through."""
    shard, n_carried, n_bytes = [], 0, 0
    for batch in batches:
        yield batch.filter(batch["passage"].is_null())
        batch = batch.drop_null()
        for chunk in slice_by_bytes(batch["passage"], SHARD_BYTES // 8 + 1):
            shard.append(batch[chunk])
            n_bytes += shard[-1]["passage"].nbytes
            if n_bytes >= SHARD_BYTES and len(shard[-1]):
                passages = pa.concat_batches(shard)
                yield from _search_shard(passages, n_carried, window_words)
                # The last route may continue in the next shard, so carry its passages over to be indexed there too.
                carryover = passages.filter(
                    pc.equal(passages["route"], passages["route"][-1])
                )
                shard = [
                    carryover.take(_first_occurrence_indices(carryover["passage"]))
                ]
                n_bytes = 0
                n_carried = len(shard[0])
    if sum(map(len, shard)) > n_carried:
        yield from _search_shard(pa.concat_batches(shard), n_carried, window_words)


def _search_shard(
    shard: pa.RecordBatch, n_carried: int, window_words: int
) -> Iterator[pa.RecordBatch]:
    route, doc_id, is_salted = (
        np.asarray(shard[name]) for name in ("route", "doc_id", "is_salted")
    )
    windows = _Windows(shard["passage"].cast(pa.string(), safe=False), window_words)
    unique_ids, rank = np.unique(doc_id, return_inverse=True)

    # Within a route, the first document cannot be a duplicate and the last cannot be a source.
    route_starts, route_sizes = runs(route)
    is_query = (rank > np.repeat(rank[route_starts], route_sizes)) & (
        np.arange(len(shard)) >= n_carried
    )
    sources = np.flatnonzero(
        rank < np.repeat(rank[route_starts + route_sizes - 1], route_sizes)
    )
    sources = sources[np.argsort(rank[sources], kind="stable")]
    sources = sources[_first_occurrence_indices(shard["passage"].take(sources))]

    index = FmIndex(
        *windows.symbols_of(sources),
        rank[sources],
        len(windows.vocabulary),
        len(unique_ids),
    )
    match_lengths = index.matching_statistics(
        *windows.symbols_of(is_query), rank[is_query], window_words
    )
    is_duplicate = is_query[windows.row]
    is_duplicate[is_duplicate] = match_lengths >= window_words

    yield _build_duplicate_spans(shard, windows, np.flatnonzero(is_duplicate))
    is_unresolved = ~is_duplicate & is_salted[windows.row] & (windows.row >= n_carried)
    yield from _reroute_unresolved_windows(
        shard, windows, np.flatnonzero(is_unresolved)
    )


def _build_duplicate_spans(
    shard: pa.RecordBatch, windows: _Windows, matched: np.ndarray
) -> pa.RecordBatch:
    """Convert a shard's ``matched`` windows to word spans in their original documents."""
    run_starts, n_words = windows.stretches(matched)
    rows = windows.row[matched[run_starts]]
    offsets = windows.start[matched[run_starts]]
    doc_id = np.asarray(shard["doc_id"])[rows]
    starts = shard["starts"].take(rows)
    n_starts = np.asarray(starts.value_lengths())
    starts = to_list_array(
        np.asarray(starts.flatten()) + np.repeat(offsets, n_starts), n_starts
    )
    return _build_runs_batch(
        doc_id, doc_id, starts, n_words, False, pa.nulls(len(rows), pa.binary())
    )


def _reroute_unresolved_windows(
    shard: pa.RecordBatch, windows: _Windows, unmatched: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Reroute the unmatched windows of salted passages by content hash.

    A window repeated within a document is emitted once per batch, with all of its start offsets.
    """
    if not len(unmatched):
        return
    content_hashes = windows.anchors(windows.window_words)
    doc_id = np.asarray(shard["doc_id"])
    start = np.asarray(pc.list_element(shard["starts"], 0))
    for indices in np.array_split(unmatched, len(unmatched) // _WINDOWS_PER_BATCH + 1):
        rows = windows.row[indices]
        n_words = np.full(len(indices), windows.window_words)
        passages = windows.text(indices, n_words)
        passage_ids = passages.dictionary_encode().indices.to_numpy()
        order = np.lexsort((passage_ids, doc_id[rows]))
        run_starts, n_starts = runs(doc_id[rows][order], passage_ids[order])
        first = order[run_starts]
        starts = to_list_array((start[rows] + windows.start[indices])[order], n_starts)
        yield _build_runs_batch(
            content_hashes[indices[first]],
            doc_id[rows[first]],
            starts,
            n_words[first],
            False,
            passages.take(first),
        )


def _first_occurrence_indices(passages: pa.Array) -> np.ndarray:
    """Return the index of each distinct passage's first occurrence, in ascending order."""
    return np.unique(
        passages.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]


def _build_runs_batch(
    route: np.ndarray,
    doc_id: np.ndarray,
    starts: pa.ListArray,
    n_words: np.ndarray,
    is_salted: np.ndarray | bool,
    passage: pa.Array,
) -> pa.RecordBatch:
    columns = [route, doc_id, starts, n_words, np.full(len(route), is_salted), passage]
    return pa.record_batch(columns, [field.split()[0] for field in _RUNS.split(",")])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in slice_by_bytes(texts, SHARD_BYTES):
        has_spans = spans[chunk].is_valid()
        merged = [
            merge_spans(tuple(span.values()) for span in doc_spans or [])
            for doc_spans in spans[chunk].to_pylist()
        ]
        cleaned = pa.array(
            map(
                without, as_bytes(texts[chunk].filter(has_spans)), filter(None, merged)
            ),
            pa.binary(),
        )
        results.append(
            to_struct_array(
                text=pc.replace_with_mask(
                    texts[chunk], has_spans, cleaned.cast(texts.type, safe=False)
                ),
                removed_spans=pa.array(
                    merged,
                    pa.list_(pa.struct({"start": pa.int64(), "n_words": pa.int64()})),
                ),
                n_removed=pa.array(
                    [sum(n_words for _, n_words in doc_spans) for doc_spans in merged],
                    pa.int64(),
                ),
            )
        )
    return pa.concat_arrays(results)
