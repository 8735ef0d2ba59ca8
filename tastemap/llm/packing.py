"""Pack documents into training sequences so that similar documents are adjacent.

Each document's bag of tokens is randomly projected to a few dimensions. Documents are range-partitioned and sorted by
the Hilbert key of the normalized vector, concatenated, and split every ``sequence_length`` tokens, so only the last
sequence can be short. Positions are distributed prefix sums, so each task processes only its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from tastemap.llm.batches import to_list_array, lengths_to_offsets, slice_by_bytes
from tastemap.llm.hilbert import hilbert_key
from tastemap.llm.tokens import CachingEncoder, pack_token_ids
from tastemap.operators.ordering import with_exclusive_prefix_sums
from tastemap.workspace import stored

_ID_BYTES = 4
_SLICE_BYTES = 2**22


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    n_dimensions: int = 4,
) -> DataFrame:
    """Pack documents in Hilbert curve order and return one row per piece of a document in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A piece contains
    ``length`` tokens from position ``start`` of the document, stored in ``ids`` as little-endian unsigned 32-bit
    integers, and is placed at ``offset`` in sequence ``sequence_id``. ``curve_key`` is the document's Hilbert key.

    Null or empty texts are encoded as just ``end_id``. Long texts span as many sequences as needed. Ties on
    ``curve_key`` are broken by ``doc_id``, nulls first. Rows are not deduplicated. Other columns are ignored, and
    empty input gives empty output. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    n_bits = min(62 // max(n_dimensions, 1), 30)
    curve_key = hilbert_key(
        [col("cell")[axis] for axis in range(n_dimensions)], n_bits
    ).alias("curve_key")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _tokenize,
        definition=tokenizer_broadcast,
        end_id=end_id,
        n_dimensions=n_dimensions,
        n_bits=n_bits,
    )
    tokenized_df = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, doc_tokens long, ids binary, cell array<long>"
    )
    row_id = monotonically_increasing_id().alias("row")
    tokenized_df = stored(
        tokenized_df.select(row_id, curve_key, "doc_id", "doc_tokens", "ids"), "tokens"
    )

    sort_keys = ["curve_key", "doc_id", "row"]
    positions_df = with_exclusive_prefix_sums(
        tokenized_df.drop("ids"), sort_keys, {"position": col("doc_tokens")}
    ).select("row", "position")
    return _split_into_pieces(tokenized_df.join(positions_df, "row"), sequence_length)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(positioned_df: DataFrame, sequence_length: int) -> DataFrame:
    def to_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    doc_begin = col("position")
    doc_end = col("position") + col("doc_tokens")
    exploded_df = positioned_df.withColumn(
        "sequence_id",
        explode(sequence(to_sequence_id(doc_begin), to_sequence_id(doc_end - 1))),
    )
    sequence_begin = col("sequence_id") * sequence_length
    piece_begin = greatest(doc_begin, sequence_begin)
    piece_end = least(doc_end, sequence_begin + sequence_length)
    start = piece_begin - doc_begin
    length = piece_end - piece_begin
    return exploded_df.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        col("ids")
        .substr((start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int"))
        .alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_begin - sequence_begin).alias("offset"),
        "curve_key",
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    n_dimensions: int,
    n_bits: int,
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition.value)
    vocab_size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    # Map each token id to a fixed random vector. Integer weights make the sums independent of summation order.
    projection = np.random.default_rng(0).integers(
        -127, 128, (n_dimensions, vocab_size), dtype=np.int8
    )
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids, lengths = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            cells = to_list_array(
                _project_to_grid_cells(ids, lengths, projection, n_bits).ravel(),
                np.full(len(lengths), n_dimensions),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "doc_tokens": lengths,
                    "ids": pack_token_ids(ids, lengths),
                    "cell": cells,
                }
            )


def _project_to_grid_cells(
    ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray, n_bits: int
) -> np.ndarray:
    """Quantize each document's projection to a grid cell, normalizing first so that document length has no effect."""
    ids, doc_offsets = ids.astype(np.intp), lengths_to_offsets(lengths)[:-1]
    vectors = np.stack(
        [
            np.add.reduceat(weights.take(ids), doc_offsets, dtype=np.int64)
            for weights in projection
        ],
        axis=1,
    )
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1
    )
    return np.rint((unit_vectors + 1) / 2 * (2**n_bits - 1)).astype(np.int64)
