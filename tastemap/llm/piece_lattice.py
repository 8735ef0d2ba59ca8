"""SentencePiece encoding over a lattice built with relational operators, and decoding.

Texts are split into words at boundaries that no piece can span. Each distinct word is segmented once: its substrings
are exploded, equi-joined to the piece table, grouped by word, and reduced by Viterbi in a higher-order aggregate. Each
input partition then receives the token ids of its own words. As a result, a frequent word costs one row per partition,
the corpus vocabulary is never broadcast, and the texts are shuffled only once, in compressed form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_insert,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    exists,
    explode,
    first,
    get,
    greatest,
    instr,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    startswith,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from tastemap.llm.batches import to_list_array, runs, slice_by_bytes
from tastemap.llm.frames import let, literal_array
from tastemap.llm.piece_table import PieceTable
from tastemap.llm.piece_words import WordSplitter
from tastemap.operators.joins import shuffle_partitions
from tastemap.workspace import stored

_SLICE_BYTES = 2**21
_WORDS_PER_REQUEST = 2**20
# Each word explodes into dozens of edges, so words are spread over this multiple of the session's shuffle partitions.
_LATTICE_SPREAD = 3


def encode(
    documents: DataFrame, table: PieceTable, is_stored: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``text`` and SentencePiece token ``ids``.

    Null text gives null ids, and empty text an empty array. Unknown characters fall back to byte tokens. Texts and
    words of any length are encoded exactly. Ties between paths are broken by the longer last piece. Every row is
    encoded, regardless of duplicates or its id. Other columns are ignored, and empty input gives an empty result.

    The texts are read twice and must be partitioned identically both times, so they are materialized first. Set
    ``is_stored`` to skip that copy when ``documents`` is read directly from files.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    texts = (texts if is_stored else stored(texts, "texts")).select(
        spark_partition_id().alias("part"), "*"
    )
    inner_pairs = np.array(table.inner_pairs(), dtype=np.int32).reshape(-1, 2)
    broadcast_scores = documents.sparkSession.sparkContext.broadcast(dict(table.scores))
    splitter_factory = partial(
        WordSplitter, inner_pairs, broadcast_scores, table.max_length, table.is_bpe
    )
    n_partitions = shuffle_partitions(documents.sparkSession)
    partition_words = texts.mapInArrow(
        partial(_emit_distinct_words, new_cutter=splitter_factory),
        "part int, word string",
    )
    repartitioned_words = partition_words.repartition(
        _LATTICE_SPREAD * n_partitions, "word"
    )
    segmented = segment_words(
        repartitioned_words.groupBy("word").agg(collect_list("part").alias("parts")),
        table,
    )
    compact_ids = col("ids").cast(
        "array<short>" if len(table.contents()) <= 2**15 else "array<int>"
    )
    word_lookup = segmented.select(explode("parts").alias("part"), "word", compact_ids)

    combined = word_lookup.unionByName(
        texts.mapInArrow(_serialize_document_slices, "part int, bundle binary"),
        allowMissingColumns=True,
    )
    lookup_rows_first = combined.repartitionById(
        n_partitions, "part"
    ).sortWithinPartitions("part", col("word").isNull())
    tokenize = partial(_tokenize_partition, new_cutter=splitter_factory)
    return lookup_rows_first.mapInArrow(
        tokenize, "doc_id long, text string, ids array<int>"
    )


def decode(ids: Column, table: PieceTable) -> Column:
    """Decode an array of token ids to text. A null array gives null.

    Control, unknown and null ids are skipped, and invalid UTF-8 bytes become U+FFFD. As in SentencePiece, a U+2581 in
    the original text is decoded as a space.
    """
    hex_pieces = literal_array(
        [content.hex() for content in table.contents()], "string"
    )
    decoded_bytes = unhex(
        array_join(transform(ids, lambda token_id: get(hex_pieces, token_id)), "")
    )
    without_leading_space = let(
        decoded_bytes,
        lambda content: substr(content, startswith(content, lit(b" ")).cast("int") + 1),
    )
    return make_valid_utf8(without_leading_space.cast("string"))


def segment_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """Add the token ``ids`` on the best path through each word's lattice. ``words`` must have one row per ``word``."""
    # The aggregation sorts the edges by word, which is cheap if the words are already sorted.
    end_positions = words.sortWithinPartitions("word").withColumn(
        "end", explode(sequence(lit(1), F.length("word")))
    )
    # BPE allows exactly one step to each position. If no multi-character piece fits, it is a character with no edge.
    min_length = 2 if table.is_bpe else 1
    starts = sequence(
        *[greatest(col("end") - n, lit(0)) for n in (table.max_length, min_length)]
    )
    length = col("end") - col("start")
    piece = substring("word", col("start") + 1, length)
    substrings = end_positions.withColumn("start", explode(starts)).withColumn(
        "piece", piece
    )
    edges = substrings.join(broadcast(table.rows(words.sparkSession)), "piece", "left")
    edges = edges.filter(col("id").isNotNull() | (length == 1))

    merge_fields = [
        (col("start") + col("n_left")).alias("seam"),
        (col("n_left") - 1).alias("left_index"),
        (length - col("n_left") - 1).alias("right_index"),
    ]
    edge_fields = (
        ["rank", "first_until", "last_until", *merge_fields]
        if table.is_bpe
        else ["score"]
    )
    # Wrapping the struct in a generator builds it with codegen, rather than by interpretation in the aggregate.
    edge = explode(array(struct("end", "start", "id", *edge_fields))).alias("edge")
    passthrough_cols = [name for name in words.columns if name != "word"]
    edges = edges.select(
        "word",
        edge,
        *[when(col("end") == 1, col(name)).alias(name) for name in passthrough_cols],
    )
    passthrough_aggs = [
        first(name, ignorenulls=True).alias(name) for name in passthrough_cols
    ]
    lattices = edges.groupBy("word").agg(
        sort_array(collect_list("edge")).alias("edges"), *passthrough_aggs
    )
    return lattices.select(
        *words.columns, _viterbi(col("word"), col("edges"), table).alias("ids")
    )


def _viterbi(word: Column, edges: Column, table: PieceTable) -> Column:
    """Find the best last step to each position, then backtrack. ``edges`` must be sorted by end, longest first."""
    hot_fields = ("start", "end", "seam") if table.is_bpe else ("start", "end")

    def to_step(edge: Column) -> Column:
        return struct(
            lit(0.0).alias("total"),
            *[edge[name].alias(name) for name in hot_fields],
            edge.alias("edge"),
        )

    def find_best_path(steps: Column) -> Column:
        def relax(best_steps: Column, step: Column) -> Column:
            previous = get(best_steps, step["start"])
            is_first = size(best_steps) <= step["end"]
            if table.is_bpe:
                # Every valid path scores 0, so the first valid step to a position is the best one.
                updated = array_insert(best_steps, step["end"] + 1, step)
                return when(
                    is_first & _is_valid_transition(previous, step, steps), updated
                ).otherwise(best_steps)
            path_score = previous["total"] + coalesce(step["edge"]["score"], lit(0.0))
            updated = array_append(
                F.slice(best_steps, 1, step["end"]), step.withField("total", path_score)
            )
            return when(
                is_first | (path_score > get(best_steps, step["end"])["total"]), updated
            ).otherwise(best_steps)

        # Any step can seed position 0: only its total is ever read, and all steps start with a total of 0.
        return aggregate(
            steps,
            array(get(steps, 0)),
            relax,
            lambda best_steps: _backtrack(word, best_steps, table),
        )

    return let(transform(edges, to_step), find_best_path)


def _is_valid_transition(previous: Column, step: Column, steps: Column) -> Column:
    """Check that no merge in ``steps`` crosses the two pieces' boundary. A null ``previous`` is a single character."""

    def crosses_boundary(candidate: Column) -> Column:
        merge = candidate["edge"]
        is_left_unmerged = merge["rank"] < get(
            previous["edge"]["last_until"], merge["left_index"]
        )
        is_left_available = when(previous.isNull(), merge["left_index"] == 0).otherwise(
            is_left_unmerged
        )
        is_right_available = merge["rank"] <= get(
            step["edge"]["first_until"], merge["right_index"]
        )
        return candidate["seam"].eqNullSafe(step["start"]) & (
            is_left_available & is_right_available
        ).eqNullSafe(True)

    return (step["start"] == 0) | ~exists(steps, crosses_boundary)


def _backtrack(word: Column, best_steps: Column, table: PieceTable) -> Column:
    """Collect token ids by following ``best_steps`` back from the word's end. Unknown characters use byte fallback."""
    alphabet = sorted(piece for piece in table.ids if len(piece) == 1)
    character_ids = literal_array(
        [None, *[table.ids[character] for character in alphabet]], "int"
    )
    byte_ids = literal_array(table.byte_ids, "int")

    def extend_path(path: Column, position: Column) -> Column:
        step = get(best_steps, position)
        character = substring(word, position, lit(1))
        token_id = coalesce(
            step["edge"]["id"], character_ids[instr(lit("".join(alphabet)), character)]
        )
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        fallback_ids = transform(
            hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")]
        )
        ids = when(token_id.isNull(), concat(fallback_ids, path["ids"])).otherwise(
            array_prepend(path["ids"], token_id)
        )
        extended_path = struct(
            coalesce(step["start"], position - 1).alias("start"), ids.alias("ids")
        )
        return when(path["start"] == position, extended_path).otherwise(path)

    empty_path = struct(
        F.length(word).alias("start"), array().cast("array<int>").alias("ids")
    )
    return aggregate(sequence(F.length(word), lit(1)), empty_path, extend_path)["ids"]


def _emit_distinct_words(
    batches: Iterator[pa.RecordBatch], new_cutter: Callable[[], WordSplitter]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's words, deduplicated as far as bounded memory allows and sorted so they compress well."""
    splitter, buffered_words = new_cutter(), []

    def build_batch(words: pa.Array, partition_id: pa.Scalar) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": pa.repeat(partition_id, len(words)), "word": words.sort()}
        )

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            buffered_words.append(splitter.words(batch["text"][row_slice])[0].unique())
            if sum(map(len, buffered_words[1:])) > _WORDS_PER_REQUEST:
                buffered_words = [pa.chunked_array(buffered_words).unique()]
                if len(buffered_words[0]) > _WORDS_PER_REQUEST:
                    yield build_batch(buffered_words.pop(), batch["part"][0])
    if buffered_words:
        yield build_batch(pa.chunked_array(buffered_words).unique(), batch["part"][0])


def _serialize_document_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each slice of documents to one zstd Arrow IPC value, compressing far better than the shuffle codec."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6), use_threads=False)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES // 2):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch(
                {"part": batch["part"][:1], "bundle": [sink.getvalue().to_pybytes()]}
            )


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch], new_cutter: Callable[[], WordSplitter]
) -> Iterator[pa.RecordBatch]:
    """Collect the word-to-ids lookup for each input partition, then use it to tokenize that partition's documents."""
    splitter = new_cutter()
    current_partition = None
    lookup_batches = []
    for batch in batches:
        partition_ids = np.asarray(batch["part"])
        is_lookup_row = np.asarray(batch["word"].is_valid())
        for start, length in zip(*runs(partition_ids, is_lookup_row)):
            rows = batch.slice(start, length)
            if partition_ids[start] != current_partition:
                current_partition = partition_ids[start]
                lookup_batches = [rows.select(["word", "ids"])[:0]]
            if is_lookup_row[start]:
                lookup_batches.append(rows.select(["word", "ids"]))
                continue
            lookup_batches = (
                [pa.concat_batches(lookup_batches)]
                if len(lookup_batches) > 1
                else lookup_batches
            )
            for row_slice in slice_by_bytes(rows["bundle"], _SLICE_BYTES // 2):
                document_batches = [
                    pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                    for payload in rows["bundle"][row_slice]
                ]
                yield _tokenize_documents(
                    pa.concat_batches(document_batches), lookup_batches[0], splitter
                )


def _tokenize_documents(
    documents: pa.RecordBatch, word_lookup: pa.RecordBatch, splitter: WordSplitter
) -> pa.RecordBatch:
    words, word_offsets = splitter.words(documents["text"])
    words = words.dictionary_encode()
    lookup_indices = np.full(len(words.dictionary) + 1, -1)
    lookup_indices[
        pc.index_in(word_lookup["word"].cast(pa.string()), words.dictionary).fill_null(
            -1
        )
    ] = np.arange(len(word_lookup))
    if (lookup_indices[:-1] < 0).any():
        raise RuntimeError(
            "the documents moved between partitions from one reading to the next; unset is_stored"
        )
    ids_per_word = (
        word_lookup["ids"]
        .take(lookup_indices[:-1])
        .cast(pa.list_(pa.int32()))
        .take(words.indices)
    )
    ids = to_list_array(
        ids_per_word.flatten(), np.diff(ids_per_word.offsets.to_numpy()[word_offsets])
    )
    ids = pa.ListArray.from_arrays(
        ids.offsets, ids.values, mask=documents["text"].is_null()
    )
    return pa.record_batch(
        {"doc_id": documents["doc_id"], "text": documents["text"], "ids": ids}
    )
