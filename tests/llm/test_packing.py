"""Test that packing emits each token exactly once, fills sequences, and groups similar documents together."""

import random
from collections import Counter
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm.hilbert import hilbert_key
from tastemap.llm.packing import assemble_sequences, pack_along_curve
from tastemap.llm.settings import PACKING_TOKENIZER
from tastemap.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tastemap.sources.tables import from_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

FRAGMENTS = [*" \n\t\r\x1c\x85  　'.1éa梦🦜", "  ", "'s", "'ll", "the", "<|endoftext|>"]


def load_encoder(file_name):
    return CachingEncoder(
        Path(resolve_tokenizer_path(file_name)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return load_encoder(request.param)


def packed(documents, sequence_length):
    return pack_along_curve(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        sequence_length=sequence_length,
    )


def collect_sorted(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    token_ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_packing_matches_reference_implementation(spark):
    rng = random.Random(3)
    tokenizer = load_encoder(PACKING_TOKENIZER).tokenizer
    texts = [random_text(rng, rng.randrange(40)) for _ in range(80)] * 2
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    projection = np.random.default_rng(0).integers(
        -127, 128, (4, tokenizer.get_vocab_size()), dtype=np.int8
    )
    points = [projection[:, doc_tokens].sum(axis=1) for doc_tokens in token_ids]
    cells = [
        [round((x / np.linalg.norm(point) + 1) / 2 * (2**15 - 1)) for x in point]
        for point in points
    ]
    grid_df = from_rows(spark, cells, "a long, b long, c long, d long")
    keys = [
        row[0]
        for row in grid_df.select(
            hilbert_key([grid_df[axis] for axis in "abcd"], 15)
        ).collect()
    ]
    stream = [
        token
        for n in sorted(range(len(texts)), key=keys.__getitem__)
        for token in token_ids[n]
    ]

    sequences = sorted(
        assemble_sequences(packed(make_documents(spark, texts), 64)).collect()
    )
    expected = [stream[begin : begin + 64] for begin in range(0, len(stream), 64)]
    assert [
        np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences
    ] == expected


def test_edge_case_rows_fill_all_but_last_sequence(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    tokenizer = load_encoder(PACKING_TOKENIZER).tokenizer
    texts = [
        None,
        "",
        "twice",
        "twice",
        random_text(rng, 30_000),
        *["a copy"] * 30,
        *[random_text(rng, n) for n in range(60)],
    ]
    doc_ids = [None, 1, 2, 2, *range(3, len(texts) - 1)]
    result = packed(with_clashing_columns(make_documents(spark, texts, doc_ids)), 64)
    pieces = collect_sorted(result)

    position, documents = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 64
        ) and 0 < piece.length <= 64 - piece.offset
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    expected = [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]
    actual = Counter(
        (doc_id, n_tokens, tuple(token_ids))
        for doc_id, n_tokens, token_ids in documents
    )
    assert actual == Counter(zip(doc_ids, map(len, expected), expected))

    sequences = sorted(assemble_sequences(result).collect())
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        piece.ids for piece in pieces
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}


def test_adjacent_documents_mostly_share_topic(spark):
    rng = random.Random(2)
    topics = ["ka lo mi", "ren tu sha", "po vin de", "bö sch ei", "or ux ia"]
    texts = [random_text(rng, 200, topics[n % 5]) for n in range(200)]
    topic_order = [
        doc_id % 5
        for doc_id, _ in groupby(
            piece.doc_id
            for piece in collect_sorted(packed(make_documents(spark, texts), 512))
        )
    ]
    assert sum(left != right for left, right in pairwise(topic_order)) < 20


def test_handles_empty_table(spark):
    assert packed(make_documents(spark, []), 64).collect() == []
