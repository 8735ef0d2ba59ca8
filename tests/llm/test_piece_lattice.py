"""Test that lattice encoding matches SentencePiece token IDs and that decoding round-trips the text."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit
from sentencepiece import SentencePieceProcessor

from tastemap.llm.piece_lattice import decode, encode
from tastemap.llm.piece_table import PieceTable
from tastemap.llm.settings import PIECE_MODEL
from tastemap.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(resolve_tokenizer_path(PIECE_MODEL))


def encode_and_decode(documents, table):
    return (
        encode(documents, table)
        .withColumn("decoded", decode(col("ids"), table))
        .collect()
    )


def test_token_ids_match_sentencepiece(spark, table):
    rng, pieces = random.Random(1), sorted(table.ids)
    texts = [
        "",
        " ",
        "  Hello  world\r\n\ta ",
        "naïve ﬁ 梦 🦜 \x00 <s> <0x41>",
        random_text(rng, 40_000),
    ]
    texts += [
        char * n + suffix
        for char in " a="
        for n in range(1, 50)
        for suffix in ("", "the")
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(300)]
    texts += ["".join(rng.choices("aeinrst ", k=200)) for _ in range(100)]
    rows = encode_and_decode(make_documents(spark, texts), table)
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert len(rows) == len(texts)
    assert [
        row.text
        for row in rows
        if row.ids != model.encode(row.text) or row.decoded != texts[row.doc_id]
    ] == []


def test_long_spans_without_boundaries_match_sentencepiece(spark, table):
    rng = random.Random(3)
    texts = [
        prefix + char * n
        for char in " a=-"
        for n in (127, 128, 129, 1025, 5003)
        for prefix in ("", "x")
    ]
    texts += [
        "".join(rng.choices(letters, k=20_000)) for letters in ("ACGT", "aeinrst", "ab")
    ]
    texts += ["the" * 3000, "ab" * 50_000]
    rows = encode(make_documents(spark, texts), table).collect()
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert len(rows) == len(texts)
    assert [
        row.doc_id for row in rows if row.ids != model.encode(texts[row.doc_id])
    ] == []


def test_unigram_encoding_finds_optimal_path(spark):
    rng = random.Random(2)
    pieces = sorted(
        {
            *"abc ",
            *("".join(rng.choices("abc ", k=rng.randint(2, 4))) for _ in range(40)),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    unigram_table = PieceTable(
        {piece: 256 + n for n, piece in enumerate(pieces)},
        scores,
        tuple(range(256)),
        is_bpe=False,
    )

    def compute_best_score(text):
        prefix_scores = [0.0]
        for end in range(1, len(text) + 1):
            candidates = [piece for piece in pieces if text.endswith(piece, 0, end)]
            prefix_scores.append(
                max(
                    prefix_scores[end - len(piece)] + scores[piece]
                    for piece in candidates
                )
            )
        return prefix_scores[-1]

    texts = [
        "".join(rng.choices("abc ", k=length)) for length in [40] * 40 + [3000] * 3
    ]
    for row in encode_and_decode(
        make_documents(spark, texts + [piece * 700 for piece in pieces[:10]]),
        unigram_table,
    ):
        assert sum(
            scores[pieces[token_id - 256]] for token_id in row.ids
        ) == pytest.approx(compute_best_score(f" {row.text}"))
        assert row.decoded == row.text


def test_handles_nondeterministic_partitioning(spark, table):
    rng = random.Random(4)
    texts = [random_text(rng, 10) for _ in range(40)]
    nondeterministic_df = make_documents(spark, texts).repartition(
        3, expr("reflect('java.lang.Math', 'random')")
    )
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert [
        row.ids for row in sorted(encode(nondeterministic_df, table).collect())
    ] == model.encode(texts)


def test_handles_edge_case_rows(spark, table):
    texts = [None, "twice", "twice", "ab" * 20_000, "a▁b"]
    rows = encode_and_decode(
        with_clashing_columns(make_documents(spark, texts, [None, 1, 1, 2, 3])), table
    )
    rows.sort(key=lambda row: row.doc_id or 0)
    assert [row.decoded for row in rows] == [*texts[:4], "a b"] and rows[0].ids is None
    assert encode(make_documents(spark, []), table).collect() == []
    edge_case_ids = lit([1, table.ids[" a"], None, -5, 10**6, table.byte_ids[0xFF], 2])
    assert (
        spark.range(1).select(decode(edge_case_ids, table).alias("text")).first().text
        == "a�"
    )
