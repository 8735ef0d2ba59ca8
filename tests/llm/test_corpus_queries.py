"""Test the built-in queries on the generated corpus against independently computed results."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, transform
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemap.llm import queries, settings
from tastemap.llm.tables import read_table
from tastemap.llm.tokens import resolve_tokenizer_path
from tastemap.sources.tables import table_path
from tests.llm.corpus import components, run_sql
from tests.llm.test_simhash import fingerprint, brute_force_near_pairs
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def documents(small_dir):
    return {
        row["doc_id"]: row
        for row in run_sql(small_dir, "SELECT * FROM documents").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
    ],
    ids=["top_inner_products", "repeated_passages", "exact_copy_groups"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    expected = run_sql(sample_dir, sql)
    assert result.columns == expected.schema.names
    assert_rows_equal(result, expected)


def test_hilbert_shards_are_complete_and_balanced(spark, small_dir, documents):
    rows = queries.hilbert_shards(spark, small_dir).collect()
    contents = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in contents.items()
    )
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(40), len(documents) // 40
    )


def test_pseudonymization_replaces_pii(spark, small_dir, documents):
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\d+(?:\.\d+){3}|\+1 \(\d+\) \d+-\d+")
    rows = queries.pseudonymized_documents(spark, small_dir).collect()
    assert sum(row.n_pseudonyms for row in rows) > 0
    for row in rows:
        original = documents[row.doc_id]["text"]
        assert not any(value in row.text for value in pii_pattern.findall(original))
        assert (row.text == original) == (row.n_pseudonyms == 0)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in run_sql(sample_dir, "SELECT doc_id, lang FROM documents").to_pylist()
    }
    held_out = [
        row
        for row in queries.document_languages(spark, sample_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in run_sql(sample_dir, "SELECT * FROM pages").to_pylist()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_links_near_duplicate_embeddings_and_keeps_unrelated_ones(
    spark, small_dir, tmp_path
):
    embeddings_df = read_table(spark, small_dir, "embeddings")
    perturbed = transform("embedding", lambda x, i: (x + (i % 2) / 50).cast("float"))
    duplicates_df = embeddings_df.filter("vec_id < 9").withColumns(
        {"vec_id": col("vec_id") + 1_000, "embedding": perturbed}
    )
    embeddings_df.union(duplicates_df).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    ids = [row.vec_id for row in embeddings_df.union(duplicates_df).collect()]
    expected = [(n, int(n % 1_000 < 9), n % 1_000, n < 1_000) for n in ids]
    assert_rows_equal(queries.embedding_near_copies(spark, str(tmp_path)), expected)


def test_piece_ids_match_sentencepiece(spark, small_dir, documents):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(settings.PIECE_MODEL)
    )
    actual = {
        row.doc_id: (row.ids, row.round_trips)
        for row in queries.piece_ids(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: (model.encode(row["text"]), True) for doc_id, row in documents.items()
    }


def test_packed_pieces_match_tokenizer_output(spark, small_dir, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(settings.PACKING_TOKENIZER))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, row in documents.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        assert (
            piece.doc_tokens == len(token_ids[piece.doc_id])
            and piece.offset + piece.length <= 2048
        )


def test_simhash_groups_match_brute_force(spark, small_dir, documents):
    ids = sorted(documents)
    fingerprints = [fingerprint(documents[doc_id]["text"]) for doc_id in ids]
    roots = components(range(len(ids)), brute_force_near_pairs(fingerprints, 2))
    assert_rows_equal(
        queries.simhash_groups(spark, small_dir),
        [(ids[n], f"{fingerprints[n]:016x}", ids[roots[n]]) for n in roots],
    )
