"""End-to-end tests that packed sequences reflect every pipeline stage and clean documents are unchanged."""

import random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tastemap.llm import settings
from tastemap.llm.tables import SCHEMAS
from tastemap.llm.tokens import resolve_tokenizer_path
from tastemap.sources.tables import from_rows, table_path
from tastemap.workspace import stored
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

# Synthetic card number for testing.
CARD_NUMBER = "4111 1111 1111 1111"


def build_corpus():
    rng = random.Random(1)
    clean_texts = [
        random_text(rng, n_words) for n_words in (300, 300, 300, 300, 40_000)
    ]
    passage = random_text(rng, 60)
    texts = [
        f"{clean_texts[0]}\n{passage}",
        clean_texts[1],
        clean_texts[1].upper(),
        f"{passage}\n{clean_texts[2]}",
        f"{clean_texts[3]} {CARD_NUMBER}",
        clean_texts[4],
    ]
    return clean_texts, [*texts, passage, None, "", "12 34", "αβγ δεζ"]


def create_documents_df(spark, texts):
    rows = [
        (i, text, "ka" if i < 5 else None, None, text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    return from_rows(spark, rows, SCHEMAS["documents"])


def test_pipeline_packs_documents_into_sequences(spark, tmp_path):
    clean_texts, texts = build_corpus()
    create_documents_df(spark, texts).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    token_ids_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(settings.PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    pseudonymized_text = decoded_texts.pop(4)
    assert decoded_texts == {
        0: texts[0],
        1: clean_texts[1],
        3: clean_texts[2],
        5: clean_texts[4],
    }
    assert pseudonymized_text.startswith(f"{clean_texts[3]} 4") and len(
        pseudonymized_text
    ) == len(texts[4])
    assert CARD_NUMBER not in pseudonymized_text


def test_stages_preserve_schema_and_duplicate_rows(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, build_corpus()[1])
    ).withColumns({"score": lit("x"), "n_removed": lit("x")})
    docs_df = docs_df.union(docs_df.filter("doc_id = 3"))
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_dtypes
    rows = docs_df.collect()
    assert sorted(row.doc_id for row in rows) == [0, 1, 3, 3, 4, 5]
    assert all(
        row.n_chars == len(row.text) and row.score == row.n_removed == "x"
        for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_downstream_stages_accept_null_and_empty_rows(spark):
    rows = [
        (None, "no id", None, None, None),
        (1, None, None, None, None),
        (2, "", None, None, 0),
    ]
    docs_df = from_rows(spark, rows, SCHEMAS["documents"])
    ids_by_stage = {
        name: {row.doc_id for row in stage(spark, docs_df, "").collect()}
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert ids_by_stage.pop("simhash_near_dedup") == {None, 1} and all(
        ids == {None, 1, 2} for ids in ids_by_stage.values()
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark):
    docs_df = create_documents_df(spark, ["kalo", None, "12"]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_language(spark, docs_df, "").collect()
    ] == [0]


def test_empty_table_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
