"""Test Viterbi decoding against brute force, and language identification on synthetic languages."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tastemap.llm import language_id
from tastemap.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    viterbi_spans,
)
from tastemap.llm.scripts import Words
from tastemap.sources.tables import from_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)

SYLLABLES = {
    "ka": "ka lo mi ren tu sha",
    "bö": "bö sch ei ung zw pf",
    "ду": "ду ша ли ко вер на",
    "山": "山 川 日 月 の は",
}
LABELLED_SCHEMA = "text string, lang string"


def make_text(language, n_words, seed=0):
    return random_text(random.Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_text(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(1, 11)
    ]
    return LanguageModel.fit(
        from_rows(
            spark,
            [*rows, (None, "ka"), ("123", "digits"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 5),
)
@settings(deadline=None)
def test_viterbi_finds_optimal_path(texts, penalty):
    def score_path(words, labels):
        n_switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(word[label] for word, label in zip(words, labels))
            - penalty * n_switches
        )

    scores = np.array(
        [word for words in texts for word in words], dtype=np.float32
    ).reshape(-1, 3)
    lengths = np.array(list(map(len, texts)))
    span_starts, labels = viterbi_spans([scores], lengths, penalty)
    for n_slices in (2, 5, 20):
        assert np.array_equal(
            viterbi_spans(np.array_split(scores, n_slices), lengths, penalty),
            (span_starts, labels),
        )
    path = iter(np.repeat(labels, np.diff(span_starts, append=len(scores))))
    for words in texts:
        best_score = max(
            score_path(words, labels) for labels in product(range(3), repeat=len(words))
        )
        assert score_path(words, [next(path) for _ in words]) == best_score


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    text = "́ab́c,да山 4 x"
    words = Words([text])
    assert [text[begin : begin + n] for begin, n in zip(words.begin, words.length)] == [
        "ab́c",
        "да",
        "山",
        "x",
    ]


def test_detects_spans_in_mixed_language_text(spark, model):
    parts = [
        ("ka", make_text("ka", 90)),
        ("ду", "душа"),
        ("bö", make_text("bö", 12)),
        ("山", "山川の月"),
    ]
    texts = [
        " ".join(part for _, part in parts),
        f"{make_text('ka', 9)} böschung {make_text('ka', 9)}",
    ]
    mixed, with_loan_word = sorted(
        identify_languages(make_documents(spark, texts), model).collect()
    )
    assert [
        (span.lang, mixed.text[span.start : span.end]) for span in mixed.spans
    ] == parts
    n_letters = [len(part.replace(" ", "")) for _, part in parts]
    assert (mixed.lang_pred, mixed.score) == (
        "ka",
        pytest.approx(n_letters[0] / sum(n_letters)),
    )
    assert [span.lang for span in with_loan_word.spans] == ["ka"]


def test_word_scores_match_character_ngram_naive_bayes(spark):
    def extract_ngrams(text):
        padded = [f"^^^{word}$" for word in text.lower().split()]
        return [
            word[end - n : end].lstrip("^") + str(n)
            for word in padded
            for end in end_offsets(word)
            for n in range(1, 5)
        ]

    def end_offsets(word):
        return range(4, len(word) + 1)

    training_texts = {"a": "kalo miren kami", "b": "lomi renka tulo tu"}
    counts = [Counter(extract_ngrams(text)) for text in training_texts.values()]
    vocab = set().union(*counts)
    text = "Kalo ren mitu xyz lo"
    expected = []
    for word in text.split():
        ngrams = [ngram for ngram in extract_ngrams(word) if ngram in vocab]
        log_probs = [
            sum(
                math.log((n[ngram] + 0.5) / (n.total() + 0.5 * len(vocab)))
                for ngram in ngrams
            )
            / 4
            for n in counts
        ]
        expected.append([max(log_prob - max(log_probs), -8) for log_prob in log_probs])
    model = LanguageModel.fit(
        from_rows(
            spark,
            [(text, language) for language, text in training_texts.items()],
            LABELLED_SCHEMA,
        )
    )
    assert np.concatenate(list(model.word_scores(Words([text])))) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_results_are_independent_of_slice_size(spark, model, monkeypatch):
    rng = random.Random(1)
    texts = [
        " ".join(
            make_text(rng.choice([*SYLLABLES]), rng.randrange(30), n) for n in range(9)
        )
        for _ in range(9)
    ]
    documents = make_documents(
        spark, [*texts, "." * 500 + "kalo" * 500 + " " * 500 + "душа"]
    )
    baseline = sorted(identify_languages(documents, model).collect())
    monkeypatch.setattr(language_id, "_CELLS_PER_SLICE", 50)
    sliced = sorted(identify_languages(documents, model).collect())
    assert [(row.lang_pred, row.spans) for row in sliced] == [
        (row.lang_pred, row.spans) for row in baseline
    ]
    assert [row.score for row in sliced] == pytest.approx(
        [row.score for row in baseline], abs=1e-5
    )


def test_memory_is_bounded_with_many_languages_and_long_text(spark):
    rng = random.Random(2)
    letters = " ".join("abcdefghiklmnoprstu")
    syllables = {
        f"l{n:03}": " ".join(random_text(rng, 1, letters) for _ in range(6))
        for n in range(300)
    }
    training_rows = [
        (random_text(rng, 300, lang_syllables), language)
        for language, lang_syllables in syllables.items()
    ]
    model = LanguageModel.fit(from_rows(spark, training_rows, LABELLED_SCHEMA))
    assert (
        len(model.languages) == 300
        and model.weights.nbytes <= language_id.MAX_MODEL_BYTES
    )

    texts = pa.array(
        [
            *(
                random_text(rng, 30, lang_syllables)
                for lang_syllables in syllables.values()
            ),
            random_text(rng, 50_000, syllables["l007"]),
        ]
    )
    tracemalloc.start()
    predictions = language_id._predict_languages(texts, model, penalty=12.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        predictions.field("lang_pred").to_pylist() == [*syllables, "l007"]
        and peak_bytes < 150e6
    )


def test_filter_drops_even_mix_of_three_languages(spark, model):
    parts = [make_text(language, 200)[:600] for language in ("ka", "bö", "ду")]
    documents = make_documents(spark, [" ".join(parts[:2]), " ".join(parts)])
    assert [
        row.doc_id for row in filter_by_language_score(documents, model).collect()
    ] == [0]


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 3 ²",
        "αβγ δε",
        make_text("bö", 50_000).upper(),
        "kalo",
        "kalo",
    ]
    input_df = with_clashing_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    ).withColumn("score", lit("x"))
    rows = sorted(
        identify_languages(input_df, model).collect(), key=lambda row: row.doc_id or 0
    )
    assert "digits" not in model.languages
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert rows[3].lang_pred in model.languages and rows[3].score == 0
    assert [(row.lang_pred, round(row.score, 1)) for row in rows[4:]] == [
        ("bö", 1.0),
        ("ka", 1.0),
        ("ka", 1.0),
    ]
    assert_clashing_columns_preserved(rows)
    assert sorted(
        row.doc_id for row in filter_by_language_score(input_df, model).collect()
    ) == [4, 5, 5]


def test_handles_empty_tables(spark, model):
    empty_model = LanguageModel.fit(from_rows(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents(spark, ["kalo"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []
