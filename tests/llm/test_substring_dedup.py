"""Test the FM-index and substring deduplication against a brute-force lookup of all sliding windows."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tastemap.llm import substring_dedup
from tastemap.llm.fm_index import FmIndex, build_suffix_array
from tastemap.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)

PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.lists(st.integers(0, 2), max_size=90)), max_size=6
)


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_dedup(texts, width):
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
        seen_windows.update(windows)
    return deduplicated


def assert_matches_brute_force(rows, texts, width):
    expected = brute_force_dedup(texts, width)
    assert len(rows) == len(texts)
    for row in rows:
        words = words_of(texts[row.doc_id])
        removed = {
            span.start + offset
            for span in row.removed_spans
            for offset in range(span.n_words)
        }
        assert (
            words_of(row.text)
            == expected[row.doc_id]
            == [word for i, word in enumerate(words) if i not in removed]
        )
        assert row.n_removed == len(removed)
        assert all(
            prev.start + prev.n_words < curr.start
            for prev, curr in pairwise(row.removed_spans)
        )


def passages_to_arrays(passages):
    doc_ids = [doc_id for doc_id, _ in passages]
    texts = [symbols for _, symbols in passages]
    columns = sum(texts, []), list(map(len, texts)), doc_ids
    return [np.array(column, dtype=np.int64) for column in columns]


@given(st.lists(st.integers(0, 2), max_size=200))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, -1]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(PASSAGES, PASSAGES, st.integers(1, 6))
@settings(deadline=None)
def test_matching_statistics_count_only_earlier_documents(
    indexed_passages, query_passages, threshold
):
    def get_suffix_match_length(window, doc_id):
        earlier_texts = [
            bytes(symbols)
            for other_id, symbols in indexed_passages
            if other_id < doc_id
        ]
        return sum(
            any(bytes(window[start:]) in text for text in earlier_texts)
            for start in range(threshold)
        )

    expected = [
        get_suffix_match_length(symbols[start : start + threshold], doc_id)
        for doc_id, symbols in query_passages
        for start in range(len(symbols) - threshold + 1)
    ]
    index = FmIndex(*passages_to_arrays(indexed_passages), n_symbols=3, n_documents=5)
    assert (
        index.matching_statistics(
            *passages_to_arrays(query_passages), threshold
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("per_route, shard_bytes", [(128, 2**22), (2, 1500)])
def test_duplicates_near_duplicates_and_frequent_passage_match_brute_force(
    spark, monkeypatch, per_route, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "DOCUMENTS_PER_ROUTE", per_route)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    passage = random_text(rng, 55)
    line = random_text(rng, 12)
    original = random_text(rng, 150).split()
    texts = [
        f"{random_text(rng, 20)}\n{rng.choice([passage, line, ''])}\t{random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        " ".join(word if rng.random() > 0.03 else "changed" for word in original)
        for _ in range(20)
    ]
    texts += [texts[0]] * 9 + [
        f"{random_text(rng, n)} {'to and fro ' * 40}" for n in range(7)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents(spark, texts)).collect(), texts, 13
    )


@pytest.mark.parametrize("width, anchor_words", [(1, 1), (6, 1), (6, 6)])
def test_heavily_overlapping_texts_match_brute_force(
    spark, monkeypatch, width, anchor_words
):
    monkeypatch.setattr(substring_dedup, "DOCUMENTS_PER_ROUTE", 5)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 400)
    rng = random.Random(anchor_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(50)]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            make_documents(spark, texts), width, anchor_words
        ).collect(),
        texts,
        width,
    )


def test_widely_quoted_source_does_not_skew_routes(spark):
    rng = random.Random(5)
    source = random_text(rng, 50_000).split()
    texts = [
        " ".join(source),
        *(
            " ".join(source[start : start + 40])
            for start in rng.choices(range(49_900), k=3_000)
        ),
    ]
    docs_df = make_documents(spark, texts)
    passages_df = substring_dedup._route_passages(
        docs_df, substring_dedup._WindowConfig(13, 6)
    )
    route_bytes = [
        row[1]
        for row in passages_df.groupBy("route").agg(F.sum(length("passage"))).collect()
    ]
    assert max(route_bytes) < sum(route_bytes) / 50
    assert_matches_brute_force(
        remove_duplicate_substrings(docs_df).collect(), texts, 13
    )


def test_very_long_texts_match_brute_force(spark):
    long_text = random_text(random.Random(2), 60_000)
    texts = [
        long_text[-900:],
        long_text,
        "same " * 30_000,
        long_text[:200_000] + " same" * 13,
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents(spark, texts)).collect(), texts, 13
    )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    cases = [
        (None, "a b c", "a b c"),
        (-7, " a  b\x0bc a b c ", " a  b\x0bc a b c "),
        (-7, " a  b\x0bc a b c ", " a  b\x0bc a b c "),
        (1, None, None),
        (2, "", ""),
        (3, "A b c, a b c d", "A b c, a b c d"),
        (4, "é  y a b c\n\nz\tw a b c", "é  y\n\nz\tw"),
        (2**62, "a b c\n", ""),
        (2**62, "a b c\n", ""),
    ]
    ids, texts, expected = zip(*cases)
    rows = remove_duplicate_substrings(
        with_clashing_columns(make_documents(spark, texts, ids)), window_words=3
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        zip(ids, expected), key=str
    )
    assert_clashing_columns_preserved(rows)
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
