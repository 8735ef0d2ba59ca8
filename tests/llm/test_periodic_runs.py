"""Test periodic run detection against a brute-force search over all periods."""

import random
import re
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import position_sets
from tastemap.llm.periodic_runs import collapse_runs, find_runs
from tastemap.llm.position_sets import PositionSets
from tastemap.llm.suffixes import compute_lcp_array, sort_repeated_suffixes
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)

REPEATED_PATTERNS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=7), st.integers(1, 6)),
    max_size=8,
)
TEXTS = REPEATED_PATTERNS.map(
    lambda patterns: [
        symbol for pattern, n_repeats in patterns for symbol in pattern * n_repeats
    ]
)


def reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, sorted by start and period. Each span keeps its smallest period."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(min_words, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_remaining_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_sorted_runs(symbols: list[int], min_words: int) -> list[tuple[int, int, int]]:
    return [
        (start, length, period)
        for start, period, length in sorted(
            find_runs(np.array([*symbols, 0]), min_words)
        )
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 7))
def test_suffix_order_and_lcp_array_match_brute_force(symbols, min_common):
    text = [*symbols, 0]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    prefix_groups = (
        list(members)
        for _, members in groupby(
            suffix_array, lambda pos: text[pos : pos + min_common]
        )
    )
    expected = [pos for members in prefix_groups if len(members) > 1 for pos in members]
    suffixes = sort_repeated_suffixes(np.array(text), min_common)
    assert suffixes.tolist() == expected
    lcp_lengths = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in pairwise(expected)
    ]
    assert (
        compute_lcp_array(np.array(text), suffixes, min_common).tolist()[1:]
        == lcp_lengths
    )


def test_union_returns_exactly_the_newly_adjacent_pairs(monkeypatch):
    monkeypatch.setattr(position_sets, "BLOCK_POSITIONS", 2)
    rng = random.Random(2)
    positions = rng.sample(range(400), 300)
    sets = PositionSets(positions)
    members = [[element] for element in range(300)]
    while len(members) > 1:
        left, right = (members.pop(rng.randrange(len(members))) for _ in range(2))
        merged = sorted(
            (positions[element], element in left) for element in left + right
        )
        expected = [
            (low, high)
            for (low, low_side), (high, high_side) in pairwise(merged)
            if low_side != high_side
        ]
        assert sets.unite(rng.choice(left), rng.choice(right)) == expected
        members.append(left + right)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.sampled_from([2, 3, 7, 12]))
def test_finds_each_run_exactly_once(symbols, min_words):
    assert find_sorted_runs(symbols, min_words) == reference_runs(symbols, min_words)


def test_finds_nested_runs_in_fibonacci_word():
    prev_word, word = [1], [1, 2]
    while len(word) < 4_000:
        prev_word, word = word, word + prev_word
    assert find_sorted_runs(word, 2) == reference_runs(word, 2)
    # The number of runs in a Fibonacci word has a closed form (Kolpakov and Kucherov, 1999).
    assert len(find_sorted_runs(word, 2)) == 2 * (len(word) - len(prev_word)) - 3


def test_collapses_each_run_to_its_first_period(spark):
    rng = random.Random(3)

    def make_nested_repeats(depth):
        if not depth:
            return random_text(rng, rng.randint(1, 4), "a é")
        return rng.choice(" \n\t").join(
            [f"{make_nested_repeats(depth - 1)} {make_nested_repeats(0)}"]
            * rng.randint(1, 4)
        )

    texts = [
        f"{make_nested_repeats(rng.randint(0, 3))}  {make_nested_repeats(rng.randint(0, 3))}"
        for _ in range(300)
    ]
    collapsed_df = collapse_runs(make_documents(spark, texts))
    assert get_physical_plan(collapsed_df).count(
        "ArrowEvalPython"
    ) == 1 and "hashpartitioning" not in get_physical_plan(collapsed_df)
    rows = sorted(collapsed_df.collect())
    assert sum(len(row.runs) > 3 for row in rows) > 30
    for row, words in zip(rows, map(words_of, texts), strict=True):
        runs = reference_runs(words)
        assert list(map(tuple, row.runs)) == runs and words_of(
            row.text
        ) == reference_remaining_words(words, runs)
        assert row.n_dropped == len(words) - len(words_of(row.text))


def test_preserves_whitespace_and_document_boundaries(spark):
    texts = [
        "Title\n\n" + "go on " * 6 + "\nThe  end ",
        "x " * 11,
        "x " * 11,
        "A a " * 5 + "A a",
    ]
    rows = sorted(collapse_runs(make_documents(spark, texts).coalesce(1)).collect())
    assert [row.text for row in rows] == ["Title\n\ngo on \nThe  end ", *texts[1:]]


def test_handles_edge_case_rows(spark):
    long_text = "la " * 150_000 + "stop " + "la " * 100_000
    texts = [None, "", " \n", long_text, "ha " * 12, "ha " * 12, "ha " * 12]
    ids = [1, 2, 3, 4, 5, 5, None]
    documents = with_clashing_columns(make_documents(spark, texts, ids)).selectExpr(
        "*", "7 AS original", "8 AS runs"
    )
    rows = sorted(collapse_runs(documents).collect(), key=lambda row: row.doc_id or 9)
    assert [row.text for row in rows] == [
        None,
        "",
        " \n",
        "la stop la",
        "ha",
        "ha",
        "ha",
    ]
    assert [row.runs for row in rows] == [
        *[[]] * 3,
        [(0, 150_000, 1), (150_001, 100_000, 1)],
        *[[(0, 12, 1)]] * 3,
    ]
    assert {row.original for row in rows} == {7}
    assert_clashing_columns_preserved(rows)
    assert collapse_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(documents, min_words=1)
