"""Test the perfect hash, and check exact deduplication against a dict-based reference keyed by text."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, inline, lit, sha2, unhex

from tastemap.llm import exact_dedup
from tastemap.llm.exact_dedup import (
    DigestIndex,
    group_exact_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tastemap.llm.perfect_hash import NO_SLOT, PerfectHash
from tastemap.sources.tables import from_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "in_history", "kept"]


def expected_dedup_results(batch: dict, history: dict) -> list[tuple]:
    history_ids = {text: doc_id for doc_id, text in sorted(history.items())}
    keep_ids = {text: doc_id for doc_id, text in sorted(batch.items())} | history_ids
    sizes = Counter(batch.values())
    return sorted(
        (n, keep_ids[text], sizes[text], text in history_ids, n == keep_ids[text])
        for n, text in batch.items()
    )


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted(map(tuple, result_df.select(RESULT_COLUMNS).collect()))


def make_documents_from_dict(spark, texts: dict):
    return make_documents(spark, list(texts.values()), list(texts))


@pytest.fixture(scope="module")
def texts():
    """Return a history and a batch with overlapping texts. One text makes up a third of the batch."""
    rng = random.Random(1)
    pool = [random_text(rng, 6) for _ in range(300)]
    history = {n: rng.choice(pool[:200]) for n in range(400)}
    return history, {
        n: pool[0] if n % 3 == 0 else rng.choice(pool) for n in range(1000, 1600)
    }


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(n):
    digests = np.random.default_rng(n).integers(2**64, size=(2 * n, 4), dtype=np.uint64)
    perfect_hash = PerfectHash.of(digests[:n])
    assert sorted(perfect_hash.slots(digests[:n])) == list(range(n))
    assert all(NO_SLOT <= slot < n for slot in perfect_hash.slots(digests[n:]))
    assert 64 * len(perfect_hash.bits) <= 3.5 * n + 512


def test_perfect_hash_separates_single_bit_digests_and_rejects_duplicates():
    digests = np.packbits(np.eye(256, dtype=bool), axis=1).view(np.uint64)
    assert sorted(PerfectHash.of(digests).slots(digests)) == list(range(256))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(digests[[0, 1, 1]])


def test_deduplicates_batch_against_sharded_history(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 2)
    monkeypatch.setattr(exact_dedup, "LOOKUP_DIGESTS", 1)
    history_df, batch_df = (make_documents_from_dict(spark, part) for part in texts)
    index = DigestIndex.of(history_df)
    assert collect_dedup_results(
        find_exact_duplicates(batch_df, history_df, index)
    ) == expected_dedup_results(texts[1], texts[0])
    keep_ids = {
        hashlib.sha256(text.encode()).digest(): doc_id
        for doc_id, text in texts[0].items()
    }
    assert sorted(to_sorted_tuples(index.shards.select(inline("slots")))) == sorted(
        keep_ids.items()
    )


def test_consistent_history_skips_byte_grouping_fallback(spark, texts, monkeypatch):
    monkeypatch.delattr(exact_dedup, "_grouped_by_bytes")
    all_texts = texts[0] | texts[1]
    assert collect_dedup_results(
        group_exact_duplicates(make_documents_from_dict(spark, all_texts))
    ) == expected_dedup_results(all_texts, texts[1])


def test_digest_collisions_do_not_merge_distinct_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda text: unhex(sha2((crc32(text) % 256).cast("string"), 256)),
    )
    history_df, batch_df = (make_documents_from_dict(spark, part) for part in texts)
    assert collect_dedup_results(
        find_exact_duplicates(batch_df, history_df, DigestIndex.of(history_df))
    ) == expected_dedup_results(texts[1], texts[0])


def test_stale_index_entries_do_not_cause_data_loss(spark):
    index = DigestIndex.of(
        make_documents_from_dict(
            spark, {1: "removed", 2: "edited", 3: "twice", 4: "twice", 5: "untouched"}
        )
    )
    history = {2: "edited since", 3: "twice", 5: "untouched"}
    batch = {11: "removed", 12: "removed", 13: "edited", 14: "twice", 15: "untouched"}
    result = find_exact_duplicates(
        make_documents_from_dict(spark, batch),
        make_documents_from_dict(spark, history),
        index,
    )
    assert collect_dedup_results(result) == expected_dedup_results(batch, history)


def test_saved_index_can_be_extended_incrementally(spark, tmp_path):
    first_df = make_documents_from_dict(spark, {1: "One", 2: "two"})
    second_df = make_documents_from_dict(spark, {3: "ONE", 4: "three"})
    DigestIndex.of(first_df, fold_case=True).save(f"{tmp_path}/first")
    DigestIndex.load(spark, f"{tmp_path}/first").extended_by(second_df).save(
        f"{tmp_path}/second"
    )
    third_df = make_documents_from_dict(spark, {5: "one", 6: "Three", 7: "four"})
    result = find_exact_duplicates(
        third_df,
        first_df.union(second_df),
        DigestIndex.load(spark, f"{tmp_path}/second"),
    )
    assert dict(result.select("doc_id", "keep_id").collect()) == {5: 1, 6: 4, 7: 7}


def test_case_folding_is_ascii_only_and_keeps_invalid_utf8_distinct(spark):
    # The last three values are deliberately invalid UTF-8.
    contents = [
        *map(str.encode, ["ÄB", "Äb", "äb", "K", "K", "k", "a  b", "a b"]),
        b"A\x80",
        b"a\x80",
        b"a\x81",
    ]
    raw_df = from_rows(spark, list(enumerate(contents)), "doc_id long, raw binary")
    result = sorted(
        group_exact_duplicates(
            raw_df.withColumn("text", col("raw").cast("string")), fold_case=True
        ).collect()
    )
    assert [row.keep_id for row in result] == [1, 1, 2, 3, 5, 5, 6, 7, 9, 9, 10]
    assert [row.digest for row in result] == [
        hashlib.sha256(content.lower()).digest() for content in contents
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    ids = [1, 2, 3, 4, 5, 6, 6, 7, 7, None, None]
    texts = [
        None,
        "",
        long_text,
        long_text,
        long_text + ".",
        "same",
        "same",
        "same",
        "same",
        "same",
        None,
    ]
    result = group_exact_duplicates(
        with_clashing_columns(make_documents(spark, texts, ids))
    )
    assert Counter(
        map(tuple, result.select("doc_id", "keep_id", "group_size", "kept").collect())
    ) == {
        **dict.fromkeys(
            [
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 4, 2, False),
                (4, 4, 2, True),
                (5, 5, 1, True),
            ],
            1,
        ),
        **dict.fromkeys([(6, 7, 4, False), (7, 7, 4, True), (None, None, 1, True)], 2),
    }


def test_dedup_preserves_extra_columns_and_handles_empty_tables(spark):
    empty_df = make_documents(spark, [])
    batch_df = with_clashing_columns(make_documents(spark, ["a", "b", "a"]))
    deduped_rows = drop_exact_duplicates(
        batch_df.withColumn("copy_id", lit(0)), empty_df, DigestIndex.of(empty_df)
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [1, 2]
    assert_clashing_columns_preserved(deduped_rows)
    assert group_exact_duplicates(empty_df).collect() == []
