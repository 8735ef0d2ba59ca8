"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tastemap.llm import simhash
from tastemap.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    group_near_duplicates,
)
from tastemap.sources.tables import from_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    components,
    make_documents,
    random_text,
    with_clashing_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    "distance, n_segments, max_fetched",
    [(0, 2, 256), (2, 2, 256), (2, 2, 2), (3, 3, 3), (5, 4, 256)],
)
def test_hamming_link_components_match_brute_force(
    spark, monkeypatch, distance, n_segments, max_fetched
):
    monkeypatch.setattr(simhash, "MAX_FETCHED", max_fetched)
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(200):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    fingerprints = list(set(fingerprints))
    nodes_df = from_rows(
        spark,
        [(i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)],
        "node long, fingerprint long",
    )
    links = {
        tuple(sorted(link))
        for link in find_hamming_links(nodes_df, distance, n_segments).collect()
    }
    expected = brute_force_near_pairs(fingerprints, distance)
    assert links <= expected and components(
        range(len(fingerprints)), links
    ) == components(range(len(fingerprints)), expected)


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    original = random_text(rng, 400)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "Éa b",
        "éa b",
        "a b c\x1cd",
        "same " * 70_000,
        "same same same",
    ]
    texts += [
        original,
        original.upper().replace(" ", "\t "),
        *[f"{original} {random_text(rng, n)}" for n in range(30)],
    ]
    fingerprints = list(map(fingerprint, texts))
    component_ids = components(
        range(len(texts)), brute_force_near_pairs(fingerprints, 2)
    )
    rows = sorted(group_near_duplicates(make_documents(spark, texts)).collect())
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ]
    assert unsigned_rows == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in component_ids
    ]
    assert len(set(component_ids.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_document_per_group(spark):
    docs_df = make_documents(
        spark,
        ["a b c", "A b c", "a b c", "a b c", "x y z", None, ""],
        [None, 5, 3, 3, 9, 7, 8],
    )
    rows = drop_near_duplicates(with_clashing_columns(docs_df)).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 3, 3, 7, 9]
    assert_clashing_columns_preserved(rows)
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
