"""Near-duplicate document detection using SimHash and multi-index hashing.

Each 64-bit fingerprint is split into segments, each with its own hash table. Two fingerprints within the distance
threshold differ by only a few bits in at least one segment, so it is enough to probe a small Hamming ball around
each segment and verify the full distance of the candidates (Norouzi, Punjani and Fleet, *Fast search in
Hamming space with multi-index hashing*, CVPR 2012). The search is exact.

Probing a hot bucket would compare its members pairwise. Fingerprints that hit one are instead re-indexed with
all 64 bits as a single segment, which takes a fixed number of lookups per fingerprint.
"""

from __future__ import annotations

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    size,
    struct,
    when,
)

from tastemap.llm.batches import as_bytes, slice_by_bytes
from tastemap.llm.frames import literal_array
from tastemap.operators.connectivity import label_components
from tastemap.operators.joins import join_dimension
from tastemap.workspace import checkpoint

HASH_SEED = 42
# Larger buckets are treated as hot. The threshold selects between two exact searches and does not affect results.
MAX_FETCHED = 256

_SLICE_BYTES = 2**22
_SHINGLES_PER_COUNT = 2**15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_segments: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null texts and texts with no words
    have fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate rows get the same result.
    Rows with a null id are excluded from matching and get a null component. Other columns are ignored, and empty input
    produces an empty result.
    """
    fingerprints = checkpoint(
        documents.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    with_ids = fingerprints.filter(col("doc_id").isNotNull())
    nodes = with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = label_components(find_hamming_links(nodes, max_distance, n_segments))
    label = coalesce("component_id", "node").alias("label")
    labels = nodes.join(components, "node", "left").select("fingerprint", label)
    component_id = when(col("doc_id").isNotNull(), col("label")).alias("component_id")
    return join_dimension(fingerprints, labels, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``documents``, keeping null ids and the smallest id per :func:`group_near_duplicates` group."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicates = groups.filter(col("doc_id") != col("component_id")).select(
        col("doc_id").alias("later_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["later_id"], "left_anti"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: each bit is 1 if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts, and a
    text shorter than ``shingle_words`` forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        contents = (
            content
            for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            for content in as_bytes(texts[chunk])
        )
        fingerprints = [_simhash(content, shingle_words) for content in contents]
        return pa.array(np.frombuffer(b"".join(fingerprints), dtype=np.int64))

    return simhash(text)


def find_hamming_links(
    nodes: DataFrame, max_distance: int, n_segments: int = 2
) -> DataFrame:
    """Return enough ``node`` pairs within ``max_distance`` to form the same connected components as all such pairs.

    ``nodes`` must have one row per distinct ``fingerprint``.
    """
    if max_distance < 0 or not 1 <= n_segments <= 64:
        raise ValueError("max_distance must be at least 0, and n_segments from 1 to 64")
    nodes = nodes.select("node", "fingerprint")
    segments = [
        range(*bounds)
        for bounds in pairwise(
            64 * index // n_segments for index in range(n_segments + 1)
        )
    ]
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would be at least max_distance + 1.
    radii = [(max_distance - index) // n_segments for index in range(n_segments)]
    segment_radii = [
        (bits, radius) for bits, radius in zip(segments, radii) if radius >= 0
    ]

    segment_keys = _explode_segment_keys(
        nodes, [(bits, 0) for bits, _ in segment_radii]
    )
    bucket_flags = segment_keys.groupBy("segment", "key").agg(
        (count("*") > MAX_FETCHED).alias("is_crowded")
    )
    segment_keys = join_dimension(segment_keys, bucket_flags, ["segment", "key"])
    entry = when(~col("is_crowded"), struct("node", "fingerprint"))
    buckets = segment_keys.groupBy("segment", "key", "is_crowded").agg(
        collect_list(entry).alias("entries")
    )

    def is_match(entry: Column) -> Column:
        distance = bit_count(entry["fingerprint"].bitwiseXOR(col("fingerprint")))
        return (~col("is_own") | (entry["node"] < col("node"))) & (
            distance <= max_distance
        )

    # Compare neighbouring buckets in one direction only: the higher key probes the lower.
    probes = _explode_segment_keys(nodes, segment_radii).filter(
        col("key") <= col("own_key")
    )
    probes = probes.withColumn("is_own", col("key") == col("own_key"))
    # A derived join key forces a separate shuffle, so a hot bucket's skewed partition of probes can be split.
    probes, buckets = (
        df.withColumn("key", bitwise_not("key")) for df in (probes, buckets)
    )
    matches = probes.join(buckets, ["key", "segment"])
    matches = matches.select(
        "node",
        "fingerprint",
        "is_crowded",
        F.filter("entries", is_match)["node"].alias("near"),
    )
    matches = checkpoint(matches.filter(col("is_crowded") | (size("near") > 0)))
    links = matches.select("node", explode("near"))
    hot_nodes = matches.filter("is_crowded").select("node", "fingerprint")
    return (
        links
        if hot_nodes.isEmpty()
        else links.union(_find_hot_bucket_links(hot_nodes.distinct(), max_distance))
    )


def _find_hot_bucket_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link nodes whose Hamming balls of half ``max_distance`` intersect, using one hub node per shared key."""
    inner_radius = max_distance // 2
    hubs = (
        _explode_segment_keys(nodes, [(range(64), inner_radius)])
        .groupBy("key")
        .agg(F.min("node").alias("hub"))
    )
    matches = _explode_segment_keys(
        nodes, [(range(64), max_distance - inner_radius)]
    ).join(hubs, "key")
    return matches.filter(col("node") != col("hub")).select("node", "hub").distinct()


def _explode_segment_keys(
    nodes: DataFrame, segment_radii: list[tuple[range, int]]
) -> DataFrame:
    """Return one row per node, ``segment`` and ``key`` within that segment's Hamming radius of the node's ``own_key``.

    ``segment_radii`` holds a ``(bits, radius)`` pair for each segment.
    """
    probes = [
        {
            "segment": segment,
            "mask": _bits_to_int64(bits),
            "flip": _bits_to_int64(flipped),
        }
        for segment, (bits, radius) in enumerate(segment_radii)
        for n_flipped in range(radius + 1)
        for flipped in combinations(bits, n_flipped)
    ]
    exploded = nodes.select(
        "*", inline(literal_array(probes, "struct<segment:int,mask:long,flip:long>"))
    )
    own_key = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.withColumns(
        {"own_key": own_key, "key": own_key.bitwiseXOR(col("flip"))}
    ).drop("mask", "flip")


def _bits_to_int64(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
