"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots, in order. The vector is added to the inverted lists of the first few, and
two vectors in the same list are candidates if their signatures share enough pivots. Candidates are verified by exact
cosine similarity, so there are no false positives
(Téllez, Chávez and Navarro, *Succinct nearest neighbor search*, 2011).

Large groups of near duplicates skip pairwise comparison. The vectors within half the threshold angle of a group's
centroid form a cluster (the ``bunch`` column): by the triangle inequality they all link with each other, so they only
need to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tastemap.functions.columns import null_to_zero
from tastemap.llm.batches import to_list_array
from tastemap.llm.frames import join_lookup
from tastemap.llm.pivots import (
    PivotSettings,
    calibrate_settings,
    count_shared_pivots,
    nearest_pivots,
    rescale_vectors,
)
from tastemap.llm.vectors import is_finite_vector
from tastemap.operators.connectivity import label_components, find_component_roots
from tastemap.operators.joins import (
    join_dimension,
    broadcast_if_small,
    shuffle_partitions,
)
from tastemap.workspace import checkpoint

# Longer inverted lists are split into blocks of about this size. Each pair of blocks (a tile) is a unit of work.
BLOCK_VECTORS = 512
MIN_PIVOTS, MAX_PIVOTS = 256, 65_536
# Centroids are computed for at most this many of the most populated pivots. Remaining groups are compared pairwise.
MAX_BUNCHES = 1024

_LIST = ["n_components", "pivot"]
_TILE = [*_LIST, "block_1", "block_2"]
_NO_BUNCH = -1


def link_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Return ``vectors`` with ``n_links``, ``component_id`` and ``kept`` columns added.

    ``n_links`` counts the other vectors found with a cosine similarity of at least ``min_cosine``. ``component_id`` is
    the smallest id in the vector's connected component, and ``kept`` is true for the vector with that id.

    Null, empty, zero and non-finite vectors have no links, and vectors of different lengths never link.
    Duplicate rows count once and get the same result. A row with a null id has no links and a null component,
    and is kept. Empty input gives empty output, and other columns are preserved. Identical vectors are deduplicated
    before indexing, and linked pairs are counted without being materialized.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_valid = is_finite_vector("embedding") & exists(
        "embedding", lambda component: component != 0
    )
    digests = [
        xxhash64(lit(salt), "embedding").alias(f"digest_{salt}") for salt in (1, 2)
    ]
    valid = vectors.filter(col("vec_id").isNotNull() & is_valid)
    valid = valid.select(col("vec_id").cast("long"), "embedding", *digests)
    members = checkpoint(valid.drop("embedding").distinct())
    copies = members.groupBy("digest_1", "digest_2").agg(
        F.min("vec_id").alias("node"), count("*").alias("n_copies")
    )
    nodes = valid.groupBy("digest_1", "digest_2").agg(
        first("embedding").alias("embedding")
    )
    nodes = nodes.join(copies, ["digest_1", "digest_2"]).select(
        "node", "n_copies", "embedding"
    )

    settings = _resolve_settings(settings, valid, copies.count(), min_cosine)
    indexed = _assign_clusters(_with_nearest_pivots(nodes, settings), min_cosine)
    edges = checkpoint(
        _verified(_build_tiles(indexed, settings), min_cosine, settings).union(
            _link_within_clusters(indexed)
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    components = label_components(
        edges.filter(col("node") != col("root")).select("node", "root")
    )
    linked = degrees.join(components, "node")

    links = join_dimension(
        join_dimension(members, copies, ["digest_1", "digest_2"]),
        linked,
        ["node"],
        "left",
    ).select(
        "vec_id",
        (col("n_copies") - 1 + null_to_zero("n_linked")).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    result = join_lookup(vectors, links, "vec_id")
    result = result.withColumns(
        {
            "n_links": null_to_zero("n_links"),
            "component_id": coalesce("component_id", "vec_id"),
        }
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _resolve_settings(
    settings: PivotSettings, vectors: DataFrame, n_distinct: int, min_cosine: float
) -> PivotSettings:
    """Fill in unset settings. Calibration uses only the most common vector length, but all rows are indexed."""
    n_pivots = max(
        min(16 * isqrt(n_distinct), MAX_PIVOTS), MIN_PIVOTS, settings.n_described
    )
    settings = replace(settings, n_pivots=settings.n_pivots or n_pivots)
    if settings.centre or not 0 < settings.n_sampled <= n_distinct:
        return settings
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(settings.n_sampled)
        .toArrow()["embedding"]
    )
    lengths = pc.list_value_length(sample).to_numpy()
    return calibrate_settings(
        _to_matrix(sample.filter(lengths == np.bincount(lengths).argmax())),
        min_cosine,
        settings,
    )


def _with_nearest_pivots(nodes: DataFrame, settings: PivotSettings) -> DataFrame:
    """Add a ``pivots`` column with each node's nearest pivots, nearest first."""

    def append_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                nearest = nearest_pivots(_to_matrix(group["embedding"]), settings)
                yield group.append_column(
                    "pivots",
                    to_list_array(
                        nearest.ravel(), np.full(len(group), nearest.shape[1])
                    ),
                )

    partitioned = nodes.repartition(shuffle_partitions(nodes.sparkSession), "node")
    return checkpoint(
        partitioned.mapInArrow(
            append_pivots, f"{nodes.schema.toNullable().toDDL()}, pivots array<int>"
        )
    )


def _assign_clusters(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Add a ``bunch`` column: the index of the first centroid within half the threshold angle, or ``_NO_BUNCH``."""
    centroids = _compute_centroids(nodes)
    if not centroids:
        return nodes.withColumn("bunch", lit(_NO_BUNCH))
    # The epsilon stops rounding errors from clustering two vectors whose similarity is just below the threshold.
    cluster_cosine = sqrt((1 + min_cosine) / 2) + 1e-9

    @arrow_udf("int")
    def find_cluster(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        cluster_ids = np.full(len(embeddings), _NO_BUNCH, dtype=np.int32)
        for length in np.intersect1d(lengths, list(map(len, centroids))):
            rows = np.flatnonzero(lengths == length)
            vectors = rescale_vectors(_to_matrix(embeddings.take(rows)))
            thresholds = cluster_cosine * np.linalg.norm(vectors, axis=1)
            for cluster_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == length:
                    cluster_ids[
                        rows[vectors @ centroid > thresholds * np.linalg.norm(centroid)]
                    ] = cluster_id
        return pa.array(cluster_ids)

    return checkpoint(nodes.withColumn("bunch", find_cluster("embedding")))


def _compute_centroids(nodes: DataFrame) -> list[np.ndarray]:
    """Group vectors by nearest pivot and return the mean directions of the largest groups, largest first."""
    cells = nodes.withColumns(
        {"n_components": size("embedding"), "pivot": col("pivots")[0]}
    )
    large_cells = cells.groupBy(_LIST).count().filter(col("count") > BLOCK_VECTORS // 2)
    members = cells.join(
        broadcast(large_cells.orderBy(desc("count"), *_LIST).limit(MAX_BUNCHES)), _LIST
    )
    members = members.withColumn(
        "scale", greatest(array_max("embedding"), -array_min("embedding"))
    )
    components = members.select(
        *_LIST, "count", "scale", posexplode("embedding").alias("axis", "value")
    )
    means = components.groupBy(-col("count"), *_LIST, "axis").agg(
        avg(col("value") / col("scale"))
    )
    return [
        np.array([row[-1] for row in rows])
        for _, rows in groupby(sorted(means.collect()), lambda row: row[:3])
    ]


def _link_within_clusters(indexed: DataFrame) -> DataFrame:
    """Return the links within each cluster, with the same columns as :func:`_verified`."""
    members = indexed.filter(col("bunch") != _NO_BUNCH)
    totals = members.groupBy("bunch").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("n_vectors")
    )
    n_linked = col("n_vectors") - col("n_copies")
    return (
        members.join(broadcast(totals), "bunch")
        .filter(n_linked > 0)
        .select("node", "root", n_linked)
    )


def _build_tiles(indexed: DataFrame, settings: PivotSettings) -> DataFrame:
    """Build the inverted lists, hash each entry to a block and replicate it to every tile that includes that block.

    The largest cluster in a long list gets dedicated blocks, which are paired only with the remaining (mixed) blocks.
    """
    list_pivot = explode(F.slice("pivots", 1, settings.n_listed))
    entries = indexed.select(
        "*", size("embedding").alias("n_components"), list_pivot.alias("pivot")
    )
    largest = F.max(when(col("bunch") != _NO_BUNCH, struct("count", "bunch"))).alias(
        "largest"
    )
    sizes = (
        entries.groupBy(*_LIST, "bunch")
        .count()
        .groupBy(_LIST)
        .agg(F.sum("count").alias("n_entries"), largest)
    )
    long_lists = broadcast_if_small(sizes.filter(col("n_entries") > BLOCK_VECTORS))

    cluster_size = null_to_zero("largest.count")
    n_mixed_blocks = greatest(
        ceil((col("n_entries") - cluster_size) / BLOCK_VECTORS), lit(1)
    ).cast("int")
    n_cluster_blocks = ceil(cluster_size / BLOCK_VECTORS).cast("int")
    in_largest = col("bunch") == col("largest.bunch")
    node_hash = F.hash("node")
    block = when(
        in_largest, n_mixed_blocks + pmod(node_hash, n_cluster_blocks)
    ).otherwise(pmod(node_hash, n_mixed_blocks))
    n_partners = when(in_largest, n_mixed_blocks).otherwise(
        n_mixed_blocks + n_cluster_blocks
    )
    blocks = join_dimension(entries, long_lists, _LIST, "left").select(
        *entries.columns,
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    return blocks.withColumns(
        {"block_1": least("block", "partner"), "block_2": greatest("block", "partner")}
    )


def _verified(
    tiles: DataFrame, min_cosine: float, settings: PivotSettings
) -> DataFrame:
    """Verify candidate pairs. Return each linked ``node`` per tile, with its link count and component ``root`` there."""
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE)
    return partitioned.groupBy(*_TILE).applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine, settings),
        "node long, root long, n_linked long",
    )


def _verify_tile(
    tile: pa.Table, min_cosine: float, settings: PivotSettings
) -> pa.Table:
    nodes, n_copies, blocks, cluster_ids = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block", "bunch")
    )
    pivot, block_1, block_2 = (
        tile[name][0].as_py() for name in ("pivot", "block_1", "block_2")
    )
    left = np.flatnonzero(blocks == block_1)
    right = np.flatnonzero(blocks == block_2)
    pivots = _to_matrix(tile["pivots"])

    is_link = count_shared_pivots(pivots[left], pivots[right]) >= settings.min_shared
    is_link &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == _NO_BUNCH
    )
    if block_1 == block_2:
        is_link = np.triu(is_link, 1)
    rows = is_link.any(axis=1)
    columns = is_link.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_link = is_link[rows][:, columns]
    # Deduplicate pairs that share several inverted lists: count each only in the list with the lowest pivot id.
    list_pivots = pivots[:, : settings.n_listed]
    is_link &= (
        count_shared_pivots(
            np.where(list_pivots < pivot, list_pivots, -1)[left], list_pivots[right]
        )
        == 0
    )

    vectors = rescale_vectors(_to_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    is_link &= (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )

    n_linked = np.zeros(len(nodes), dtype=np.int64)
    n_linked[left] += is_link @ n_copies[right]
    n_linked[right] += n_copies[left] @ is_link
    rows, columns = np.nonzero(is_link)
    roots = nodes[
        find_component_roots(np.stack([left[rows], right[columns]]), len(nodes))
    ]
    return pa.table({"node": nodes, "root": roots, "n_linked": n_linked}).filter(
        n_linked > 0
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
