"""Exact top-k search by integer inner product, using block-max pruning.

Documents with adjacent ids are grouped into small blocks. A block's maximum weight per term gives an upper bound on
its documents' scores, so each query visits the blocks in descending order of that bound, scores them using their
forward index, and stops once the bound falls below its k-th best score (Mallia, Suel and Tonellotto, *Faster learned
sparse retrieval with block-max pruning*, SIGIR 2024). Negative query weights use the block's minimum weight instead.

The same pruning is applied across tasks. Documents are range-partitioned by id into shards, each with its own bounds.
A query first searches the shard with the highest bound to seed its k-th score, then only the shards whose bound
reaches that score. A shard is replicated once per group of queries routed to it, and skipped if there are none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tastemap.llm.batches import to_list_array, runs
from tastemap.llm.vectors import is_finite_vector
from tastemap.operators.joins import (
    join_dimension,
    broadcast_if_small,
    shuffle_partitions,
)
from tastemap.operators.ordering import top_k, with_row_index
from tastemap.workspace import checkpoint, checkpoint_with_metrics, stored

# Approximate size, in bytes, of the weights in one shard or one query group.
SIDE_BYTES = 2**24
# Number of queries per batch, and number of shard bounds each batch is compared against at a time.
SLICE_ROWS = 2048

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``weights``, computed as ``floor(scale * x)``. Null and non-finite vectors are dropped."""
    weights = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return vectors.filter(is_finite_vector("embedding")).select(
        "vec_id", weights.alias("weights")
    )


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_size: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``weights``, and should be materialized; other columns are ignored.
    Ties go to the smaller id. Rows with a null id, vector or weight are dropped, duplicate rows count once, and
    short or empty vectors are zero-padded. Scores are exact, and saturate at the limits of a long.
    The result is empty if either input is empty.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    documents = _filter_valid_vectors(documents)
    queries = _filter_valid_vectors(queries)
    size_aggs = count("*"), F.max(size("weights"))
    n_documents, document_width = documents.agg(*size_aggs).first()
    n_queries, query_width = queries.agg(*size_aggs).first()
    queries = queries.dropDuplicates(["vec_id"])
    width = max(document_width or 1, query_width or 1)
    tile_rows = max(SIDE_BYTES // (8 * width), 1)
    search_tile = partial(
        _search_tile, width=width, k=k, skip_own_id=skip_own_id, block_size=block_size
    )

    unseeded = queries.withColumn("floor", lit(_LOWEST))
    if n_documents <= tile_rows:
        routed = unseeded.withColumn("shards", array(lit(0)))
        candidates = _visited(
            documents.withColumn("shard", lit(0)), routed, tile_rows, search_tile
        )
    else:
        shard = expr(f"int(position div {tile_rows})").alias("shard")
        shard_map = with_row_index(
            documents.select("vec_id").distinct(), ["vec_id"], "position"
        ).select("vec_id", shard)
        sharded = stored(
            documents.dropDuplicates(["vec_id"]).join(shard_map, "vec_id"), "shards"
        )
        bounds = sharded.groupBy("shard").applyInArrow(
            lambda rows: _compute_shard_bounds(rows, width), documents.schema
        )
        route = partial(
            _route_queries,
            *checkpoint_with_metrics(bounds, count("*")),
            n_queries,
            width,
        )
        seed_hits = checkpoint(
            _visited(sharded, route(unseeded, is_seeded=False), tile_rows, search_tile)
        )
        kth_hits = top_k(seed_hits, ["query_id"], [desc("score")], k).filter(
            col("rank") == k
        )
        seeded = queries.join(
            kth_hits.select(col("query_id").alias("vec_id"), "score"), "vec_id", "left"
        )
        seeded = seeded.select(
            "vec_id", "weights", coalesce("score", lit(_LOWEST)).alias("floor")
        )
        candidates = seed_hits.union(
            _visited(sharded, route(seeded, is_seeded=True), tile_rows, search_tile)
        )
    top_hits = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("rank").cast("int"), "vec_id", "score")


class BlockIndex:
    """Per-block forward indexes and term bounds for one shard. The ids must be sorted in ascending order."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int) -> None:
        n_blocks = ceil(len(ids) / block_size)
        positions = np.arange(n_blocks * block_size).reshape(n_blocks, block_size)
        rows = np.minimum(positions, len(ids) - 1)
        self.ids = ids[rows]
        self.forward = weights[rows]
        self.is_padding = positions >= len(ids)
        self.bounds = np.concatenate(
            [self.forward.max(axis=1), self.forward.min(axis=1)], axis=1
        )
        self.n_blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        skip_own_id: bool,
        min_scores: np.ndarray | int = _LOWEST,
    ) -> pa.Table:
        """Return each query's top ``k`` hits that reach its minimum score, scanning blocks in growing batches."""
        (n_blocks, block_size), min_scores = (
            self.ids.shape,
            np.broadcast_to(min_scores, len(query_ids))[:, None],
        )
        dtype = _select_exact_dtype(weights, self.forward)
        queries = weights.astype(dtype)
        forward = self.forward.astype(dtype)
        bounds = _score_upper_bounds(weights, self.bounds)
        order = np.argsort(-bounds, axis=1, kind="stable")

        best_scores = np.full((len(queries), k), _LOWEST)
        best_ids = np.zeros_like(best_scores)
        active, n_visited = np.arange(len(queries)), 0
        while n_visited < n_blocks and len(active):
            batch = order[
                active,
                n_visited : n_visited + min(n_visited + 1, max(512 // block_size, 1)),
            ]
            n_visited += batch.shape[1]
            # Don't prune a block whose bound equals the k-th score: it may contain a tie with a smaller id.
            is_open = bounds[active[:, None], batch] >= np.maximum(
                best_scores[active, -1:], min_scores[active]
            )
            active = active[is_open[:, 0]]
            batch = batch[is_open[:, 0]]
            is_open = is_open[is_open[:, 0]]
            scores = self._score(forward, queries[active], batch, is_open)
            ids = self.ids[batch]
            scores[
                self.is_padding[batch]
                | (skip_own_id & (ids == query_ids[active, None, None]))
            ] = _LOWEST
            flat_shape = len(active), batch.shape[1] * block_size
            _merge_top_k(
                best_scores,
                best_ids,
                active,
                scores.reshape(flat_shape),
                ids.reshape(flat_shape),
            )

        rows, cols = np.nonzero((best_scores > _LOWEST) & (best_scores >= min_scores))
        return pa.table(
            {
                "query_id": query_ids[rows],
                "vec_id": best_ids[rows, cols],
                "score": best_scores[rows, cols],
            }
        )

    def _score(
        self,
        forward: np.ndarray,
        queries: np.ndarray,
        batch: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Score each unpruned block in the batch once, against all the queries that visit it."""
        scores = np.full((*batch.shape, forward.shape[1]), _LOWEST)
        rows, cols = np.nonzero(is_open)
        block_order = np.argsort(batch[rows, cols])
        rows, cols = rows[block_order], cols[block_order]
        blocks = batch[rows, cols]
        for start, length in zip(*runs(blocks)):
            run = slice(start, start + length)
            scores[rows[run], cols[run]] = _clip_to_int64(
                queries[rows[run]] @ forward[blocks[start]].T
            )
        self.n_blocks_scored += len(blocks)
        return scores


def _route_queries(
    bounds: DataFrame,
    n_shards: int,
    n_queries: int,
    width: int,
    queries: DataFrame,
    is_seeded: bool,
) -> DataFrame:
    """Add the ``shards`` to search: the best per slice or, once seeded, the others whose bound reaches ``floor``."""

    def select_shards(shard_bounds: pa.Table, group: pa.Table) -> pa.Table:
        group = group.select(["vec_id", "weights", "floor"]).sort_by("vec_id")
        shard_ids, term_bounds = _to_weight_matrix(shard_bounds, 2 * width)
        upper_bounds = _score_upper_bounds(
            _to_weight_matrix(group, width)[1], term_bounds
        )
        is_selected = np.arange(len(shard_ids)) == upper_bounds.argmax(axis=1)[:, None]
        if is_seeded:
            is_selected = ~is_selected & (
                upper_bounds >= group["floor"].to_numpy()[:, None]
            )
        selected_ids = shard_ids[np.nonzero(is_selected)[1]].astype(np.int32)
        return group.append_column(
            "shards", to_list_array(selected_ids, is_selected.sum(axis=1))
        )

    n_slices = ceil(n_shards / SLICE_ROWS)
    n_groups = max(ceil(n_queries / SLICE_ROWS), 1)
    sliced = bounds.withColumns(
        {
            "shard": expr(f"int(vec_id div {SLICE_ROWS})"),
            "group": _explode_partition_ids(n_groups),
        }
    )
    grouped = queries.withColumns(
        {
            "shard": _explode_partition_ids(n_slices),
            "group": _hash_partition_id(n_groups),
        }
    )
    routed = _cogroup_with_shards(
        sliced,
        grouped,
        select_shards,
        "vec_id long, weights array<long>, floor long, shards array<int>",
    )
    return stored(routed, "routes")


def _visited(
    sharded: DataFrame, routed: DataFrame, group_rows: int, search_tile: Callable
) -> DataFrame:
    shard_queries = routed.withColumn("shard", explode("shards")).drop("shards")
    group_counts = broadcast_if_small(
        shard_queries.groupBy("shard").agg(
            F.ceil(count("*") / group_rows).cast("int").alias("n_groups")
        )
    )
    shards = join_dimension(sharded, group_counts, ["shard"]).withColumn(
        "group", _explode_partition_ids(col("n_groups"))
    )
    groups = join_dimension(shard_queries, group_counts, ["shard"]).withColumn(
        "group", _hash_partition_id(col("n_groups"))
    )
    return _cogroup_with_shards(
        shards.drop("n_groups"),
        groups,
        search_tile,
        "query_id long, vec_id long, score long",
    )


def _cogroup_with_shards(
    shards: DataFrame, groups: DataFrame, func: Callable, schema: str
) -> DataFrame:
    # Tiles are compute-heavy for their size, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = shuffle_partitions(shards.sparkSession)
    keys = ["shard", "group"]
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(keys) for df in (shards, groups)
    )
    return left.cogroup(right).applyInArrow(
        lambda shard, group: func(shard, group), schema
    )


def _search_tile(
    shard: pa.Table,
    group: pa.Table,
    width: int,
    k: int,
    skip_own_id: bool,
    block_size: int,
) -> pa.Table:
    index = BlockIndex(*_to_weight_matrix(shard, width), block_size)
    batches = group.sort_by("vec_id").to_batches(SLICE_ROWS)
    return pa.concat_tables(
        index.search(*_to_weight_matrix(batch, width), k, skip_own_id, batch["floor"])
        for batch in batches
    )


def _compute_shard_bounds(shard: pa.Table, width: int) -> pa.Table:
    """Return a shard's per-term maximum weights followed by its minimums, as one vector keyed by the shard id."""
    _, weights = _to_weight_matrix(shard, width)
    term_bounds = np.concatenate([weights.max(axis=0), weights.min(axis=0)])
    return pa.table(
        {"vec_id": shard["shard"][:1].cast(pa.int64()), "weights": [term_bounds]}
    )


def _score_upper_bounds(queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the score for each query and each row of maximum and minimum term weights."""
    dtype = _select_exact_dtype(queries, bounds)
    split_by_sign = np.concatenate(
        [np.maximum(queries, 0), np.minimum(queries, 0)], axis=1
    )
    return _clip_to_int64(split_by_sign.astype(dtype) @ bounds.astype(dtype).T)


def _select_exact_dtype(queries: np.ndarray, documents: np.ndarray) -> type:
    """Return float64 if every sum fits its 53-bit precision, otherwise ``object`` for arbitrary-precision integers."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=1)
        for matrix in (queries, documents)
    ]
    return np.float64 if max_abs[0] * max_abs[1] * queries.shape[1] < 2**52 else object


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge the candidates that reach a query's k-th score into its running top k, in place."""
    k = best_scores.shape[1]
    rows, cols = np.nonzero((scores >= best_scores[queries, -1:]) & (scores > _LOWEST))
    query_indices = np.concatenate([np.repeat(np.arange(len(queries)), k), rows])
    scores = np.concatenate([best_scores[queries].ravel(), scores[rows, cols]])
    ids = np.concatenate([best_ids[queries].ravel(), ids[rows, cols]])
    order = np.lexsort((ids, ~scores, query_indices))
    top_indices = order[runs(query_indices[order])[0][:, None] + np.arange(k)]
    best_scores[queries], best_ids[queries] = scores[top_indices], ids[top_indices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _LOWEST + 1, _HIGHEST) if scores.dtype == object else scores
    ).astype(np.int64)


def _to_weight_matrix(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and their weights zero-padded to ``width``."""
    ids, rows = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
    weight_lists = vectors["weights"].take(rows)
    matrix = np.zeros((len(ids), width), dtype=np.int64)
    matrix[
        np.arange(width) < pc.list_value_length(weight_lists).to_numpy()[:, None]
    ] = pc.list_flatten(weight_lists).to_numpy()
    return ids, matrix


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("weights").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("weights", lambda weight: weight.isNotNull())
    )


def _hash_partition_id(n_partitions: Column | int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: Column | int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
