"""Skew-tolerant equi-joins that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)

from tastemap.functions.columns import null_to_zero
from tastemap.workspace import checkpoint, checkpoint_with_metrics

# A table that grows with the data is broadcast only if its measured size is below this limit.
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64

# Target rows per tile side in a many-to-many join, and the maximum tiles per side. Past that limit, tiles grow.
TILE_ROWS = 256
MAX_TILES_PER_SIDE = 4096

# Maximum number of salted keys, which bounds the broadcast size. Any other key has under 1/10,000 of the work.
MAX_TILED_KEYS = 10_000

# Takes a DataFrame with key columns and returns a table's matching rows, possibly with extra rows.
LookupFn = Callable[[DataFrame], DataFrame]


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``dimension``, which has a bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small, and otherwise splits skewed
    partitions across tasks. It skips the split when an aggregation before or after the join reuses the join's
    shuffle, which is common here. An extra derived join key forces a separate shuffle. That key is a string length,
    which is nearly constant and so adds almost no data after compression.
    """
    extra_key = f"octet_length(string(`{keys[0]}`)) AS _route"
    joined = facts.selectExpr("*", extra_key).join(
        dimension.selectExpr("*", extra_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table of ids and a few numeric columns is estimated to be under ``MAX_BROADCAST_BYTES``."""
    return df.agg(_estimated_bytes(df)).first()[0] < MAX_BROADCAST_BYTES


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Materialize ``dimension`` and add a broadcast hint if it is small enough.

    AQE only detects that a derived table is small once it is already shuffling the other side.
    Checking the size first allows a few keys to be looked up in a large stored table with only a scan.
    """
    dimension, is_small = materialize_and_check_size(dimension)
    return broadcast(dimension) if is_small else dimension


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it with a flag for whether it :func:`fits_broadcast`."""
    df, n_bytes = checkpoint_with_metrics(df, _estimated_bytes(df))
    return df, n_bytes < MAX_BROADCAST_BYTES


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` on all columns of ``keys``; see :func:`broadcast_if_small`."""
    return join_dimension(
        rows, broadcast_if_small(keys.distinct()), keys.columns, "left_semi"
    )


def split_hot_keys(
    rows: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` by ``key`` into regular keys, with at most ``limit`` rows each, and hot keys (None if absent).

    Keys are counted by a short hash. A collision can only cause a regular key to be treated as hot.
    """
    hashed = rows.withColumn("_hash", F.hash(key))
    hot_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > limit).select("_hash")
    )
    hot_hashes, n_bytes = checkpoint_with_metrics(
        hot_hashes, _estimated_bytes(hot_hashes)
    )
    if not n_bytes:
        return rows, None
    if n_bytes < MAX_BROADCAST_BYTES:
        hot_hashes = broadcast(hot_hashes)
    regular_rows, hot_rows = (
        join_dimension(hashed, hot_hashes, ["_hash"], how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return regular_rows, checkpoint(hot_rows)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], same_keys: bool = False
) -> DataFrame:
    """Inner join two tables, salting the keys that have many rows on both sides.

    Such a key can be small in bytes and still produce most of the output, which AQE doesn't detect as skew.
    Its output is split into a grid of tiles: a left row is hashed to one grid row and replicated along it, a
    right row likewise to one grid column, so each pair of rows is joined in exactly one tile.

    The inputs are counted first and should be cheap to read. Set ``same_keys`` if both sides have the same
    key counts, so that only ``left`` is counted.
    """
    if same_keys:
        key_counts = left.groupBy(*keys).agg(
            count("*").alias("n_left"), count("*").alias("n_right")
        )
    else:
        tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
            right.select(*keys, lit(False))
        )
        key_counts = tagged_keys.groupBy(*keys).agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
    n_output = greatest("n_left", lit(1.0)) * greatest("n_right", lit(1.0))
    hot_keys = (
        key_counts.filter(n_output > TILE_ROWS**2)
        .orderBy(n_output.desc())
        .limit(MAX_TILED_KEYS)
    )
    grid_shape = [
        tiles_per_side("n_left").alias("_rows"),
        tiles_per_side("n_right").alias("_columns"),
    ]
    grids, n_hot_keys = checkpoint_with_metrics(
        hot_keys.select(*keys, *grid_shape), count("*")
    )
    if not n_hot_keys:
        return left.hint("merge").join(right, list(keys))
    left_tiles = _replicate_to_tiles(
        left, broadcast(grids), keys, hashed="_row", copied="_column"
    )
    right_tiles = _replicate_to_tiles(
        right, broadcast(grids), keys, hashed="_column", copied="_row"
    )
    return (
        left_tiles.hint("merge")
        .join(right_tiles, [*keys, "_row", "_column"])
        .drop("_row", "_column")
    )


def tiles_per_side(n_rows: str) -> Column:
    """Return the number of salt buckets for a key, given the name of its row count column."""
    return least(ceil(col(n_rows) / TILE_ROWS), lit(MAX_TILES_PER_SIDE)).cast("int")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> Column:
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype == "string" or "<" in dtype
    ]
    byte_lengths = [
        null_to_zero(octet_length(col(name).cast("string")))
        for name in variable_width_columns
    ]
    return null_to_zero(F.sum(sum(byte_lengths, lit(_ROW_OVERHEAD_BYTES))))


def _replicate_to_tiles(
    side: DataFrame, grids: DataFrame, keys: Sequence[str], hashed: str, copied: str
) -> DataFrame:
    columns = side.columns
    n_buckets, n_replicas = (coalesce(f"{axis}s", lit(1)) for axis in (hashed, copied))
    tiles = side.join(grids, list(keys), "left").select(
        *columns,
        pmod(F.hash(*columns), n_buckets).alias(hashed),
        explode(sequence(lit(0), n_replicas - 1)).alias(copied),
    )
    # An explicit partition count stops AQE from coalescing tiles that are small in bytes.
    return tiles.repartition(
        shuffle_partitions(side.sparkSession), *keys, "_row", "_column"
    )
