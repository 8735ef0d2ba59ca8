"""Hilbert curve sharding, which enables data skipping for filters on any of several metadata columns.

Each dimension is split into quantile buckets, the rows are range-partitioned and sorted by the Hilbert key of their
buckets, and the sorted rows are divided into contiguous shards. Full rows are shuffled once. No Python UDFs are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, TimestampType

from tastemap.llm.frames import let, literal_array, unique_column_name
from tastemap.llm.hilbert import hilbert_key
from tastemap.operators.ordering import with_exclusive_prefix_sums
from tastemap.workspace import stored

# Bucket boundaries are embedded in the query plan, so each dimension is limited to 2^16 buckets.
MAX_BITS = 16

# Target bytes per range partition when row sizes are known. Range boundaries are embedded in the query plan, so the
# partition count is capped at MAX_RANGES, after which partitions grow instead.
RANGE_BYTES, MAX_RANGES = 2**25, 2**15

# Approximate sample size per range, and the overall cap, for choosing range boundaries. Neither affects the results.
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 400, 2**20
_ROW_OVERHEAD_BYTES = 64

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def shard_along_curve(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    id_column: str = "doc_id",
    n_bits: int = 8,
    size: Column | None = None,
) -> DataFrame:
    """Add ``curve_key``, a zero-based ``shard``, and ``slot``, the row's consecutive zero-based index in its shard.

    Without ``weight``, shard row counts differ by at most one. With it, each shard's total weight is within one
    row's weight of the mean. Weights that are null or below 1 are treated as 1.

    ``size`` is the estimated row size in bytes, with null or negative values treated as 0. It doesn't affect the
    result, but balances the sort tasks by bytes instead of row count. Pass it when length is one of the dimensions,
    because the curve then clusters large rows and causes skew.

    Null dimension values sort first. Ties on the curve are broken by ``id_column`` and may be split anywhere, so a
    hot key can span shards and tasks. Duplicate rows get adjacent slots. With fewer rows than shards, some shards are
    empty, and empty input gives empty output. All other columns are passed through without being inspected, so null,
    empty and very long texts need no special handling.
    """
    if n_shards < 1 or n_bits > MAX_BITS:
        raise ValueError(f"n_shards must be at least 1, and n_bits at most {MAX_BITS}")
    key = hilbert_key(_quantile_buckets(rows, dimensions, n_bits), n_bits)
    keyed = rows.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        greatest(lit(weight).cast("long"), lit(1)).alias("weight"),
        (greatest(lit(size).cast("double"), lit(0)) + _ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        key.alias("curve_key"),
    )
    partitioned = (
        keyed.drop("size").repartitionByRange("curve_key", "id")
        if size is None
        else _repartition_by_size(keyed)
    )
    ordered = partitioned.sortWithinPartitions("curve_key", "id")
    numbered = stored(
        ordered.withColumn("number", monotonically_increasing_id()), "curve-order"
    )
    numbered = numbered.withColumn("part", shiftright("number", _ROW_BITS))

    # Safe to broadcast: there are fewer runs than partitions plus shards, regardless of the row count.
    with_runs = numbered.join(
        broadcast(_compute_shard_runs(numbered, n_shards)), "part"
    )
    run = array_max(F.filter("runs", lambda run: run["first_number"] <= col("number")))
    slot = run["first_slot"] + col("number") - run["first_number"]
    tmp_col = unique_column_name(rows, "place")
    assignment = struct("curve_key", run["shard"].alias("shard"), slot.alias("slot"))
    assigned = with_runs.select("row.*", assignment.alias(tmp_col))
    return assigned.withColumns(
        {name: col(tmp_col)[name] for name in ("curve_key", "shard", "slot")}
    ).drop(tmp_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Shards are already contiguous, so no shuffle is needed."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_stats(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard statistics for data skipping: ``n_rows`` and the ``min_`` and ``max_`` of each dimension."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def _quantile_buckets(
    rows: DataFrame, dimensions: Sequence[str], n_bits: int
) -> list[Column]:
    """Return a bucket expression per dimension: the fraction of rows with a smaller value, in ``2^n_bits`` steps."""
    dtypes = [field.dataType for field in rows.select(*dimensions).schema]
    kinds = [
        "double" if isinstance(dtype, (NumericType, TimestampType)) else "string"
        for dtype in dtypes
    ]
    values = [col(name).cast(kind) for name, kind in zip(dimensions, kinds)]

    def to_struct(axis: int) -> Column:
        fields = {"double": lit(None), "string": lit(None), kinds[axis]: values[axis]}
        return struct(
            lit(axis).alias("axis"),
            *[value.cast(kind).alias(kind) for kind, value in fields.items()],
        )

    counts = (
        rows.select(inline(array(*map(to_struct, range(len(values))))))
        .groupBy("axis", "double", "string")
        .count()
    )
    ranked = with_exclusive_prefix_sums(
        counts, ["double", "string"], {"n_smaller": col("count")}, ["axis"]
    )
    bucket = _scaled_floor_div(col("n_smaller"), rows.count(), 1 << n_bits)
    min_aggs = [F.min(kind).alias(kind) for kind in ("double", "string")]
    bounds = sorted(
        ranked.groupBy("axis", bucket.alias("cell"))
        .agg(*min_aggs)
        .filter(col("cell") > 0)
        .collect()
    )
    return [
        _step_function(
            value,
            [(bound[kind], bound["cell"]) for bound in bounds if bound["axis"] == axis],
            kind,
        )
        for axis, (value, kind) in enumerate(zip(values, kinds))
    ]


def _step_function(
    value: Column, steps: Sequence[tuple[object, int]], kind: str
) -> Column:
    """Return the bucket of the last step whose lower bound is at most ``value``, or 0 if there is none."""
    lower_bounds = literal_array([bound for bound, _ in steps], kind)
    buckets = literal_array([0, *[bucket for _, bucket in steps]], "int")
    return buckets[_bisect_right(value, lower_bounds, len(steps))]


def _bisect_right(value: Column, begins: Column, n_bounds: int) -> Column:
    """Count the elements of the ascending array ``begins`` that are at most ``value``, using binary search."""
    strides = literal_array(
        [1 << power for power in reversed(range(n_bounds.bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(begins, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(value, search)


def _repartition_by_size(keyed: DataFrame) -> DataFrame:
    """Range-partition by ``curve_key`` and ``id``, balancing total ``size`` with a size-weighted sample."""
    total_size = keyed.agg(F.sum("size")).first()[0] or 1.0
    n_ranges = math.ceil(
        min(
            MAX_RANGES,
            max(
                total_size / RANGE_BYTES,
                keyed.sparkSession.sparkContext.defaultParallelism,
            ),
        )
    )
    probability = col("size") * (
        min(n_ranges * _SAMPLES_PER_RANGE, _MOST_SAMPLES) / total_size
    )
    sort_key = struct("curve_key", "id")
    sample = keyed.select(sort_key.alias("place"), probability.alias("chance")).filter(
        rand(0) < col("chance")
    )

    # Rows that are always sampled are weighted by their own size, and all others by the mean bytes between samples.
    weight = greatest("chance", lit(1.0))
    running_window = (
        Window.partitionBy(lit(0))
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quantile = (F.sum(weight).over(running_window) - weight) / F.sum(weight).over(
        Window.partitionBy(lit(0))
    )
    bucketed = sample.withColumn("range", floor(quantile * n_ranges)).filter(
        col("range") > 0
    )
    range_starts = bucketed.groupBy("range").agg(F.min("place").alias("place"))
    bounds_json, n_bounds = range_starts.agg(
        to_json(sort_array(collect_list("place"))), count("*")
    ).first()

    bounds = from_json(lit(bounds_json), ArrayType(sample.schema["place"].dataType))
    return keyed.drop("size").repartitionById(
        n_bounds + 1, _bisect_right(sort_key, bounds, n_bounds)
    )


def _compute_shard_runs(numbered: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``runs`` of each sorted partition: ranges of consecutive rows assigned to the same shard."""
    weights = numbered.select("part", "number", "weight")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    cumulative = with_exclusive_prefix_sums(
        weights, ["number"], {"weight_before": col("weight"), "position": lit(1)}
    )
    shard = _scaled_floor_div(
        2 * col("weight_before") + col("weight"), 2 * total, n_shards
    )
    runs = cumulative.groupBy("part", shard.alias("shard")).agg(
        F.min("number").alias("first_number"), F.min("position").alias("position")
    )
    runs = runs.withColumn(
        "first_slot",
        col("position") - F.min("position").over(Window.partitionBy("shard")),
    )
    return runs.groupBy("part").agg(
        collect_list(struct("first_number", "shard", "first_slot")).alias("runs")
    )


def _scaled_floor_div(amount: Column, total: int, scale: int) -> Column:
    """Compute ``floor(amount / total * scale)`` without rounding error or overflow."""
    return call_function(
        "div", amount.cast("decimal(20,0)") * scale, lit(max(total, 1))
    ).cast("int")
