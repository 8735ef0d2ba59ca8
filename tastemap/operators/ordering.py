"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tastemap.functions.columns import null_to_zero
from tastemap.workspace import checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(max_by(struct(*value_cols), order).alias("latest"))
    return latest.select(*keys, "latest.*")


def top_k(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``rank``.

    Spark applies the limit in every input partition before the shuffle (for ``k`` up to 1,000), so even a
    skewed group sends at most ``k`` rows per partition to its task.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    sum_exprs: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``sum_exprs``, summing that expression over the preceding rows of the group.

    ``order`` must be unique within a group. Rows are range-partitioned by the sort order, so a skewed group spans
    many partitions. Each partition computes local sums and adds its first group's offset from preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*groups, *order).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(*groups) if groups else lit(0),
            }
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )

    subtotals = partitioned.groupBy("_range", "_group").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    offsets = subtotals.select(
        "_range",
        "_group",
        count("*").over(preceding_ranges).alias("_n_earlier_ranges"),
        struct(
            *[F.sum(name).over(preceding_ranges).alias(name) for name in sum_exprs]
        ).alias("_carried"),
    )
    # Only a partition's first group can start in an earlier partition, so this broadcasts at most one row per partition.
    offsets = broadcast(offsets.filter(col("_n_earlier_ranges") > 0))
    prefix_sums = [
        (
            null_to_zero(col("_carried")[name])
            + null_to_zero(F.sum(expr).over(preceding_rows))
        ).alias(name)
        for name, expr in sum_exprs.items()
    ]
    return partitioned.join(offsets, ["_range", "_group"], "left").select(
        *df.columns, *prefix_sums
    )


def with_row_index(
    df: DataFrame, order: Sequence[str], output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based index within its group. ``order`` must be unique within a group."""
    return with_exclusive_prefix_sums(df, order, {output_col: lit(1)}, groups)
