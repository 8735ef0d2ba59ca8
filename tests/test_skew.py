"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    when,
)

from tastemap.operators import joins
from tastemap.operators.ordering import top_k, with_exclusive_prefix_sums
from tastemap.plans.catalog import all_queries
from tests.support import assert_rows_equal


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which share a single hot key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key")
    return spark.range(30_000, numPartitions=8).select(
        key, "id", sha2(col("id").cast("string"), 256).alias("text")
    )


def test_dimension_join_triggers_aqe_skew_handling_unlike_plain_join(
    skewed, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key_counts = skewed.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
        for joined_df in (
            skewed.join(key_counts, "key"),
            joins.join_dimension(skewed, key_counts, ["key"]),
        )
    )
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in get_query_plan(skew_join_df, capsys)
    assert "skew=true" not in get_query_plan(plain_join_df, capsys)


def test_dimension_join_matches_int_and_long_keys(spark):
    facts = spark.range(4).select(col("id").cast("int"))
    assert joins.join_dimension(facts, spark.range(2, 9), ["id"]).count() == 2


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_semi_join_broadcasts_keys_only_within_size_limit(
    skewed, configure, monkeypatch, capsys, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    matched_df = joins.semi_join(skewed, skewed.where("id < 10").select("text"))
    assert matched_df.count() == 10
    assert ("BroadcastHashJoin" in get_query_plan(matched_df, capsys)) == is_broadcast


def test_salted_join_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    df = spark.range(300).select(greatest(col("id"), lit(199)).alias("key"), "id")
    left = df.toDF("key", "left")
    right = df.toDF("key", "right")
    rows = (
        joins.salted_join(left, right, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in rows) == sorted(
        map(tuple, left.join(right, "key").collect())
    )
    assert max(Counter(row.task for row in rows).values()) < 0.35 * len(rows)


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_prefix_sums_accumulate_across_range_partitions(skewed, configure, groups):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = skewed.where("id < 3000").select(nullif("key", lit(-1)).alias("key"), "id")
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn(
        "before", coalesce(F.sum("id").over(preceding_window), lit(0))
    )
    assert_rows_equal(
        with_exclusive_prefix_sums(df, ["id"], {"before": col("id")}, groups), expected
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k(skewed, ["key"], ["text"], 3), capsys
    )


@pytest.mark.parametrize(
    "name", ["predict_item_cf_skip", "similar_items_exact", "model_feature_importance"]
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, capsys, name):
    plan = get_query_plan(all_queries()[name].run(spark, small_dir), capsys)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(all_queries()["matrix_shape"].run(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id)]" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
