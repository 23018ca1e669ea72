"""Test that the skew-safe operators match their native Spark equivalents and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tellerstar.functions.draws import uniform
from tellerstar.operators import joins, ordered, pairs
from tellerstar.operators.joins import lookup_join, full_outer_join
from tellerstar.operators.sampling import exact_stratified_sample
from tellerstar.operators.sizing import is_small, materialise
from tests.support import to_row_multiset, physical_plan, rows, setting


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of the rows, null keys in a tenth, and long runs of null values."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 101)
    value = when(col("id") % 1000 < 300, (col("id") % 13).cast("decimal(12,2)"))
    return spark.range(3000, numPartitions=32).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_task_share(df) -> float:
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, either_size, how):
    lookup_df = spark.range(120).selectExpr(
        "int(nullif(id % 60, 5)) AS key", "id AS found"
    )
    assert to_row_multiset(
        lookup_join(skewed, lookup_df, "key", how)
    ) == to_row_multiset(skewed.join(lookup_df, "key", how))


def test_count_unmatched_equals_anti_join_count(spark, skewed):
    keys_df = spark.range(120).selectExpr("int(nullif(id % 60, 5)) AS key")
    count_df = spark.range(1).select(joins.count_unmatched(skewed, keys_df))
    assert count_df.first()[0] == skewed.join(keys_df, "key", "left_anti").count()


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(101).select(col("id").alias("key"), lit("x").alias("found"))
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, "key", "left")) < 0.2


def test_hot_key_detection_does_not_cap_number_of_keys(spark, as_if_large):
    hot_keys_df = spark.range(1400).select((col("id") % 700).alias("key"))
    assert sorted(
        joins._find_hot_values(hot_keys_df, col("key"), min_share=0.5 / 400)
    ) == list(range(700))


@pytest.mark.parametrize(
    ("room", "join"),
    [(joins.HASHED_BYTES_PER_TASK, "ShuffledHashJoin"), (1, "SortMergeJoin")],
)
def test_flag_matched_uses_hash_join_only_when_keys_fit_in_memory(
    spark, skewed, as_if_large, monkeypatch, room, join
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", room)
    flagged_df = joins.flag_matched(
        skewed, spark.range(50).toDF("key"), "known"
    ).select("id", "known")
    assert join in physical_plan(flagged_df)
    assert to_row_multiset(flagged_df) == to_row_multiset(
        skewed.selectExpr("id", "coalesce(key < 50, false)")
    )


@pytest.mark.parametrize(
    ("room", "join"),
    [(joins.HASHED_BYTES_PER_TASK, "ShuffledHashJoin"), (1, "SortMergeJoin")],
)
def test_filter_matched_uses_hash_join_only_when_keys_fit_in_memory(
    spark, skewed, as_if_large, monkeypatch, room, join
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", room)
    matched_df = joins.filter_matched(
        skewed, col("key") + 1, spark.range(50).toDF("known")
    )
    assert join in physical_plan(matched_df)
    assert to_row_multiset(matched_df) == to_row_multiset(skewed.filter("key < 49"))


def test_generate_member_pairs_emits_each_pair_once_across_blocks(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    members = materialise(
        spark.range(60).select(
            (col("id") % 3).alias("group"), col("id").alias("member")
        )
    )
    actual = pairs.generate_member_pairs(
        members, spark.sql("VALUES (0L, 0L), (0L, 1L)").toDF("group", "other")
    )
    expected = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if sorted([a % 3, b % 3]) in ([0, 0], [0, 1])
    ]
    assert (
        sorted(rows(actual.select(least("left", "right"), greatest("left", "right"))))
        == expected
    )


def test_full_outer_join_matches_native_join(spark, skewed, either_size):
    right_df = spark.range(2900, 3100, 3).withColumn("other", -col("id"))
    assert to_row_multiset(full_outer_join(skewed, right_df, "id")) == to_row_multiset(
        skewed.join(right_df, "id", "full")
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(skewed, either_size, by):
    value = col("value")
    window = Window.partitionBy(*by).orderBy("id")
    expected = skewed.select(
        "*",
        row_number().over(window),
        F.sum(value).over(window),
        F.min(value - col("id")).over(window),
        F.min(value).over(window),
        F.sum(value).over(Window.partitionBy(*by)),
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual = ordered.with_window_measures(
        skewed,
        by,
        ["id"],
        place=ordered.row_number(),
        so_far=ordered.running_sum(value),
        falling=ordered.running_min(value - col("id")),
        lowest=ordered.running_min(value),
        total=ordered.group_sum(value),
        before=ordered.previous_non_null(value),
        after=ordered.next_non_null(value),
    )
    assert to_row_multiset(actual) == to_row_multiset(expected)


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_spread_large_group_across_partitions(skewed, as_if_large, by):
    assert (
        largest_task_share(
            ordered.with_window_measures(skewed, by, ["id"], place=ordered.row_number())
        )
        < 0.3
    )


def test_window_measures_plan_does_not_grow_with_shuffle_partitions(
    spark, skewed, as_if_large, monkeypatch
):
    boundaries = ordered._cut_points(skewed, struct("key", "id"), 4)
    monkeypatch.setattr(ordered, "_cut_points", lambda *_: boundaries)
    with setting(spark, "spark.sql.shuffle.partitions", "20000"):
        plan = physical_plan(
            ordered.with_window_measures(
                skewed, ["key"], ["id"], place=ordered.row_number()
            )
        )
    # Storing the range boundaries in a column would copy them into every row.
    assert len(plan) < 20_000 and "_start" not in plan and "_cuts" not in plan


@pytest.mark.parametrize("by", [["key"], []])
def test_range_boundaries_are_not_copied_into_rows_with_computed_sort_key(
    skewed, as_if_large, by
):
    hashed_df = skewed.withColumn("draw", xxhash64("id"))
    assert "_cuts" not in physical_plan(
        ordered.with_window_measures(
            hashed_df, by, ["draw", "id"], place=ordered.row_number()
        )
    )


def test_chunk_lookup_applies_only_to_split_groups(
    spark, skewed, as_if_large, monkeypatch
):
    boundary_keys = spark.sql(
        "VALUES (NULL, 700L), (0L, 300L), (0L, 900L), (0L, 2100L), (5L, 1000L)"
    ).toDF("key", "id")
    boundaries = materialise(
        boundary_keys.agg(sort_array(collect_list(struct("key", "id"))).alias("cuts"))
    )
    captured_dfs = []
    original_within = ordered._within
    monkeypatch.setattr(ordered, "_cut_points", lambda *_: boundaries)
    monkeypatch.setattr(
        ordered,
        "_within",
        lambda df, *args: captured_dfs.append(df) or original_within(df, *args),
    )
    actual = ordered.with_window_measures(
        skewed, ["key"], ["id"], place=ordered.row_number()
    )
    assert to_row_multiset(actual) == to_row_multiset(
        skewed.withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy("id"))
        )
    )

    chunks = rows(
        captured_dfs[0].filter(isnotnull("_chunk")).select("key", "_chunk").distinct()
    )
    assert Counter(key for key, _ in chunks) == {None: 2, 0: 4, 5: 2}
    assert len({chunk for _, chunk in chunks}) == len(chunks)


@pytest.mark.parametrize("tasks", ["1", "3", "40"])
@pytest.mark.parametrize("count", [0, 1, 400])
def test_window_measures_handle_null_keys_and_duplicate_rows(
    spark, skewed, as_if_large, tasks, count
):
    subset_df = skewed.filter(col("id") < count).withColumn(
        "label", expr("elt(int(id % 4) + 1, NULL, '', 'a', 'a')")
    )
    duplicated_df = subset_df.unionAll(subset_df)
    partition_by = ["key", "label"]
    order_by = ["value", "id"]
    value = col("value")
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    expected = duplicated_df.select(
        "*",
        row_number().over(window),
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    measures = {
        "place": ordered.row_number(),
        "so_far": ordered.running_sum(value),
        "before": ordered.previous_non_null(value),
    }
    with setting(spark, "spark.sql.shuffle.partitions", tasks):
        assert to_row_multiset(
            ordered.with_window_measures(
                duplicated_df, partition_by, order_by, **measures
            )
        ) == to_row_multiset(expected)


def test_first_per_key_keeps_whole_rows_and_groups_nulls(skewed):
    actual = ordered.first_per_key(skewed, ["key"], [desc("id")])
    assert to_row_multiset(actual) == to_row_multiset(
        skewed.join(
            skewed.groupBy("key").agg(F.max("id").alias("id")), "id", "left_semi"
        )
    )


def test_exact_stratified_sample_selects_lowest_draws_per_stratum(skewed, either_size):
    strata = skewed.select("id", coalesce(col("key") % 3, lit(9)).alias("stratum"))
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy(uniform("id", "sample", 5))
    )
    ranked = strata.select(
        "*",
        F.count("*").over(Window.partitionBy("stratum")).alias("size"),
        rank.alias("place"),
    )
    sample = exact_stratified_sample(
        strata, "id", ["stratum"], lambda size: ceil(size / 7), seed=5
    )
    assert sorted(rows(sample)) == sorted(
        rows(ranked.filter("place <= ceil(size / 7)"))
    )


def test_is_small_uses_estimated_input_size(spark):
    assert is_small(materialise(spark.range(1000)))
    assert not is_small(spark.range(10**12).limit(1))
    assert not is_small(spark.sparkContext.parallelize([(1,)]).toDF("unknown_size int"))
