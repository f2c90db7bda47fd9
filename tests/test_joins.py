"""Tests for skew-aware joins, key-based filters and lookups."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from orderloom.operators.keyed import semi_join, semi_join_any, filter_by_key_range
from orderloom.operators.lookup import join_lookup
from orderloom.operators.sizes import estimate_size_bytes
from orderloom.operators.skew import (
    balanced_join,
    repartition_unless_skewed,
    detect_hot_keys,
)
from orderloom.sources.inline import inline_table
from tests.support import (
    to_multiset,
    largest_partition_share,
    get_executed_plan,
    sql_settings,
)


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are 7, a sixth are null, and the rest are evenly spread."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 1000)
    return spark.range(0, 12_000, 1, 48).select(key.alias("k"), col("id").alias("fact"))


@pytest.fixture
def labels(spark):
    return spark.range(900).selectExpr("CAST(id AS int) AS k", "id * 2 AS label")


@pytest.fixture
def fixed_partitions(spark, nothing_is_small):
    """Disable AQE so that any skew handling comes from the operators under test."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with sql_settings(spark, settings):
        yield


def test_detects_hot_keys_including_null(facts, nothing_is_small):
    hot_df = facts.where(detect_hot_keys(facts, ["k"]).is_hot)
    assert {row.k for row in hot_df.select("k").distinct().collect()} == {7, None}


def test_detects_hot_keys_after_selective_filter(spark, nothing_is_small):
    filtered_df = (
        spark.range(20_000_000).where("id % 100000 = 0").selectExpr("id % 3 = 0 AS k")
    )
    assert len(detect_hot_keys(filtered_df, ["k"]).parts) == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(facts, labels, nothing_is_small, how):
    labels_with_duplicate = labels.union(labels.where("k = 7"))
    joined_df = balanced_join(facts, labels_with_duplicate, ["k"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        facts.join(labels_with_duplicate, "k", how)
    )


@pytest.mark.parametrize(
    "columns", [["k", "fact"], ["k"]], ids=["distinct rows", "exact copies"]
)
def test_balanced_join_splits_hot_keys_across_partitions(
    facts, labels, fixed_partitions, columns
):
    df = facts.select(*columns)
    assert largest_partition_share(df.join(labels, "k", "left")) > 1 / 3
    assert largest_partition_share(balanced_join(df, labels, ["k"], "left")) < 1 / 8


def test_salted_join_partitioning_is_deterministic(facts, labels, fixed_partitions):
    def get_partition_assignments():
        return to_multiset(
            balanced_join(facts, labels, ["k"]).select("fact", spark_partition_id())
        )

    assert get_partition_assignments() == get_partition_assignments()


def test_small_side_is_broadcast_without_salting(facts, labels):
    plan = get_executed_plan(balanced_join(facts, labels, ["k"], "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_aqe_does_not_replace_broadcast_with_unsalted_shuffle_join(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) AS k", "id % 5 AS v")
    # Estimated at 80 KB, but twice that once shuffled.
    keys_df = spark.range(10_000).selectExpr("id % 20000 AS k").distinct()
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        matched_df = balanced_join(df, keys_df, ["k"], "left_semi")
        counts = matched_df.groupBy("k", "v").count().groupBy("k").max("count")
        counts.collect()
    assert "SortMergeJoin" not in get_executed_plan(
        counts
    ) and "ShuffledHashJoin" not in get_executed_plan(counts)


def test_balanced_join_matches_keys_of_different_types(spark, facts, nothing_is_small):
    decimal_df = spark.range(10).selectExpr("CAST(id AS decimal(9, 2)) AS k")
    assert to_multiset(balanced_join(facts, decimal_df, ["k"])) == to_multiset(
        facts.join(decimal_df, "k")
    )


def test_joins_respect_key_collation(spark, nothing_is_small):
    lowercase_df = spark.range(100).selectExpr(
        "collate('hot', 'UTF8_LCASE') AS k", "id"
    )
    uppercase_df = spark.range(1).selectExpr("collate('HOT', 'UTF8_LCASE') AS k")
    assert balanced_join(lowercase_df, uppercase_df, ["k"]).count() == 100
    assert join_lookup(uppercase_df, lowercase_df, "k", {"id": "id"}).count() == 100


def test_balanced_join_rejects_full_outer_join(facts, labels):
    with pytest.raises(ValueError, match="join type"):
        balanced_join(facts, labels, ["k"], "full")


def test_repartitions_only_without_hot_keys(facts, nothing_is_small):
    assert "Exchange" in get_executed_plan(repartition_unless_skewed(facts, ["fact"]))
    assert "Exchange" not in get_executed_plan(repartition_unless_skewed(facts, ["k"]))


def test_join_lookup_handles_skew_on_lookup_side(facts, labels, fixed_partitions):
    df = labels.union(labels.selectExpr("NULL", "-1").limit(1))
    joined_df = join_lookup(df, facts, "k", {"fact": "found"})
    assert to_multiset(joined_df) == to_multiset(df.join(facts, "k", "left"))
    assert joined_df.schema["k"].dataType == df.schema["k"].dataType
    assert largest_partition_share(joined_df) < 1 / 8


def test_join_lookup_handles_skew_on_both_sides(spark, facts, labels, fixed_partitions):
    lookup_df = labels.union(spark.range(40).selectExpr("7", "-id"))
    joined_df = join_lookup(facts, lookup_df, "k", {"label": "label"})
    assert to_multiset(joined_df) == to_multiset(facts.join(lookup_df, "k", "left"))
    assert largest_partition_share(joined_df) < 1 / 4


def test_semi_join_preserves_duplicates_and_matches_full_composite_key(spark):
    schema = "a int, b string"
    shared_rows = [(1, "x"), (1, "x"), (2, ""), (3, None)]
    df = inline_table(spark, [*shared_rows, (1, "y"), (1, "X")], schema)
    keys_df = inline_table(spark, [*shared_rows, (2, "y")], schema)
    assert to_multiset(semi_join(df, keys_df, ["b", "a"])) == to_multiset(
        [(1, "x"), (1, "x"), (2, "")]
    )


def test_semi_join_any_combines_small_large_and_empty_key_sets(spark):
    expected = [(1, None, 0), (1, None, 0), (None, 7, 0)]
    df = inline_table(
        spark, [*expected, (None, None, None), (2, -1, 0)], "a long, b long, c long"
    )
    small_df = inline_table(spark, [[1], [1], [None]], "a long")
    empty_df = inline_table(spark, [], "c long")
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert to_multiset(
            semi_join_any(df, [small_df, spark.range(1000).toDF("b"), empty_df])
        ) == to_multiset(expected)


def test_semi_join_prefilters_sparse_keys_and_stays_exact(spark, nothing_is_small):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 100)
    matched_df = semi_join(df, keys_df, ["id"])
    assert "_block" in get_executed_plan(matched_df) and to_multiset(
        matched_df
    ) == to_multiset(keys_df)
    assert "_block" not in get_executed_plan(
        semi_join(df, spark.range(0, 200_000, 2), ["id"])
    )


def test_key_ranges_are_pushed_down_and_not_widened_by_outliers(
    spark, tmp_path, nothing_is_small
):
    outliers_df = inline_table(
        spark, [[-(2**63)], [0], [17], [2**63 - 1], [None]], "id long"
    )
    spark.range(10_000).union(outliers_df).write.parquet(str(tmp_path / "ids"))
    df = spark.read.parquet(str(tmp_path / "ids"))
    keys_df = spark.range(5000, 7000).union(outliers_df)
    filtered_df = filter_by_key_range(df, keys_df, ["id"])
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(id", get_executed_plan(filtered_df)
    )
    assert to_multiset(filtered_df) == to_multiset(df.join(keys_df, "id", "left_semi"))
    assert filter_by_key_range(df, spark.range(0), ["id"]).count() == 0


@pytest.mark.parametrize(
    "count, width", [(5_000_000, 1), (20_000, 10_000)], ids=["many", "wide"]
)
def test_highly_compressed_table_is_not_treated_as_small(
    spark, labels, tmp_path, count, width
):
    duplicates_df = spark.range(count).selectExpr(
        "7 AS k", f"repeat('x', {width}) AS name"
    )
    duplicates_df.write.parquet(str(tmp_path / "copies"))
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert estimate_size_bytes(duplicates_df) < 1 << 20
    assert "Broadcast" not in get_executed_plan(
        balanced_join(labels, duplicates_df, ["k"], "left")
    )
    assert "Exchange" not in get_executed_plan(
        repartition_unless_skewed(duplicates_df, ["k"])
    )
    joined_df = join_lookup(
        labels.where("k <> 7"), duplicates_df, "k", {"name": "name"}
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df) and joined_df.count() == 899


def test_number_of_hot_keys_is_not_capped(spark, nothing_is_small):
    df = spark.range(150_000).selectExpr("id % 1500 AS k")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys = detect_hot_keys(df, ["k"])
    assert (
        len(hot_keys.parts) == 1500 and df.where(hot_keys.part_count < 32).count() == 0
    )
