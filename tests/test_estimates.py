"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, when

from orderloom.operators.bloom import BloomFilter
from orderloom.operators.frequent import approx_frequent_values
from orderloom.plans.key_lists import approx_key_counts, approx_keyed_extract
from orderloom.plans.order_features import ORDER_TOTAL_COST_SQL
from orderloom.plans.summaries import (
    QUANTILES,
    approx_frequent_products,
    approx_totalcost_quantiles,
)
from orderloom.plans.tables import RECENT_LINES_SQL, RECENT_ORDERS_SQL
from tests.support import to_multiset, get_executed_plan, run_sql


@pytest.fixture(params=["larger", "lopsided", "empty"])
def folder(request, folders):
    return folders[request.param]


def counts_by(folder, column, source_sql="FROM src_lines"):
    sql = f"SELECT {column}, count(*) FROM ({source_sql}) WHERE {column} IS NOT NULL GROUP BY 1"
    return dict(run_sql(folder, sql))


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_values = {value for value, _, _ in estimates}
    assert reported_values >= {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    }
    for value, estimate, reported_total in estimates:
        assert exact_counts[value] >= 0.003 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total
        assert reported_total == total


def test_distinct_key_counts_are_within_five_percent(spark, folder):
    estimates = approx_key_counts(spark, folder).collect()
    assert len({row.key_name for row in estimates}) == 5
    for key_name, non_null_count, estimate in estimates:
        source_sql = RECENT_LINES_SQL if key_name == "productid" else RECENT_ORDERS_SQL
        exact_counts = counts_by(folder, key_name, source_sql)
        assert non_null_count == sum(exact_counts.values())
        assert abs(estimate - len(exact_counts)) <= (
            max(2, 0.05 * len(exact_counts)) if exact_counts else 0
        )


def test_keyed_extract_has_no_false_negatives_and_few_false_positives(spark, folder):
    actual = dict(approx_keyed_extract(spark, folder).collect())
    unfiltered = counts_by(folder, "orderid")
    expected = counts_by(folder, "orderid", RECENT_LINES_SQL)
    assert expected.items() <= actual.items() <= unfiltered.items()
    assert len(actual) - len(expected) <= 0.02 * (len(unfiltered) - len(expected)) + 5


def test_bloom_filter_is_compact_and_consistent_without_broadcast(
    spark, nothing_is_small
):
    keys_df = spark.range(300_000).selectExpr("CAST(id % 100000 * 2 AS int) AS k")
    bloom_filter = BloomFilter.of(keys_df, ["k"])
    assert (
        bloom_filter.blocks.count() * 8 * len(bloom_filter.blocks.columns)
        <= bloom_filter.size_bytes
    )
    assert bloom_filter.size_bytes <= 3 * 100_000

    probe_df = spark.range(200_000).toDF("k")
    broadcast_df = bloom_filter.admit(probe_df)
    shuffled_df = bloom_filter.admit(probe_df, broadcast_limit=1000)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    by_parity = [
        to_multiset(df.groupBy(col("k") % 2).count())
        for df in (broadcast_df, shuffled_df)
    ]
    assert by_parity[0] == by_parity[1]
    match_counts = dict(list(by_parity[0]))
    assert match_counts[0] == 100_000 and match_counts[1] < 500


def test_frequent_product_estimates_are_within_error_bounds(spark, folder):
    estimates = approx_frequent_products(spark, folder).collect()
    assert_frequency_estimates(estimates, counts_by(folder, "productid"))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 340, -3)
        .otherwise(col("id"))
    )
    df = spark.range(0, 400_000, 1, 8).select(value.alias("v"))
    estimates = approx_frequent_values(
        df, "v", min_share=0.005, max_error=0.001
    ).collect()
    exact_counts = {-1: 133_200, -2: 2000, -3: 800, **dict.fromkeys(range(264_000), 1)}
    assert_frequency_estimates(estimates, exact_counts)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""
        SELECT date_trunc('month', orderdate)::DATE, list(totalcost ORDER BY totalcost)
        FROM ({RECENT_ORDERS_SQL}) JOIN ({ORDER_TOTAL_COST_SQL}) USING (orderid) GROUP BY 1
    """
    totals_by_month = dict(run_sql(folder, sql))
    estimates = approx_totalcost_quantiles(spark, folder).collect()
    assert sorted(row.order_month for row in estimates) == sorted(totals_by_month)
    for row in estimates:
        totals = totals_by_month[row.order_month]
        n = row.order_count
        assert n == len(totals) and row.p50 <= row.p90 <= row.p99
        for name, q in QUANTILES.items():
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n) + 1
            assert (
                float(totals[max(min_rank, 1) - 1])
                <= row[name]
                <= float(totals[min(max_rank, n) - 1])
            )
