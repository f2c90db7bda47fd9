"""Tests that partition counts scale with input size and that jobs avoid unnecessary shuffling."""

import re
from datetime import datetime

import pytest

from orderloom.operators.changes import apply_changes, join_lookup_as_of
from orderloom.operators.keyed import anti_join
from orderloom.operators.sizes import estimate_partition_count
from orderloom.plans import (
    audits,
    cost_model,
    diagnosis,
    features,
    load_checks,
    order_features,
    summaries,
)
from orderloom.plans.dataset import (
    ORDER_DIMENSIONS,
    compute_staged_order_totals,
    join_order_dimensions,
)
from orderloom.plans.extracts import collect_order_lines
from orderloom.plans.tables import (
    CHANGE_LOGS,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    OrderSources,
)
from orderloom.sinks.batch_table import BatchTable
from orderloom.sinks.staging import Staging
from tests import made_up
from tests.made_up import make_line, make_order
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    sql_settings,
    write_tables,
)

SESSION_PARTITIONS = 2


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """300 synthetic four-line orders, with one hot customer, one hot product and no hot order."""
    tables = made_up.make_shop_tables()
    tables[ORDERS] = [
        make_order(n, f"2017-01-{n % 28 + 1:02}", 10 if n % 3 else n)
        for n in range(300)
    ]
    tables[LINES] = [
        make_line(n // 4, n % 50 if n % 3 else 3, str(n)) for n in range(1200)
    ]
    return write_tables(tmp_path_factory.mktemp("orders"), tables)


@pytest.fixture
def large(spark, folder, nothing_is_small):
    """Yield ``folder`` with Spark configured so its orders and lines need more partitions than the default."""
    settings = {
        "spark.sql.shuffle.partitions": str(SESSION_PARTITIONS),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12k",
    }
    with sql_settings(spark, settings):
        yield folder


def assert_shuffles_scaled_up(df, key):
    """Assert that the plan shuffles on ``key``, always into more partitions than the session default."""
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({key}#.*, (\d+)\), [A-Z]", get_executed_plan(df)
    )
    assert (
        partition_counts and min(map(int, partition_counts)) > SESSION_PARTITIONS
    ), partition_counts


def test_supplier_category_cost_scales_partitions_with_lines(spark, large):
    costs = summaries.supplier_category_cost(spark, large)
    assert_shuffles_scaled_up(costs, "orderid")
    assert_matches_sql(costs, large, summaries.SUPPLIER_CATEGORY_COST_SQL)


def count_shuffled_rows(df, column, num_partitions=None):
    """Execute ``df`` and count the records written by all shuffles that include ``column``.

    If ``num_partitions`` is given, count only shuffles with that many output partitions.
    """

    def count_in_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_match = (
            node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
        )
        is_match = is_match and num_partitions in (
            None,
            node.outputPartitioning().numPartitions(),
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_match else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_apply_changes_avoids_shuffling_unchanged_rows(spark, nothing_is_small):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS k", "-id AS payload")
    changes_df = df.where("payload % 50 = 0").selectExpr(
        "k",
        "0L AS payload",
        "-payload AS changeid",
        "true AS deleted",
        "0 AS recordedat",
    )
    merged_df = apply_changes(df, changes_df, ["k"])
    assert 100 <= count_shuffled_rows(merged_df, "payload") < 200
    assert to_multiset(merged_df) == to_multiset(df.where("payload % 50 <> 0"))


def test_anti_join_preserves_nulls_duplicates_and_prefilter_false_positives(
    spark, nothing_is_small
):
    df = spark.range(40_000).selectExpr("nullif(id DIV 2, 0) AS k")
    keys_df = spark.range(0, 20_000, 4).selectExpr("nullif(id, 0) AS k")
    assert to_multiset(anti_join(df, keys_df, ["k"])) == to_multiset(
        df.where("k IS NULL OR k % 4 <> 0")
    )


def make_upserted_table(spark, path, *id_ranges):
    """Upsert one batch per ID range and return the resulting table; ``payload`` is the batch ID."""
    batches = [
        spark.range(*id_range).selectExpr("id", f"{n} AS payload")
        for n, id_range in enumerate(id_ranges)
    ]
    table = BatchTable(spark, str(path), batches[0].schema, ["id"])
    for batch_id, batch_df in enumerate(batches):
        table.commit(batch_id, batch_df.coalesce(1))
    return table.read()


def test_batch_table_read_avoids_shuffling_unchanged_rows(
    spark, tmp_path, nothing_is_small
):
    current_df = make_upserted_table(spark, tmp_path, (0, 5000), (0, 5000, 50))
    assert count_shuffled_rows(current_df, "payload") < 200
    assert to_multiset(current_df) == to_multiset(
        (n, int(n % 50 == 0)) for n in range(5000)
    )


def test_product_features_scale_partitions_with_lines(spark, large):
    features_df = features.product_features(spark, large)
    assert_shuffles_scaled_up(features_df, "productid")
    assert_matches_sql(features_df, large, features.PRODUCT_FEATURES_SQL)


def test_rejection_causes_scale_partitions_with_orders(spark, large):
    assert_shuffles_scaled_up(diagnosis.rejection_causes(spark, large), "orderid")


def test_staging_scales_buckets_with_lines(spark, large):
    lines = collect_order_lines(spark, large)
    assert len(lines.inputFiles()) > SESSION_PARTITIONS and lines.count() == 1200


def test_staged_lines_are_aggregated_per_bucket_without_shuffle(spark, large):
    totals = order_features.order_totals(collect_order_lines(spark, large))
    assert (
        "Exchange" not in get_executed_plan(totals)
        and totals.rdd.getNumPartitions() > SESSION_PARTITIONS
    )


def test_customer_features_scale_partitions_with_lines(spark, large):
    features_df = features.customer_features(spark, large)
    assert_shuffles_scaled_up(features_df, r"custid\S+ _key_part")
    assert_matches_sql(features_df, large, features.CUSTOMER_FEATURES_SQL)


def test_primary_key_check_scales_aggregation_and_join_partitions_with_lines(
    spark, large
):
    report = load_checks.check_primary_key(spark, large)
    assert_shuffles_scaled_up(report, "orderid")
    assert_shuffles_scaled_up(report, "_id")


def test_broadcast_lookups_are_joined_after_shuffle_joins(spark, folder):
    sources = OrderSources.from_folder(spark, folder)
    shippers, customers, employees = map(sources.read, ORDER_DIMENSIONS)
    attribute_exprs = (f"string(id) AS {name}" for name in customers.columns[1:])
    large_customers = spark.range(2_000_000).selectExpr(
        "id AS custid", *attribute_exprs
    )
    enriched_df = join_order_dimensions(
        sources.read(ORDERS), shippers, large_customers, employees
    )
    join_strategies = re.findall(
        r"(SortMerge|ShuffledHash|BroadcastHash)Join", get_executed_plan(enriched_df)
    )
    assert [strategy == "BroadcastHash" for strategy in join_strategies] == [
        True,
        True,
        False,
    ]


def test_top_products_scale_partitions_with_lines(spark, large):
    assert_shuffles_scaled_up(order_features.order_top_product(spark, large), "orderid")


def test_cost_examples_scale_partitions_with_lines(spark, large):
    assert_shuffles_scaled_up(
        cost_model.build_cost_examples(
            OrderSources.from_folder(spark, large), "20160501"
        ),
        "orderid",
    )


def test_refresh_diff_scales_partitions_with_lines(spark, large):
    assert_shuffles_scaled_up(audits.refresh_diff(spark, large), "orderid")


def test_column_limit_check_scales_join_partitions_with_orders(spark, large):
    report = load_checks.check_column_limits(spark, large)
    assert_shuffles_scaled_up(report, "orderid")
    assert_shuffles_scaled_up(report, "custid")


def test_custom_group_agg_scales_partitions_with_rows(spark, large):
    assert_shuffles_scaled_up(order_features.custom_group_agg(spark, large), "group")


def test_conversion_report_scales_partitions_with_lines(spark, large):
    assert_shuffles_scaled_up(load_checks.load_conversions(spark, large), "orderid")


def test_as_of_join_scales_partitions_with_orders(spark, large):
    tables = map(
        OrderSources.from_folder(spark, large).read,
        (ORDERS, CUSTOMERS, CHANGE_LOGS[CUSTOMERS]),
    )
    assert_shuffles_scaled_up(
        join_lookup_as_of(*tables, "custid", {"city": "city"}, "orderdate"),
        r"custid\S+ _hour",
    )


def test_batch_table_read_shuffles_few_rows_when_most_keys_are_new(
    spark, tmp_path, nothing_is_small
):
    current_df = make_upserted_table(
        spark, tmp_path, (0, 2050), (2000, 4050), (4000, 6000)
    )
    assert count_shuffled_rows(current_df, "payload") < 200
    assert to_multiset(current_df) == to_multiset((n, n // 2000) for n in range(6000))


def test_staged_ids_are_under_half_the_size_of_default_parquet(spark, tmp_path):
    ids = spark.range(0, 300_000, 3, 1)
    ids.write.parquet(str(tmp_path / "plain"))
    assert Staging(spark, str(tmp_path / "staged")).write("Ids", ids).count() == 100_000
    staged_file, plain_file = (
        next((tmp_path / name).rglob("part-*.parquet")) for name in ("staged", "plain")
    )
    assert staged_file.stat().st_size < plain_file.stat().st_size / 2


def test_monthly_summary_scales_partitions_with_lines(spark, large):
    assert_shuffles_scaled_up(
        summaries.dataset_monthly_summary(spark, large), "orderid"
    )


@pytest.fixture
def bulk(large, tmp_path):
    """Synthetic tables where one hot order has a third of the lines, using the ``large`` settings.

    The hot order references two products. The products table is also large and has some duplicate keys.
    """
    tables = made_up.make_shop_tables()
    late_timestamp = datetime(2017, 12, 24)
    tables[ORDERS] = [
        make_order(n, f"2017-{n % 12 + 1:02}-01", 10 if n % 3 else n)
        for n in range(300)
    ]
    tables[LINES] = [make_line(n // 4, n % 50 or None, str(n)) for n in range(4, 1200)]
    tables[LINES] += [make_line(0, 3, "1.5")] * 250 + [
        make_line(0, 9, "2", recorded=late_timestamp)
    ] * 350
    tables[LINES] += [
        make_line(None, 3, "1"),
        make_line(404, 3, "1"),
        make_line(7, 29, None, recorded=late_timestamp),
    ]
    tables[PRODUCTS] += [(n, n % 3 or None, 1) for n in range(3000)]
    return write_tables(tmp_path, tables)


def assert_only_hot_order_uses_default_partitions(df):
    """Assert that default-sized shuffles hold only the hot order's row and two subtotals (at most twice)."""
    assert count_shuffled_rows(df, "orderid", SESSION_PARTITIONS) <= 5


def test_staged_order_totals_scale_partitions_despite_hot_order(spark, bulk):
    staging = Staging(spark)
    collect_order_lines(spark, bulk, staging=staging)
    totals = compute_staged_order_totals(staging)
    assert_only_hot_order_uses_default_partitions(totals)
    assert_matches_sql(
        totals,
        bulk,
        f"FROM ({order_features.ORDER_TOTAL_COST_SQL}) WHERE orderid <> 404",
    )


def test_top_products_scale_partitions_despite_hot_order(spark, bulk):
    top_products = order_features.order_top_product(spark, bulk)
    assert_only_hot_order_uses_default_partitions(top_products)
    assert (
        count_shuffled_rows(top_products, "orderid") < 1210
    ), "the hot order's 600 lines are pre-aggregated"
    assert_matches_sql(top_products, bulk, order_features.ORDER_TOP_PRODUCT_SQL)


def test_subtotals_and_features_scale_partitions_despite_hot_order(spark, bulk):
    lines = OrderSources.from_folder(spark, bulk).read(LINES)
    subtotals_df = order_features.aggregate_product_subtotals(lines)
    features_df = order_features.order_features(lines)
    for df in (subtotals_df, features_df):
        assert_only_hot_order_uses_default_partitions(df)
    for df in (
        order_features.compute_features_from_subtotals(subtotals_df),
        features_df,
    ):
        assert_matches_sql(df, bulk, order_features.ORDER_FEATURES_SQL)


def test_cost_examples_scale_partitions_with_products_and_despite_hot_order(
    spark, bulk
):
    examples = cost_model.build_cost_examples(
        OrderSources.from_folder(spark, bulk), "20160501"
    )
    assert_shuffles_scaled_up(examples, "productid")
    assert_only_hot_order_uses_default_partitions(examples)
    assert to_multiset(examples.select("orderid")) == to_multiset(
        (n,) for n in range(300)
    )


def test_refresh_diff_scales_partitions_despite_hot_order(spark, bulk):
    diff_df = audits.refresh_diff(spark, bulk)
    assert_only_hot_order_uses_default_partitions(diff_df)
    assert_matches_sql(diff_df, bulk, audits.REFRESH_DIFF_SQL)


def test_column_limit_check_scales_partitions_despite_hot_order(spark, bulk):
    report = load_checks.check_column_limits(spark, bulk)
    assert_only_hot_order_uses_default_partitions(report)
    assert_matches_sql(report, bulk, load_checks.CHECK_COLUMN_LIMITS_SQL)


def test_conversion_report_scales_partitions_despite_hot_order(spark, bulk):
    report = load_checks.load_conversions(spark, bulk)
    assert_only_hot_order_uses_default_partitions(report)
    assert_matches_sql(report, bulk, load_checks.LOAD_CONVERSIONS_SQL)


def test_monthly_summary_scales_partitions_with_products_and_despite_hot_order(
    spark, bulk
):
    summary = summaries.dataset_monthly_summary(spark, bulk)
    assert_shuffles_scaled_up(summary, "productid")
    assert_only_hot_order_uses_default_partitions(summary)
    assert_matches_sql(summary, bulk, summaries.DATASET_MONTHLY_SUMMARY_SQL)


@pytest.fixture(params=[0, 40], ids=["even", "hot order"])
def sparse(request, large, tmp_path):
    """Synthetic tables where only a few of 1,000 orders have lines, using the ``large`` settings."""
    tables = made_up.make_shop_tables()
    tables[ORDERS] = [
        make_order(n, f"{2015 + n % 3}-06-01", 10 if n % 2 else n) for n in range(1000)
    ]
    tables[LINES] = [make_line(n // 2, n % 4 or None, "2.5") for n in range(12)]
    tables[LINES] += [make_line(1, 3, "2.5")] * request.param
    return write_tables(tmp_path, tables)


def assert_enough_partitions_for_orders(df, folder, key="orderid"):
    """Assert that a shuffle on ``key`` has at least as many partitions as the orders table alone needs."""
    required_partitions = estimate_partition_count(
        OrderSources.from_folder(df.sparkSession, folder).read(ORDERS)
    )
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({key}#.*, (\d+)\), ENSURE", get_executed_plan(df)
    )
    assert (
        max(map(int, partition_counts)) >= required_partitions > SESSION_PARTITIONS
    ), partition_counts


def test_column_limit_check_scales_partitions_with_orders_despite_few_lines(
    spark, sparse
):
    report = load_checks.check_column_limits(spark, sparse)
    assert_enough_partitions_for_orders(report, sparse)
    assert_matches_sql(report, sparse, load_checks.CHECK_COLUMN_LIMITS_SQL)


def test_conversion_report_scales_partitions_with_orders_despite_few_lines(
    spark, sparse
):
    report = load_checks.load_conversions(spark, sparse)
    assert_enough_partitions_for_orders(report, sparse)
    assert_matches_sql(report, sparse, load_checks.LOAD_CONVERSIONS_SQL)


@pytest.mark.parametrize(
    "job",
    [
        audits.refresh_diff,
        diagnosis.lookup_match_rates,
        summaries.dataset_monthly_summary,
    ],
)
def test_feature_join_scales_partitions_with_recent_orders_despite_few_lines(
    spark, sparse, job
):
    assert_enough_partitions_for_orders(job(spark, sparse), sparse)
