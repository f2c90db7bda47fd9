"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from collections import Counter

import pytest

from orderloom.operators import skew
from orderloom.plans import audits, features, key_lists, source_checks, summaries
from orderloom.plans.dataset import assembled_batch, order_dataset, order_lines
from orderloom.plans.extracts import Stage, collect_order_lines, open_staging
from orderloom.plans.load_checks import check_primary_key
from orderloom.plans.order_features import order_features, order_top_product
from orderloom.plans.tables import DEFAULT_CUTOFF, LINES, OrderSources
from tests.support import to_multiset, get_executed_plan, count_scans, sql_settings

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def get_scan_lines(spark, df, table):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return [
            line
            for line in get_executed_plan(df).splitlines()
            if f"{table}.parquet" in line
        ]


def test_order_dataset_scans_large_tables_once_with_predicate_pushdown(spark, folders):
    dataset = order_dataset(spark, folders["larger"])
    (orders_scan,), (lines_scan,) = (
        get_scan_lines(spark, dataset, table) for table in ("src_orders", "src_lines")
    )
    assert "GreaterThanOrEqual(orderdate,2016-05-01" in orders_scan
    assert "GreaterThanOrEqual(orderid" in lines_scan
    assert "recordedat" not in orders_scan + lines_scan


def test_order_features_use_one_shuffle(spark, folders):
    lines = OrderSources.from_folder(spark, folders["larger"]).read(LINES)
    assert get_executed_plan(order_features(lines)).count("Exchange") == 1


def test_order_lines_reuses_lines_shuffle(spark, folders):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                get_scan_lines(
                    spark, order_lines(spark, folders["larger"]), "src_lines"
                )
            )
            == 1
        )


def test_skewed_lines_are_pre_aggregated_before_every_shuffle(spark, folders):
    lines = OrderSources.from_folder(spark, folders["lopsided"]).read(LINES)
    for df in (order_features(lines), order_top_product(spark, folders["lopsided"])):
        exchange_children = re.findall(r"Exchange.*\n(.*)", get_executed_plan(df))
        assert exchange_children and all(
            "partial_" in node for node in exchange_children
        )


@pytest.mark.parametrize(
    "job",
    [
        order_dataset,
        audits.refresh_diff,
        audits.refresh_reconciliation,
        features.customer_features,
        features.order_history_features,
        features.product_features,
        key_lists.extract_selectivity,
        key_lists.join_key_skew,
        source_checks.dangling_references,
        source_checks.suspect_lines,
        summaries.country_month_top_product,
        summaries.supplier_category_cost,
    ],
)
def test_jobs_avoid_cross_joins_collect_aggregates_and_python_udfs(spark, folders, job):
    plan = get_executed_plan(job(spark, folders["larger"]))
    assert not re.search(
        r"Cartesian|NestedLoop|collect_|ObjectHashAggregate|Python|Arrow", plan
    )


def test_batch_samples_product_lookup_tables_once(spark, folders, monkeypatch):
    sources = OrderSources.from_folder(spark, folders["troubled"])
    expected = to_multiset(order_dataset(spark, sources))
    scan_counts = Counter()
    original_profile = skew._profile

    def profile_spy(df, keys):
        scan_counts.update(count_scans(df))
        return original_profile(df, keys)

    monkeypatch.setattr(skew, "_profile", profile_spy)
    orders = sources.orders_from(DEFAULT_CUTOFF)
    with assembled_batch(
        sources, orders, order_features(sources.read(LINES))
    ) as batch_df:
        assert to_multiset(batch_df) == expected
    assert (
        scan_counts["src_products.parquet"] == scan_counts["src_suppliers.parquet"] == 1
    )


def test_staged_lines_reuse_hot_keys_detected_in_source(spark, folders, monkeypatch):
    lines = collect_order_lines(spark, folders["lopsided"])
    monkeypatch.setattr(
        skew, "_profile", lambda *_: pytest.fail("the lines were sampled again")
    )
    for key in ("orderid", "productid"):
        assert (
            lines.where(skew.detect_hot_keys(lines, [key]).is_hot).count()
            > lines.count() / 5
        )


@pytest.mark.parametrize("tables", ["larger", "lopsided"])
def test_primary_key_checks_share_one_scan_of_lines(spark, folders, tables):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                get_scan_lines(
                    spark, check_primary_key(spark, folders[tables]), "src_lines"
                )
            )
            == 1
        )


def test_approx_keyed_extract_pre_aggregates_lines_above_broadcast_limit(
    spark, folders
):
    counts = key_lists.approx_keyed_extract(spark, folders["larger"], broadcast_limit=0)
    assert re.search(
        r"partial_count.*\n(?:(?!.*Exchange).*\n)*?.*FileScan",
        get_executed_plan(counts),
    )
    assert to_multiset(counts) == to_multiset(
        key_lists.approx_keyed_extract(spark, folders["larger"])
    )


def test_lines_are_shuffled_once_across_extract_and_build(spark, folders, tmp_path):
    def open_run_staging():
        return open_staging(spark, DEFAULT_CUTOFF, str(tmp_path / "it's é"), "monday")

    collect_order_lines(spark, folders["larger"], staging=open_run_staging())
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(8)
    )
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    (extract_plan,) = (plan for plan in plans if "LeftSemi" in plan and "Final" in plan)
    final_plan = extract_plan.partition("Initial Plan")[0]
    assert (
        final_plan.count("Exchange hashpartitioning") == 2
    ), "one for the keys and one for the lines"

    features_df = order_features(open_run_staging().read(Stage.LINES))
    assert "Exchange" not in get_executed_plan(features_df)
    assert to_multiset(features_df) == to_multiset(
        order_features((open_run_staging().folder / Stage.LINES).read())
    )
    assert not any(
        table.name.startswith("orderloom") for table in spark.catalog.listTables()
    )
