import math
import threading
from collections import Counter

import pytest

from orderloom.operators.cascade import Entity, extract_related
from orderloom.plans.subsets import SUBSET_OF_KEPT_ORDERS_SQL, cascade_sample
from orderloom.sinks.staging import Staging
from orderloom.sources.base import SparkSource, dataframe_source
from tests.support import assert_matches_sql, to_multiset, run_sql


def test_children_use_same_snapshot_of_changing_root(spark):
    root_versions = iter([spark.range(3), spark.range(100)])
    child_source = dataframe_source(spark.range(10).toDF("n"))
    entities = [
        Entity("Root", SparkSource(lambda: next(root_versions))),
        Entity("Left", child_source, "Root", key=["n"], parent_key=["id"]),
        Entity("Right", child_source, "Root", key=["n"], parent_key=["id"]),
        Entity(
            "Grandchild",
            dataframe_source(spark.range(2, 9).toDF("n")),
            "Left",
            key=["n"],
        ),
    ]
    staged = extract_related(entities, Staging(spark))
    assert (
        to_multiset(staged["Left"])
        == to_multiset(staged["Right"])
        == to_multiset([[0], [1], [2]])
    )
    assert to_multiset(staged["Grandchild"]) == to_multiset([[2]])


def test_extracts_siblings_concurrently(spark):
    barrier = threading.Barrier(2, timeout=60)

    def wait_for_sibling():
        barrier.wait()
        return spark.range(5)

    children = [
        Entity(name, SparkSource(wait_for_sibling), "Root", ["id"]) for name in "AB"
    ]
    root = Entity("Root", dataframe_source(spark.range(2)))
    assert set(extract_related([root, *children], Staging(spark))) == {"Root", "A", "B"}


def test_rejects_invalid_entity_definitions(spark):
    source = dataframe_source(spark.range(1))
    root = Entity("Root", source)
    child = Entity("Child", source, "Root", ["id"])
    for entities in ([child, root], [root, root]):
        with pytest.raises(ValueError):
            extract_related(entities, Staging(spark))
    for args in (
        [],
        [source, "Root"],
        [source, None, ["id"]],
        [source, "R", ["a"], ["a", "b"]],
    ):
        with pytest.raises(ValueError):
            Entity("Faulty", *args)


@pytest.mark.parametrize("tables", ["larger", "awkward", "empty"])
def test_samples_ten_percent_of_orders_per_month_with_related_rows(
    spark, folders, tables
):
    inventory_df = cascade_sample(spark, folders[tables])
    sampled_ids = {
        row.key_value
        for row in inventory_df.where("table_name = 'src_orders'").collect()
    }
    root_sql = (
        f"FROM src_orders WHERE list_contains({sorted(sampled_ids)}::BIGINT[], orderid)"
    )
    expected_sql = f"WITH kept_orders AS ({root_sql}) {SUBSET_OF_KEPT_ORDERS_SQL}"
    assert_matches_sql(inventory_df, folders[tables], expected_sql)

    order_months = run_sql(
        folders[tables], "SELECT orderid, strftime(orderdate, '%Y%m') FROM src_orders"
    )
    sampled_counts = Counter(
        month for orderid, month in order_months if orderid in sampled_ids
    )
    sizes = [
        (sampled_counts[month], n)
        for month, n in Counter(month for _, month in order_months).items()
    ]
    for sample_size, n in [*sizes, (len(sampled_ids), len(order_months))]:
        assert abs(sample_size - n / 10) <= 1.5 * math.sqrt(n) + 2
