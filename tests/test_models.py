"""Tests for cost model accuracy on held-out orders and for customer segmentation quality."""

from decimal import Decimal

import numpy as np
import pytest

from orderloom.plans.cost_model import order_cost_model
from orderloom.plans.order_features import ORDER_TOTAL_COST_SQL
from orderloom.plans.segments import CUSTOMER_ACTIVITY_SQL, customer_segments
from orderloom.plans.tables import LINES, ORDERS, PRODUCTS, RECENT_ORDERS_SQL
from tests.made_up import make_line, make_order
from tests.support import assert_matches_sql, run_sql, write_tables

COST_EXAMPLES_SQL = f"""
SELECT orderid, totalcost FROM ({RECENT_ORDERS_SQL}) JOIN ({ORDER_TOTAL_COST_SQL}) USING (orderid)
WHERE totalcost > 0
"""
TRAINING, HELD_OUT = (
    f"{COST_EXAMPLES_SQL} AND orderdate {op} '2017-07-01'" for op in ("<", ">=")
)


@pytest.mark.parametrize(
    "tables, allowed", [("larger", 0.9), ("generated", 1.05), ("awkward", 1.05)]
)
def test_cost_model_is_evaluated_against_training_median_baseline(
    spark, folders, caplog, tables, allowed
):
    with caplog.at_level("INFO", "orderloom.plans.cost_model"):
        predictions = order_cost_model(spark, folders[tables])
    assert_matches_sql(predictions.drop("predicted_cost"), folders[tables], HELD_OUT)
    log_actual, log_predicted = np.log(
        np.array([row[1:] for row in predictions.collect()], dtype=float)
    ).T
    median = np.median([float(cost) for _, cost in run_sql(folders[tables], TRAINING)])
    model_mae = np.abs(log_predicted - log_actual).mean()
    baseline_mae = np.abs(np.log(median) - log_actual).mean()
    assert np.isfinite(log_predicted).all() and model_mae <= allowed * baseline_mae
    (metrics_record,) = (
        record for record in caplog.records if "log error" in record.msg
    )
    assert metrics_record.args[1:] == pytest.approx((model_mae, baseline_mae), rel=0.01)


def test_predictions_are_independent_of_held_out_prices_and_table_sizes(
    spark, folders, tmp_path, request
):
    folder = folders["generated"]
    held_out_ids = {orderid for orderid, _ in run_sql(folder, HELD_OUT)}
    tables = {
        table: run_sql(folder, f"FROM {table}") for table in (ORDERS, LINES, PRODUCTS)
    }
    tables[LINES] = [
        (
            orderid,
            productid,
            price * Decimal(7) if price and orderid in held_out_ids else price,
            *rest,
        )
        for orderid, productid, price, *rest in tables[LINES]
    ]
    original_predictions = dict(
        order_cost_model(spark, folder).drop("totalcost").collect()
    )
    request.getfixturevalue("nothing_is_small")
    repriced_predictions = order_cost_model(spark, write_tables(tmp_path, tables)).drop(
        "totalcost"
    )
    assert dict(repriced_predictions.collect()) == pytest.approx(original_predictions)


def test_empty_training_set_yields_no_predictions(spark, shop):
    predictions = order_cost_model(spark, shop, train_until="20160501")
    assert predictions.count() == 0
    assert [dtype for _, dtype in predictions.dtypes] == [
        "bigint",
        "decimal(38,7)",
        "double",
    ]


@pytest.mark.parametrize("tables", ["larger", "generated"])
def test_five_segments_explain_most_of_the_variance(spark, folders, tables):
    rows = np.array(
        [row[1:] for row in customer_segments(spark, folders[tables]).collect()], float
    )
    points, labels = np.log1p(rows[:, :3].clip(0)), rows[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9


@pytest.mark.parametrize("tables", ["awkward", "shop", "empty"])
def test_every_customer_has_exact_metrics_and_valid_segment(spark, folders, tables):
    segments_df = customer_segments(spark, folders[tables])
    assert_matches_sql(
        segments_df.drop("segment"), folders[tables], CUSTOMER_ACTIVITY_SQL
    )
    assert segments_df.dtypes[-1] == ("segment", "int")
    assert {row.segment for row in segments_df.collect()} <= set(range(5))


def test_identical_customers_share_a_segment(spark, tmp_path):
    tables = {
        ORDERS: [make_order(n, "2017-01-01", custid=n) for n in range(9)],
        LINES: [make_line(n, 1, "0.1") for n in range(9)],
    }
    segments_df = customer_segments(spark, write_tables(tmp_path, tables))
    assert [row.segment for row in segments_df.collect()] == [0] * 9


def test_prediction_is_stable_when_one_training_order_is_added(spark, tmp_path):
    def train_and_predict(train_size: int) -> float:
        customer_ids = [int(n % 5 == 0) for n in range(train_size)]
        tables = {
            ORDERS: [
                make_order(n, "2017-01-01", custid)
                for n, custid in enumerate(customer_ids)
            ],
            LINES: [
                make_line(n, 1, "1000" if custid else "10")
                for n, custid in enumerate(customer_ids)
            ],
        }
        tables[ORDERS].append(make_order(-1, "2017-08-01", custid=1))
        tables[LINES].append(make_line(-1, 1, "1000"))
        return order_cost_model(
            spark, write_tables(tmp_path / str(train_size), tables)
        ).first()[-1]

    assert train_and_predict(1) == pytest.approx(1000)
    assert train_and_predict(99) == pytest.approx(train_and_predict(100), rel=0.01)
    assert (
        100
        < train_and_predict(20)
        < train_and_predict(100)
        == pytest.approx(1000, rel=0.25)
    )
