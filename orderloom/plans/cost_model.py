"""Predict an order's total cost from its customer, shipping details and top product.

The predictors are high-cardinality IDs with up to billions of values, too many to one-hot encode
in a model that fits in a single process. Each value is instead target encoded (Micci-Barreca,
2001): a lookup table stores how far its orders' log totals deviate from the global mean. A linear
regression is then fitted on the encoded features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    exp,
    lit,
    percentile_approx,
    var_pop,
    xxhash64,
    zeroifnull,
)

from orderloom.folders import Folder, new_scratch_path
from orderloom.functions.dates import TimestampLike
from orderloom.operators.skew import balanced_join, group_by_key
from orderloom.plans.order_features import order_features, read_orders_and_lines
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    PRODUCTS,
    OrderSources,
    Sources,
    ordered_on_or_after,
    open_sources,
)
from orderloom.sinks.staging import Staging, scratch_staging
from orderloom.sources.inline import empty_table

log = logging.getLogger(__name__)

PREDICTORS = ("custid", "shipperid", "shipcountry", "productid", "categoryid")

# Smoothing pseudo-count that shrinks the encodings of rare values toward the global mean.
PRIOR_ORDERS = 5
RIDGE = 0.01

# Variance of the zero-mean prior on the weights; keeps predictions near the median on small training sets.
WEIGHT_VARIANCE = 0.25


@dataclass(frozen=True)
class CostModel:
    """A fitted model. ``levels`` holds, per predictor, each value's training count and summed deviation."""

    levels: Sequence[DataFrame]
    intercept: float
    weights: tuple[float, ...]
    median_log_cost: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_cost``. Values unseen in training are encoded as the global mean."""
        terms = zip(
            self.weights, (col(_effect_column_name(name)) for name in PREDICTORS)
        )
        log_cost = sum(
            (weight * effect for weight, effect in terms), lit(self.intercept)
        )
        encoded_df = _add_target_encodings(examples, self.levels)
        return encoded_df.select(
            *examples.columns, exp(log_cost).alias("predicted_cost")
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean absolute log error of the model and of the training-median baseline."""
        actual_log_cost = F.log("totalcost")
        return predictions.agg(
            F.count("*").alias("order_count"),
            avg(F.abs(F.log("predicted_cost") - actual_log_cost)).alias("model_error"),
            avg(F.abs(self.median_log_cost - actual_log_cost)).alias("baseline_error"),
        )


def build_cost_examples(tables: OrderSources, cutoff: TimestampLike) -> DataFrame:
    """Return the date, ``totalcost`` and predictors of each recent order with a positive total."""
    orders, lines = read_orders_and_lines(tables, cutoff)
    features = order_features(lines, orders=orders).where("totalcost > 0")
    orders_with_features = orders.join(
        features.withColumnRenamed("topproductid", "productid"), "orderid"
    )
    min_category_id = F.min("categoryid").alias("categoryid")
    products = group_by_key(
        tables.read(PRODUCTS),
        ["productid"],
        lambda df: df.groupBy("productid").agg(min_category_id),
    )
    enriched_df = balanced_join(
        orders_with_features, products, ["productid"], "left", like=lines
    )
    return enriched_df.select("orderid", "orderdate", "totalcost", *PREDICTORS)


def fit_cost_model(train_df: DataFrame, staging: Staging) -> CostModel | None:
    """Fit a ridge regression on staged examples, the same way at any scale. Return None for empty input."""
    log_cost = F.log("totalcost")
    count, mean, variance, median = train_df.agg(
        F.count("*"), avg(log_cost), var_pop(log_cost), percentile_approx(log_cost, 0.5)
    ).first()
    if count == 0:
        return None
    deviation = col("deviation")
    effects = [col(_effect_column_name(name)) for name in PREDICTORS]
    train_df = train_df.withColumn("deviation", log_cost - mean)
    levels = staging.write_all(
        {name: _aggregate_level_stats(train_df, name) for name in PREDICTORS}
    )
    encoded_df = _add_target_encodings(train_df, levels, leave_out=deviation).select(
        deviation, *effects
    )
    encoded_df = staging.write("Encoded", encoded_df)

    covariance_exprs = (covar_pop(a, b) for a in effects for b in [*effects, deviation])
    covariances = np.reshape(
        encoded_df.agg(*covariance_exprs).first(), (len(effects), -1)
    )
    penalty = (RIDGE + variance / (WEIGHT_VARIANCE * count)) * np.eye(len(effects))
    weights = tuple(
        np.linalg.solve(covariances[:, :-1] + penalty, covariances[:, -1]).tolist()
    )
    # Fit the intercept with the median residual, which minimizes absolute error.
    residual = deviation - sum(
        weight * effect for weight, effect in zip(weights, effects)
    )
    intercept = mean + encoded_df.agg(percentile_approx(residual, 0.5)).first()[0]
    return CostModel(levels, intercept, weights, median)


def order_cost_model(
    spark: SparkSession,
    sources: Sources,
    train_until: TimestampLike = "20170701",
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on recent orders dated before ``train_until``, and predict all later ones.

    Logs the model and baseline errors on the holdout orders.
    """
    with scratch_staging(spark) as staging:
        examples = staging.write(
            "Examples", build_cost_examples(open_sources(spark, sources), cutoff)
        )
        is_holdout = ordered_on_or_after(train_until)
        model = fit_cost_model(examples.where(~is_holdout), staging)
        if model is None:
            log.warning("no orders to train on before %s", train_until)
            template_df = examples.selectExpr(
                "orderid", "totalcost", "0D AS predicted_cost"
            )
            return empty_table(spark, template_df.schema)
        predictions = model.predict(examples.where(is_holdout)).drop(
            "orderdate", *PREDICTORS
        )
        predictions = Folder(spark, new_scratch_path(spark, "predictions")).write(
            predictions
        )
    log.info(
        "mean absolute log error on %d later orders: model %s, training median %s",
        *model.errors(predictions).first(),
    )
    return predictions


def _level_id(predictor: str) -> Column:
    """Hash the predictor's value into a level ID, treating null as its own level."""
    return xxhash64(predictor).alias("level")


def _aggregate_level_stats(train_df: DataFrame, predictor: str) -> DataFrame:
    grouped = train_df.groupBy(_level_id(predictor))
    return grouped.agg(F.count("*").alias("n"), F.sum("deviation").alias("summed"))


def _effect_column_name(predictor: str) -> str:
    return f"{predictor}_effect"


def _add_target_encodings(
    examples: DataFrame, levels: Sequence[DataFrame], leave_out: Column | None = None
) -> DataFrame:
    """Add each predictor's smoothed mean deviation. Training must pass ``leave_out`` (leave-one-out encoding)."""
    deviation_sum = col("summed")
    order_count = col("n")
    if leave_out is not None:
        deviation_sum = deviation_sum - leave_out
        order_count = order_count - 1
    effect = zeroifnull(deviation_sum / (order_count + PRIOR_ORDERS))
    encoded_df = examples
    for name, level_stats in zip(PREDICTORS, levels):
        keyed_df, sampling_df = (
            df.select("*", _level_id(name)) for df in (encoded_df, examples)
        )
        joined_df = balanced_join(keyed_df, level_stats, ["level"], "left", sampling_df)
        encoded_df = joined_df.select(
            *encoded_df.columns, effect.alias(_effect_column_name(name))
        )
    return encoded_df
