"""Detect drift between a destination table and its sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    concat_ws,
    count,
    isnull,
    struct,
    when,
)

from orderloom.functions.dates import TimestampLike
from orderloom.functions.predicates import any_of
from orderloom.operators.constraints import TableSpec
from orderloom.operators.skew import cluster
from orderloom.plans.dataset import order_dataset
from orderloom.plans.tables import DEFAULT_CUTOFF, Sources
from orderloom.sinks.destination import Destination


def destination_drift(
    spark: SparkSession,
    sources: Sources,
    destination: Destination,
    cutoff: TimestampLike | None = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run ``compare_loads`` against a rebuilt dataset without modifying the destination."""
    return compare_loads(
        destination.read(), order_dataset(spark, sources, cutoff), destination.spec
    )


def compare_loads(actual: DataFrame, expected: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key where ``actual`` differs from the result of loading ``expected``.

    ``drift`` is ``unloadable`` if the key's expected rows are duplicated or exceed a column width,
    ``missing`` if the key is only in ``expected``, ``surplus`` if it is only in ``actual``, and
    otherwise ``differing``, with the mismatches listed in ``differing_columns``. Values are
    compared in their stored form using null-safe equality.
    """
    value_columns = [name for name in spec.columns if name not in spec.key]
    too_wide = any_of(map(spec.overflows, spec.columns))
    conformed_values = when(
        ~too_wide, struct(*(spec.stored(name).alias(name) for name in value_columns))
    )
    expected_by_key = (
        cluster(expected, spec.key)
        .groupBy(*spec.key)
        .agg(
            ((count("*") > 1) | bool_or(too_wide)).alias("unloadable"),
            any_value(conformed_values).alias("fresh"),
        )
    )
    joined = expected_by_key.join(
        actual.select(*spec.key, struct(*value_columns).alias("stored")),
        [*spec.key],
        "full",
    )
    is_equal = {
        name: col("fresh")[name].eqNullSafe(col("stored")[name])
        for name in value_columns
    }
    differing_columns = concat_ws(
        ",", *(when(~is_equal[name], name) for name in value_columns)
    )
    drift = (
        when(col("unloadable"), "unloadable")
        .when(isnull("stored"), "missing")
        .when(isnull("fresh"), "surplus")
        .when(differing_columns != "", "differing")
    )
    return joined.where(drift.isNotNull()).select(
        *spec.key,
        drift.alias("drift"),
        when(drift == "differing", differing_columns).alias("differing_columns"),
    )
