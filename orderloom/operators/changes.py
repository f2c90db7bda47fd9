"""Change data capture (CDC) operators: apply changes, run as-of joins and build version history.

A change log has its base table's columns plus ``changeid``, ``deleted`` and ``recordedat``. A change
replaces all rows for its key: from ``recordedat`` onward the key has only that row, or no rows if
``deleted``. Among changes with the same timestamp, the highest ``changeid`` takes precedence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    hour,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from orderloom.operators.keyed import anti_join
from orderloom.operators.lookup import join_lookup
from orderloom.operators.reshape import union_by_name
from orderloom.operators.skew import balanced_join, cluster

CHANGE_TIMESTAMP_COL = "recordedat"


def get_latest_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Map-side aggregation makes this safe for hot keys."""
    latest = max_by(struct("*"), struct(CHANGE_TIMESTAMP_COL, "changeid"))
    return changes_df.groupBy(*key).agg(latest.alias("latest")).select("latest.*")


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to the base table, using null-safe key comparison."""
    null_flags = {f"_null{i}": isnull(name) for i, name in enumerate(key)}
    filled_values = {f"_value{i}": zeroifnull(name) for i, name in enumerate(key)}
    join_cols = null_flags | filled_values
    unchanged_df = anti_join(
        base_df.withColumns(join_cols), changes_df.withColumns(join_cols), [*join_cols]
    )
    upserts_df = get_latest_changes(changes_df, key).where("NOT deleted")
    return unchanged_df.select(*base_df.columns).union(
        upserts_df.select(*base_df.columns)
    )


def build_version_history(
    base_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key, version and contiguous validity period.

    ``valid_from`` is inclusive, and null for base table rows. ``valid_to`` is exclusive, and null for
    current versions. A change identical to an active version continues that version's period.
    """
    attributes = [name for name in base_df.columns if name != key]
    version = struct(*attributes)
    state = struct(when(~col("deleted"), version).alias("version")).alias("state")
    events_df = get_latest_changes(changes_df, [key, CHANGE_TIMESTAMP_COL]).select(
        key, CHANGE_TIMESTAMP_COL, state
    )
    events_df = _fill_nearest_non_null(events_df, key, "state", "previous")
    transitions_df = events_df.where("NOT state <=> previous").withColumn(
        "start", col(CHANGE_TIMESTAMP_COL)
    )
    periods_df = _fill_nearest_non_null(
        transitions_df, key, "start", "valid_to", later=True
    ).select(
        key, "state.version", isnull("previous").alias("is_first"), "start", "valid_to"
    )

    first_changes_df = (
        periods_df.where("is_first")
        .drop("is_first")
        .withColumnRenamed("version", "following")
    )
    initial_df = balanced_join(
        base_df.select(key, version.alias("version")).distinct(),
        first_changes_df,
        [key],
        "left",
    )
    valid_to = expr("IF(version <=> following, valid_to, start)").alias("valid_to")
    # A first change identical to a base version shares its valid_to, so the groupBy merges the two.
    versions_df = union_by_name(
        [
            initial_df.select(key, "version", valid_to),
            periods_df.where("version IS NOT NULL"),
        ]
    )
    valid_from = when(count("start") == count("*"), F.min("start")).alias("valid_from")
    merged_df = versions_df.groupBy(key, "version", "valid_to").agg(valid_from)
    return merged_df.select(key, "version.*", "valid_from", "valid_to")


def join_lookup_as_of(
    df: DataFrame,
    lookup_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    attributes: Mapping[str, str],
    as_of_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a point-in-time ``join_lookup``, applying changes up to each row's ``as_of_col``.

    Row timestamps and changes are merged in time order. This avoids a range join, which would pair
    every row of a hot key with all of its changes. ``like`` is a DataFrame that is cheaper to compute
    than ``df`` and contains at least the same (key, timestamp) pairs.
    """
    like = df if like is None else like
    values = (
        when(~col("deleted"), col(old)).alias(new) for old, new in attributes.items()
    )
    events_df = get_latest_changes(changes_df, [key, CHANGE_TIMESTAMP_COL]).select(
        key, CHANGE_TIMESTAMP_COL, struct(*values).alias("own")
    )
    probes_df = (
        like.select(key, col(as_of_col).alias(CHANGE_TIMESTAMP_COL)).dropna().distinct()
    )
    as_of_df = _fill_nearest_non_null(
        union_by_name([events_df, probes_df]), key, "own", "_changed"
    )
    as_of_df = as_of_df.where("own IS NULL AND _changed IS NOT NULL")
    as_of_df = as_of_df.select(
        key, col(CHANGE_TIMESTAMP_COL).alias(as_of_col), "_changed"
    )

    joined_df = balanced_join(df, as_of_df, [key, as_of_col], "left", like)
    joined_df = joined_df.withColumn("_original", when(isnull("_changed"), col(key)))
    base_lookup_df, like = (
        table.withColumnRenamed(key, "_original") for table in (lookup_df, like)
    )
    enriched_df = join_lookup(joined_df, base_lookup_df, "_original", attributes, like)
    resolved_cols = (
        coalesce(col("_changed")[name], name).alias(name)
        for name in attributes.values()
    )
    return enriched_df.select(*df.columns, *resolved_cols)


def _fill_nearest_non_null(
    df: DataFrame, key: str, value_col: str, output_col: str, later: bool = False
) -> DataFrame:
    """Add the previous non-null ``value_col`` per key as ``output_col``, or the next if ``later``.

    Non-null values sort first on timestamp ties. To limit skew, no window partition holds all rows of
    a key: one window covers the rows within an hour, and the other covers one row per hour.
    """

    def sort_order(column: str) -> Column:
        return desc(column) if later else asc(column)

    def previous_non_null(window) -> Column:
        return last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    df = df.withColumn(
        "_hour",
        unix_date(col(CHANGE_TIMESTAMP_COL).cast("date")) * 24
        + hour(CHANGE_TIMESTAMP_COL),
    )
    boundary_value = (min_by if later else max_by)(
        value_col, when(isnotnull(value_col), col(CHANGE_TIMESTAMP_COL))
    )
    hourly_df = (
        cluster(df, [key, "_hour"])
        .groupBy(key, "_hour")
        .agg(boundary_value.alias(value_col))
    )
    hourly_df = cluster(hourly_df, [key], like=df)
    carryover_df = hourly_df.withColumn(
        value_col,
        previous_non_null(Window.partitionBy(key).orderBy(sort_order("_hour"))),
    )
    combined_df = cluster(
        union_by_name([carryover_df.withColumn("_carried", lit(True)), df]),
        [key, "_hour"],
        like=df,
    )
    sort_cols = isnull("_carried"), sort_order(CHANGE_TIMESTAMP_COL), isnull(value_col)
    combined_df = combined_df.withColumn(
        output_col,
        previous_non_null(Window.partitionBy(key, "_hour").orderBy(*sort_cols)),
    )
    return combined_df.where("_carried IS NULL").drop("_hour", "_carried")
