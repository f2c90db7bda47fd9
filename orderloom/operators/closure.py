"""Compute the transitive closure of a set of keys in a self-referencing table."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from orderloom.operators.keyed import distinct_keys, semi_join
from orderloom.operators.skew import balanced_join
from orderloom.sinks.staging import Staging

# Route types record how a node got its distance in an iteration. The lowest breaks distance ties.
_KEPT, _BY_SHORTCUT, _BY_STEP = 0, 1, 2
_NUM_ROUTE_TYPES = 3


def follow_references(
    df: DataFrame, start_df: DataFrame, key: str, reference_col: str, staging: Staging
) -> DataFrame:
    """Return each ``key`` of ``df`` that is in or reachable from ``start_df``, with its ``distance``.

    ``reference_col`` holds another row's key; null and dangling references are ignored. All references
    of a duplicated key are followed, and cycles are safe. The distance is the minimum number of hops.

    Each iteration advances one hop. Nodes with a single successor also have a shortcut edge whose
    length doubles every iteration (pointer jumping), so a chain of depth d takes about log2(d)
    iterations. Each node has at most one shortcut, so no table grows larger than the input.
    Iterations are staged to truncate the query plan and tolerate executor loss.
    """
    seeds_df = distinct_keys(semi_join(df.select(key), start_df, [key]), [key])
    seeds_df = seeds_df.toDF("node").selectExpr("node", "0L AS distance")
    references_df = df.select(
        col(key).alias("node"), col(reference_col).alias("target")
    )
    references_df = references_df.where(col("node") != col("target"))
    references_df = semi_join(
        references_df, df.select(col(key).alias("target")), ["target"]
    )
    reached_df, edges_df = staging.write_all(
        {"reached-0": seeds_df, "steps": references_df.distinct()}
    )
    single_successor_df = _single_successor_edges(edges_df)
    shortcuts_df = single_successor_df
    shortcut_length = 1
    # Alternate between two pairs of staged tables: read one and overwrite the other.
    for slot in cycle("10"):
        relaxed_df = _relax_distances(
            reached_df, edges_df, shortcuts_df, shortcut_length
        )
        reached_df, shortcuts_df = staging.write_all(
            {
                f"reached-{slot}": relaxed_df,
                f"shortcuts-{slot}": _double_shortcuts(shortcuts_df),
            }
        )
        route_types = reached_df.agg(collect_set("way")).first()[0]
        if _BY_SHORTCUT in route_types:
            shortcut_length *= 2
        elif _BY_STEP in route_types:
            # Reset the shortcuts, which are already too long for a chain reached this late.
            shortcuts_df = single_successor_df
            shortcut_length = 1
        else:
            return reached_df.select(
                col("node").alias(key), col("distance").cast("int")
            )


def _single_successor_edges(edges_df: DataFrame) -> DataFrame:
    """Return the outgoing edges of nodes with exactly one successor."""
    out_degrees_df = edges_df.groupBy("node").agg(
        F.min("target").alias("target"), count("*").alias("n")
    )
    return out_degrees_df.where("n = 1").drop("n")


def _double_shortcuts(shortcuts_df: DataFrame) -> DataFrame:
    left_df = shortcuts_df.toDF("node", "middle")
    right_df = shortcuts_df.toDF("middle", "target")
    return balanced_join(left_df, right_df, ["middle"]).select("node", "target")


def _relax_distances(
    reached_df: DataFrame,
    edges_df: DataFrame,
    shortcuts_df: DataFrame,
    shortcut_length: int,
) -> DataFrame:
    """Return each node's shortest distance and route type after one more edge or shortcut."""
    # Encode distance and route type in one number so that a single min() selects both.
    weighted_edges_df = edges_df.selectExpr(
        "*", f"{_NUM_ROUTE_TYPES + _BY_STEP}L AS gain"
    ).union(
        shortcuts_df.selectExpr(
            "*", f"{_NUM_ROUTE_TYPES * shortcut_length + _BY_SHORTCUT}L AS gain"
        )
    )
    current_df = reached_df.selectExpr(
        "node", f"distance * {_NUM_ROUTE_TYPES} + {_KEPT} AS score"
    )
    candidates_df = balanced_join(
        weighted_edges_df, current_df, ["node"], like=edges_df
    ).selectExpr("target", "score + gain")
    min_scores_df = (
        current_df.union(candidates_df)
        .groupBy("node")
        .agg(F.min("score").alias("score"))
    )
    return min_scores_df.selectExpr(
        "node",
        f"score div {_NUM_ROUTE_TYPES} AS distance",
        f"score % {_NUM_ROUTE_TYPES} AS way",
    )
