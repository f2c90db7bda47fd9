"""Distributed connected components for graphs that do not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from orderloom.folders import Workspace
from orderloom.llm.records import coalesce_arrays

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes are omitted. Each iteration contracts bounded chunks of edges within each task, then
    merges the chunks with large-star and small-star joins (Kiveris et al., 2014). No step collects
    a node's adjacency list or increases the number of edges.
    """
    while True:
        edges = workspace.store(edges.toDF("node", "root"))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = workspace.store(
            _contract_edges(edges.coalesce(num_partitions), edges_per_task)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(workspace.store(_large_star(edges, workspace)), workspace)


def with_component_ids(
    df: DataFrame, roots: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``id_col``, defaulting to the id itself."""
    joined = df.join(roots.toDF(id_col, output_col), id_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, id_col))


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_arrays(
            (np.column_stack(batch.columns) for batch in batches), chunk_size
        ):
            nodes, endpoints = np.unique(chunk, return_inverse=True)
            roots = nodes[_find_local_roots(endpoints.reshape(-1, 2), len(nodes))]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    return edges.mapInArrow(contract_partition, "node long, root long")


def _find_local_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears exactly once in the edge list."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return not degrees.where("has_root = 1 AND uses > 1").count()


def _min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    joined = with_component_ids(
        edges, _min_neighbours(edges, workspace), "root", "lowest"
    )
    return joined.select("node", col("lowest").alias("root")).distinct()


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, workspace), "node")
    return joined.selectExpr("IF(root = lowest, node, root)", "lowest").distinct()
