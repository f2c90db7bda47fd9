"""Approximate maximum inner product search with an LSH Forest (Bawa et al., 2005).

Each tree is a sorted array of long random-hyperplane hashes. A query descends to its longest prefix
match in any tree, and all trees then ascend in lockstep, one bit at a time, until they yield enough
candidates. The candidates are then scored exactly.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause
skew, and each shard has its own forest. Queries run against the shards in blocks. The number of
candidates needed depends on the data, so it is calibrated against brute-force search.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import flatten_lists, offsets_to_parent_indices, concat_ranges
from orderloom.llm.corpus import deduplicate_by_id, configure_session

log = logging.getLogger(__name__)

# The bits above the hash store the tree index, so all trees fit in one sorted array.
HASH_BITS = 52

_EFFORT_GROWTH = 1.5
_HASH_BATCH_SIZE = 1024
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for forest size, per-task memory and search effort calibration.

    A shard (including its trees) and a query block each use up to about ``task_bytes``. The search
    effort is the smallest candidate budget that reaches the target ``recall`` over all vectors,
    measured on at most ``sample_queries`` queries sampled by id hash.
    """

    trees: int = 64
    task_bytes: int = 128 << 20
    min_shards: int = 6
    recall: float = 0.95
    sample_queries: int = 128
    seed: int = 0

    def parts(self, vectors: DataFrame) -> int:
        """Return the number of shards or blocks needed for each to fit in ``task_bytes``."""
        total_bytes = vectors.agg(
            F.sum(12 * size("embedding") + 16 * self.trees)
        ).first()[0]
        return math.ceil((total_bytes or 1) / self.task_bytes)


class Forest:
    """LSH Forest index over one shard, whose rows are sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.ids = ids
        self.vectors = vectors
        self.trees = trees
        shape = (vectors.shape[1] + 1, trees * HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)

        # Add a dimension that gives all vectors the same norm. Queries use 0 there, so a larger
        # inner product means a smaller angle (Neyshabur and Srebro, 2015).
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.square(scaled).sum(axis=1)
        hashes = self._hash(
            np.column_stack((scaled, np.sqrt(sq_norms.max() - sq_norms)))
        ).ravel()
        order = np.argsort(hashes)
        self._rough = scaled.astype(np.float32)
        self._strings = hashes[order]
        self._rows = order // trees

    def candidates(
        self, queries: np.ndarray, effort: int, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, from the longest prefixes totalling ``effort`` entries.

        Trees may return the same rows, so at least one tree must also match more than ``k`` rows.
        """
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        hashes = self._hash(np.pad(scaled, ((0, 0), (0, 1))))
        dropped_bits = self._descend(hashes)
        starts = np.zeros_like(hashes)
        counts = np.zeros_like(hashes)
        active = np.arange(len(queries))
        while len(active):
            shifts = dropped_bits[active, None]
            prefixes = hashes[active] >> shifts
            starts[active] = self._places(prefixes << shifts)
            counts[active] = self._places((prefixes + 1) << shifts) - starts[active]
            too_few = (counts[active].sum(axis=1) < effort) | (
                counts[active].max(axis=1) <= k
            )
            active = active[too_few & (dropped_bits[active] < HASH_BITS)]
            dropped_bits[active] += 1
        for tree_starts, tree_counts in zip(starts, counts):
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[self._rows[concat_ranges(tree_starts, tree_counts)]] = True
            yield np.flatnonzero(is_candidate)

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ascending ``rows`` with exact scores, excluding the query itself.

        A float32 pass first prunes rows that miss the top ``k`` by more than its rounding error.
        """
        rows = rows[self.ids[rows] != query_id]
        if len(rows) > k:
            approx_scores = self._rough.take(rows, axis=0) @ (
                query / np.abs(query).max()
            ).astype(np.float32)
            tolerance = np.finfo(np.float32).eps * (len(query) + 2) ** 2
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        scores = (self.vectors[rows] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of bits after each query's longest prefix match in any tree."""
        positions = self._places(hashes)
        adjacent_xors = (
            self._strings.take(positions - side, mode="clip") ^ hashes
            for side in (0, 1)
        )
        return np.frexp(np.minimum(*adjacent_xors).min(axis=1))[1].astype(np.int64)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Return insertion indices, searching by tree rather than by query for cache locality."""
        return np.searchsorted(self._strings, hashes.T).T

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        hashes = []
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            signs = (
                vectors[start : start + _HASH_BATCH_SIZE].astype(np.float32)
                @ self._planes
                > 0
            )
            bits = np.zeros((len(signs), self.trees, 64), bool)
            bits[..., :HASH_BITS] = signs.reshape(len(signs), self.trees, HASH_BITS)
            hashes.append(
                np.packbits(bits, axis=2, bitorder="little").view("<i8")[..., 0]
            )
        return np.concatenate(hashes) | (np.arange(self.trees) << HASH_BITS)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, ties go to the smaller id, and a query never matches its own id.
    Null or zero vectors, vectors with a null or non-finite component, and rows with a null id are
    dropped. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. If either input is empty, the result is empty.
    """
    configure_session(vectors.sparkSession)
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    num_shards = max(settings.min_shards, settings.parts(vectors))
    num_blocks = settings.parts(queries)

    def measure_min_efforts(
        forest: Forest, ids: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[tuple]:
        """Return each query's exact neighbours and the minimum effort needed to retrieve each one."""
        exact = [
            forest.nearest(*query, np.arange(len(forest.ids)), k)
            for query in zip(ids, query_vectors)
        ]
        min_efforts = [np.zeros(len(rows), np.int64) for rows, _ in exact]
        effort = k + 1
        while pending := [
            i for i, efforts in enumerate(min_efforts) if not efforts.all()
        ]:
            for i, rows in zip(
                pending, forest.candidates(query_vectors[pending], effort, k)
            ):
                min_efforts[i][
                    np.isin(exact[i][0], rows) & (min_efforts[i] == 0)
                ] = effort
            effort = math.ceil(effort * _EFFORT_GROWTH)
        return (
            (rows, scores, efforts)
            for (rows, scores), efforts in zip(exact, min_efforts)
        )

    sample = queries.orderBy(xxhash64("vec_id"), "vec_id").limit(
        settings.sample_queries
    )
    ground_truth = _search_shards(
        vectors, sample, (num_shards, 1), measure_min_efforts, k, settings
    )
    effort = math.ceil(
        ground_truth.agg(percentile("effort", settings.recall)).first()[0] or k + 1
    )
    log.info(
        "%d entries per shard give the sampled queries a recall of %g",
        effort,
        settings.recall,
    )

    def search_top_k(
        forest: Forest, ids: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[tuple]:
        for query_id, query, rows in zip(
            ids, query_vectors, forest.candidates(query_vectors, effort, k)
        ):
            rows, scores = forest.nearest(query_id, query, rows, k)
            yield rows, scores, np.full(len(rows), effort)

    neighbours = _search_shards(
        vectors, queries, (num_shards, num_blocks), search_top_k, k, settings
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(typed.where(is_finite & is_nonzero), "vec_id", "embedding")


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    grid_shape: tuple[int, int],
    search_fn: Callable[[Forest, np.ndarray, np.ndarray], Iterator[tuple]],
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Run ``search_fn`` on every (shard, query block) pair and keep the top ``k`` per query."""

    def assign_to_grid(df: DataFrame, axis: int) -> DataFrame:
        keys = [explode(sequence(lit(0), lit(count - 1))) for count in grid_shape]
        keys[axis] = pmod(xxhash64("vec_id"), lit(grid_shape[axis])).cast("int")
        return df.select("*", keys[0].alias("shard"), keys[1].alias("block"))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        combined = pa.concat_tables(
            [shard.sort_by("vec_id"), block], promote_options="permissive"
        )
        ids = combined["vec_id"].to_numpy()
        matrix = _to_matrix(combined["embedding"])
        shard_size = len(shard)
        forest = Forest(
            ids[:shard_size], matrix[:shard_size], settings.trees, settings.seed
        )
        results = list(search_fn(forest, ids[shard_size:], matrix[shard_size:]))
        query_ids = np.repeat(ids[shard_size:], [len(rows) for rows, *_ in results])
        rows, scores, efforts = map(np.concatenate, zip(*results))
        return pa.table(
            [query_ids, ids[rows], scores, efforts], schema=_SEARCH_RESULT_SCHEMA
        )

    grouped = [
        assign_to_grid(df, axis).groupBy("shard", "block")
        for axis, df in enumerate((vectors, queries))
    ]
    matches = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_shard, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix
