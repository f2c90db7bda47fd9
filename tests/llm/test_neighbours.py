import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderloom.llm.neighbours import Forest, ForestSettings, nearest_neighbours

SMALL_TASK_SETTINGS = ForestSettings(trees=16, task_bytes=60_000, sample_queries=64)


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(
        {name: lit("ignored") for name in ("shard", "rank", "score")}
    )


@pytest.mark.parametrize("spread_of_norms", [0, 0.5])
def test_recall_and_scores_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 24)).repeat(50, axis=0) + 0.4 * rng.normal(
        size=(2000, 24)
    )
    points *= rng.lognormal(0, spread_of_norms, (2000, 1))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 13 = 0"), 10, SMALL_TASK_SETTINGS
    ).collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert len(neighbours) == 10 * len(range(0, 2000, 13))
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in neighbours
    )
    ground_truth = np.argsort(-scores)[:, :10]
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id] for row in neighbours]) >= 0.9
    )


def test_candidate_set_grows_with_search_budget():
    points = np.random.default_rng(1).normal(size=(4000, 16))
    forest = Forest(np.arange(4000), points, trees=8, seed=0)
    small_set, medium_set, full_set = (
        set(next(forest.candidates(points[:1], n, k=4))) for n in (1, 800, 10**6)
    )
    assert (
        5 <= len(small_set) < 200
        and small_set < medium_set < full_set
        and len(full_set) == 4000
    )


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(1500)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), 4, SMALL_TASK_SETTINGS
    )
    assert sorted((row.rank, row.vec_id) for row in result_df.collect()) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0, 0.0]),
        (1, [2.0, 9.0]),
        (2, [-1.0]),
        (2, [-1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (1, 2)"))
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 3.0), (0, 2, 2, -1.0)]
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(empty_df, vectors_df).count()
        == nearest_neighbours(vectors_df, empty_df).count()
        == 0
    )
