import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.folders import Workspace
from orderloom.llm.components import connected_components
from orderloom.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_word_edits,
    random_words,
    find_connected_components,
    table,
)


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("percent, tile_weight", [(85, 2_000_000), (80, 12_000)])
def test_duplicate_groups_match_brute_force(spark, percent, tile_weight):
    """A third of the corpus consists of variants of one document, above and below the threshold."""
    rng = random.Random(percent)
    base_docs = [random_words(rng, rng.choice([2, 30, 100, 200])) for _ in range(40)]
    frequent_doc = random_words(rng, 120)
    edit_chain = [random_words(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_word_edits(rng, edit_chain[-1], 1))
    texts = [
        apply_word_edits(rng, base, rng.randrange(5))
        for base in 4 * base_docs + 100 * [frequent_doc]
    ] + edit_chain
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = {doc_id: shingles(words) for doc_id, words in docs.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if docs[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    rows = (
        (doc_id, rng.choice([str.upper, str])(" ".join(words)))
        for doc_id, words in docs.items()
    )
    groups_df = find_near_duplicate_groups(
        table(spark, rows), Similarity(percent), tile_weight
    )
    assert collect_by_id(groups_df, "n_shingles", "component_id", "kept") == {
        doc_id: (len(shingle_sets[doc_id]) if docs[doc_id] else 0, root, doc_id == root)
        for doc_id, root in find_connected_components(docs, edges).items()
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(500)]
    docs = {1: words[:104], 2: words[:89], 3: words[200:304], 4: words[200:288]}
    docs_df = table(spark, ((doc_id, " ".join(text)) for doc_id, text in docs.items()))
    assert collect_by_id(
        find_near_duplicate_groups(docs_df, Similarity(85)), "component_id"
    ) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_half_key_collision_rate_matches_independent_minhashes():
    similarity, rng = Similarity(80), random.Random(0)
    pairs = [
        (words, words[:84]) for words in (random_words(rng, 104) for _ in range(3000))
    ]
    texts = pa.array(" ".join(words) for pair in pairs for words in pair)
    keys = similarity.half_keys(*similarity.shingle_sets(texts))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    probability = 0.8**4
    assert collisions.min() >= 2
    assert collisions.mean() == pytest.approx(similarity.halves * probability, rel=0.02)
    assert np.var(collisions) == pytest.approx(
        similarity.halves * probability * (1 - probability), rel=0.15
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(0).sample(range(10_000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], node) for node in nodes[150:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2]), *edges[:10]]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    with Workspace(spark, "test") as workspace:
        actual = dict(
            connected_components(edges_df, workspace, edges_per_task=50).collect()
        )
    assert actual == {
        n: root
        for n, root in find_connected_components(nodes, edges).items()
        if n != root
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} and more"), (10, "TWICE  the\nsame")]
    )
    components = collect_by_id(find_near_duplicate_groups(docs_df), "component_id")
    assert components == {
        **{doc_id: doc_id for doc_id in EDGE_CASE_TEXTS},
        9: 9,
        2**62: 9,
        10: 3,
    }
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_by_id(deduped_df, "text")
    ) == set(components.values())
    assert find_near_duplicate_groups(table(spark, [])).count() == 0
