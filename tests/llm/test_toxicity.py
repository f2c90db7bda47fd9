import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.toxicity import fit_toxicity, maximal_segments
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    table,
)

# Synthetic placeholders for abusive words.
INSULTS = ["grobnak", "snivvet", "Blörp", "quazzle"]
TOXIC_TEXT = "grobnak, SNIVVET blörp quazzle grobnak"


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def find_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Brute-force reference: take the shortest maximum-sum segment, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *find_maximal_segments(scores[:start], offset),
        best,
        *find_maximal_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def examples() -> dict[int, str]:
    """Generate texts by ID. Every tenth is toxic, and a few non-toxic ones contain one insult."""
    rng, texts = random.Random(0), {}
    for doc_id in range(900):
        insults = rng.choices(
            INSULTS, k=5 if doc_id % 10 == 0 else int(doc_id % 97 == 1)
        )
        words = random_words(rng, rng.randrange(20, 120), 300) + insults
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    return texts


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (0, 0),
        (601, None),
    ]
    return fit_toxicity(
        table(spark, examples.items()), make_labels_df(spark, labels), max_documents=500
    )


@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_maximal_segments(scores)


def test_classifies_held_out_documents(spark, examples, model):
    scores = collect_by_id(
        model.score(table(spark, examples.items()).where("doc_id >= 600")), "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(600, 900, 10)
    )


def test_detects_widely_separated_toxic_passages(spark, model):
    text = f"Ünïcode \U0001f600: {TOXIC_TEXT}! {LONG_TEXT} {TOXIC_TEXT}."
    (result,) = model.score(table(spark, [(1, text)])).collect()
    assert result.score > 0.5
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        TOXIC_TEXT,
        TOXIC_TEXT,
    ]


def test_scores_unseen_inflections_by_stem(spark, model):
    scores = collect_by_id(
        model.score(table(spark, [(1, "grobnaks quazzling"), (2, "grocers quaking")])),
        "score",
    )
    assert scores[1] > 0.5 > scores[2]


def test_passage_p_value_increases_with_document_length(spark, model):
    docs_df = table(spark, [(1, TOXIC_TEXT), (2, f"{TOXIC_TEXT} {LONG_TEXT}")])
    passages = collect_by_id(model.score(docs_df), "passages")
    assert passages[1][0].log_odds == pytest.approx(passages[2][0].log_odds)
    assert passages[1][0].p_value < passages[2][0].p_value


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = table(spark, [*EDGE_CASE_ROWS, (8, TOXIC_TEXT)])
    scored = model.score(docs_df).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.score >= 0.5 or row.passages] == [8]
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and set(
        collect_by_id(filtered_df, "text")
    ) == set(EDGE_CASE_TEXTS)
    assert model.score(table(spark, [])).count() == 0


@pytest.mark.parametrize("label", [None, 0, 1])
def test_drops_nothing_when_training_labels_lack_a_class(spark, examples, label):
    docs_df = table(spark, examples.items())
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, label) for doc_id in examples])
    )
    assert model.drop_toxic(docs_df).count() == len(examples)
