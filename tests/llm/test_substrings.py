import random

import pytest

from orderloom.llm.substrings import remove_repeated_passages, find_repeated_paths
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_word_edits,
    random_words,
    table,
)
from tests.support import to_multiset


def expected_remaining_words(
    docs: dict[int, list[str]], k: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id, words in sorted(docs.items()):
        windows = [
            tuple(words[start : start + k]) for start in range(len(words) - k + 1)
        ]
        removed_positions = {
            s + offset
            for s, window in enumerate(windows)
            if window in seen
            for offset in range(k)
        }
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(windows)
    return remaining_words


@pytest.mark.parametrize("k, vocabulary", [(13, 5000), (13, 2), (5, 6), (2, 150)])
def test_passage_deduplication_matches_brute_force(spark, k, vocabulary):
    """Small vocabularies produce graphs with many branches and cycles."""
    rng = random.Random(k)
    passages = [
        random_words(rng, rng.randrange(5, 60), vocabulary) for _ in range(12)
    ] + [["w0"] * 30]
    docs = {}
    for doc_id in rng.sample(range(-100, 1000), 150):
        parts = (
            rng.choice(passages)[rng.randrange(5) :] for _ in range(rng.randrange(4))
        )
        docs[doc_id] = apply_word_edits(
            rng, sum(parts, []), rng.randrange(4), vocabulary
        )
    texts = {
        doc_id: "".join(w + rng.choice([" ", "\n", " \t"]) for w in docs[doc_id])
        for doc_id in docs
    }
    result_df = remove_repeated_passages(table(spark, texts.items()), k)
    actual = {
        row.doc_id: (row.n_words, row.n_removed, row.text.split())
        for row in result_df.collect()
    }
    expected = expected_remaining_words(docs, k)
    assert actual == {
        doc_id: (len(w), len(w) - len(expected[doc_id]), expected[doc_id])
        for doc_id, w in docs.items()
    }


def test_paths_end_at_junctions_and_reference_source_documents(spark):
    docs = {1: "x a b c d e y", 2: "d e f g h", 3: "z a b c d e f g h"}
    paths_df = find_repeated_paths(table(spark, docs.items()), k=3)
    assert to_multiset(paths_df) == to_multiset([(3, 1, 6, 1, 1), (3, 4, 9, 2, 0)])


def test_preserves_whitespace_and_ignores_repeats_within_a_document(spark):
    docs = {1: "a b c a b c", 2: " Keep\tthis\na b  c\nand A b c too\n"}
    actual = collect_by_id(
        remove_repeated_passages(table(spark, docs.items()), 3), "text", "spans"
    )
    assert actual == {1: (docs[1], []), 2: (" Keep\tthis\nand A b c too\n", [(2, 5)])}


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = collect_by_id(
        remove_repeated_passages(table(spark, [*EDGE_CASE_ROWS, (9, LONG_TEXT)])),
        "text",
    )
    assert actual == {**EDGE_CASE_TEXTS, 9: LONG_TEXT, 2**62: ""}
    assert remove_repeated_passages(table(spark, [])).count() == 0
