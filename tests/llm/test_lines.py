import random

import pytest
from pyspark.sql.functions import lit

from orderloom.llm.lines import deduplicate_lines, drop_repeated_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_word_edits,
    random_words,
    table,
)


@pytest.mark.parametrize(
    "percent, vocabulary, crowded_count",
    [(80, 5000, 2048), (80, 12, 20), (55, 300, 40), (100, 8, 9)],
)
def test_line_deduplication_matches_brute_force(
    spark, percent, vocabulary, crowded_count
):
    rng = random.Random(vocabulary)
    base_lines = [
        random_words(rng, rng.choice([1, 4, 5, 10, 25, 300]), vocabulary)
        for _ in range(120)
    ]
    base_lines += 60 * [random_words(rng, 20, vocabulary)]
    docs = {
        doc_id: [
            " ".join(
                apply_word_edits(
                    rng, rng.choice(base_lines), rng.randrange(6), vocabulary
                )
            )
            for _ in range(rng.randrange(1, 8))
        ]
        for doc_id in rng.sample(range(-300, 300), 200)
    }
    word_sets = {
        (doc_id, n): set(line.split())
        for doc_id in docs
        for n, line in enumerate(docs[doc_id])
    }

    def is_duplicate_of(line_key: tuple, other_key: tuple) -> bool:
        a, b = word_sets[line_key], word_sets[other_key]
        return (
            other_key < line_key
            and bool(a)
            and 100 * len(a & b) >= percent * len(a | b)
        )

    duplicate_keys = {
        key
        for key in word_sets
        if any(is_duplicate_of(key, other) for other in word_sets)
    }
    docs_df = table(
        spark, ((doc_id, "\n".join(lines)) for doc_id, lines in docs.items())
    )
    rows = deduplicate_lines(
        docs_df, percent, rarity_cells=4096, crowded_count=crowded_count
    ).collect()
    removed = {
        (row.doc_id, line[0]): tuple(line[1:]) for row in rows for line in row.removed
    }
    assert set(removed) == duplicate_keys and all(
        is_duplicate_of(*pair) for pair in removed.items()
    )
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: "\n".join(
            line for n, line in enumerate(lines) if (doc_id, n) not in duplicate_keys
        )
        for doc_id, lines in docs.items()
    }


def test_removes_duplicates_of_already_removed_lines(spark):
    docs = {1: "a b c d\n\nx y z", 2: "E D c b a a\n\nx y z w", 3: "a b c d e f\r\nend"}
    actual = collect_by_id(
        deduplicate_lines(table(spark, docs.items())), "n_lines", "removed", "text"
    )
    assert actual == {
        1: (3, [], docs[1]),
        2: (3, [(0, 1, 0)], "\nx y z w"),
        3: (2, [(0, 2, 0)], "end"),
    }


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line{i % 9000}" for i in range(30_000)]
    actual = collect_by_id(
        deduplicate_lines(table(spark, [(1, "\n".join(lines))])), "text"
    )
    assert actual == {1: "\n".join(lines[:9000])}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} more"), (10, "new\nthe same twice")]
    )
    extra_texts = {9: f"{LONG_TEXT} more", 10: "new"}
    assert collect_by_id(deduplicate_lines(docs_df), "text") == {
        **EDGE_CASE_TEXTS,
        **extra_texts,
        2**62: "",
    }
    docs_df = docs_df.withColumn("n_chars", lit(-1))
    deduped_df = drop_repeated_lines(docs_df, length_column="n_chars")
    expected = {
        doc_id: (text, -1)
        for doc_id, text in (EDGE_CASE_TEXTS | extra_texts).items()
        if doc_id != 2**62
    }
    assert collect_by_id(deduped_df, "text", "n_chars") == {
        **expected,
        -5: (None, -1),
        10: ("new", 3),
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduplicate_lines(table(spark, [])).count() == 0
