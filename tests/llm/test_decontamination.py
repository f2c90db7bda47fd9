import random

import pytest

from orderloom.llm import decontamination
from orderloom.llm.arrays import normalize_texts
from orderloom.llm.decontamination import (
    MatchRule,
    QGramIndex,
    contamination_report,
    drop_contaminated,
    find_leaked_passages,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
)
from tests.support import to_multiset

# Synthetic benchmark question. The typos in its copies below are intentional.
QUESTION = (
    "A ferry leaves the northern harbour at nine and sails against a current of two knots; "
    "when does it meet the barge that left the island an hour before"
)


def substring_edit_distance(window: str, text: str) -> int:
    """Return the minimum edit distance from the window to any substring, computing every DP cell."""
    row = [0] * (len(text) + 1)
    for i, window_char in enumerate(window, 1):
        next_row = [i]
        for j, char in enumerate(text):
            next_row.append(
                min(row[j] + (char != window_char), row[j + 1] + 1, next_row[-1] + 1)
            )
        row = next_row
    return min(row)


def apply_character_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [500_000, 40])
@pytest.mark.parametrize(
    "rule", [MatchRule(20, 5, 0.15, 4, 8), MatchRule(24, 7, 0.1, 8, 16)]
)
def test_qgram_index_matches_brute_force(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abéš", k=length))

    items = [random_text(rng.randrange(5, 45)) for _ in range(7)] + ["a" * 30]
    texts = [
        random_text(rng.randrange(6))
        + apply_character_edits(
            rng, rng.choice(items)[rng.randrange(6) :], rng.randrange(9)
        )
        for _ in range(120)
    ]
    expected = {}
    for item_id, item in enumerate(items):
        width = min(len(item), rule.window)
        starts = {*range(0, len(item) - width, rule.stride), len(item) - width}
        for text_idx, text in enumerate(texts):
            min_edits = min(
                substring_edit_distance(item[start : start + width], text)
                for start in starts
            )
            if len(item) >= rule.min_length and min_edits <= rule.edit_budget(width):
                expected[text_idx, item_id] = min_edits
    passages = QGramIndex(list(enumerate(items)), rule).passages(normalize_texts(texts))
    actual = {
        (text_idx, item_id): edits
        for text_idx, item_id, *_, edits in sorted(passages, key=lambda p: -p[4])
    }
    assert actual == expected and len(set(expected.values())) > 2


def test_passage_offsets_refer_to_original_text_across_blocks(spark):
    noisy_uppercase = QUESTION.upper().replace(" ", "!! ")
    docs = {
        1: f"Ünrelated \U0001f600 start. {QUESTION}? And so on.",
        2: noisy_uppercase,
        3: QUESTION.replace("northern", "nothren").replace("barge", "barque"),
        4: QUESTION[:60],
        5: f"{LONG_TEXT} {QUESTION}",
    }
    items_df = table(
        spark, [(7, QUESTION), (7, QUESTION), (8, "too short"), (9, None)], "item_id"
    )
    passages = find_leaked_passages(
        table(spark, docs.items()), items_df, block_chars=60
    ).collect()
    matched_texts = {
        row.doc_id: docs[row.doc_id][row.start : row.end] for row in passages
    }
    assert matched_texts == {1: QUESTION, 2: noisy_uppercase, 3: docs[3], 5: QUESTION}
    assert [row.item_id for row in passages] == [7] * 4


def test_handles_edge_case_rows(spark):
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (None, QUESTION), (8, QUESTION), (8, QUESTION)]
    )
    items_df = table(spark, [(None, QUESTION), (1, "")], "item_id")
    assert to_multiset(
        find_leaked_passages(docs_df, items_df).select("doc_id")
    ) == to_multiset([(None,), (8,), (8,)])
    report = collect_by_id(
        contamination_report(docs_df, items_df), "contaminated", "item_ids"
    )
    assert report == {**dict.fromkeys(EDGE_CASE_TEXTS, (False, [])), 8: (True, [None])}
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and set(
        collect_by_id(clean_df, "text")
    ) == set(EDGE_CASE_TEXTS)


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, QUESTION)])
    items_df = table(spark, [(1, QUESTION)], "item_id")
    assert contamination_report(table(spark, []), items_df).count() == 0
    assert collect_by_id(
        contamination_report(docs_df, table(spark, [], "item_id")), "contaminated"
    ) == {1: False}


def test_rejects_rule_without_qgram_guarantee():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchRule(error_rate=0.2)
