import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom.llm.license_rules import RULES, Priority, Rule
from orderloom.llm.licenses import detect_licenses, scan_licenses
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, collect_by_id, table
from tests.support import to_multiset, get_executed_plan

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": "gpl,gpl-2.0-or-later",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0-or-later",
    "Use it under GPLv2 or the 3-clause BSD license.": "bsd-3-clause,gpl-2.0",
    "This is not licensed under the MIT license.": "",
    "TOUS DROITS RÉSERVÉS": "reserved",
    "Sie kam mit dem Zug. We commit licenses of small rights reserved.": "",
}


def test_notices_get_their_most_specific_labels(spark):
    result_df = scan_licenses(table(spark, enumerate(NOTICES)))
    assert collect_by_id(result_df, "labels") == dict(enumerate(NOTICES.values()))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result_df))


@given(st.data())
@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords) & set(match.split(" ")), rule


def test_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [rng.choices("abc", k=rng.randrange(1, 5)) for _ in range(14)]
    rules = [
        Rule("x", (p[0],), " ".join(p), rng.choice(list(Priority)))
        for p in phrases + phrases[:3]
    ]
    docs = {doc_id: rng.choices("abcd", k=40) for doc_id in range(30)}
    expected = []
    for doc_id, words in docs.items():
        matches = [
            (rule_idx, rule.priority, start, start + len(phrase))
            for rule_idx, rule in enumerate(rules)
            for phrase in [rule.pattern.split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        for rule_idx, priority, start, end in matches:
            outranked = any(
                p > priority and s < end and e > start for _, p, s, e in matches
            )
            contained = any(
                p == priority
                and s <= start
                and e >= end
                and (e - s > end - start or i < rule_idx)
                for i, p, s, e in matches
            )
            expected.append((doc_id, rule_idx, start, end, outranked or contained))
    result_df = detect_licenses(
        table(spark, ((k, ", ".join(w)) for k, w in docs.items())), rules
    )
    assert to_multiset(
        result_df.select("doc_id", "rule", "start", "end", "suppressed")
    ) == to_multiset(expected)


def test_counts_every_base_phrase_occurrence(spark):
    docs = {
        1: "CC_BY; cc\nby-SA écc by ALL RIGHTS\u00a0RESERVED",
        2: "not covered by the General Public License",
        3: LONG_TEXT + " All rights reserved." * 5000,
    }
    result_df = scan_licenses(table(spark, docs.items()))
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        1: (9, 2, 0, 2, "cc-by", "cc-by,cc-by-sa", 0.8),
        2: (7, 1, 4, 4, "gpl", "gpl", 0.0),
        3: (135_000, 5000, 120_000, 134_997, "reserved", "reserved", 0.5),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_licenses(table(spark, EDGE_CASE_ROWS))
    word_counts = {-5: 0, 1: 0, 2: 0, 3: 3, 4: 5, 6: 4, 2**62: 120_000}
    expected = {
        doc_id: (count, 0, None, None, "", "", 0.0)
        for doc_id, count in word_counts.items()
    }
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert scan_licenses(table(spark, [])).count() == 0
