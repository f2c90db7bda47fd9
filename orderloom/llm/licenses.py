"""Detect licenses with ordered signature rules, using only built-in Spark functions.

A single-pass keyword prefilter selects the candidate rules for each text, and only their regular
expressions are evaluated. Only the detections are shuffled, and window functions resolve overlaps.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    from_json,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from orderloom.llm.corpus import select_deduplicated_texts
from orderloom.llm.license_rules import CONFIDENCE, RULES, Priority, Rule

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, "
    "priority: int, base: boolean, confidence: double>>"
)


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each rule match with its ``label``, ``start``/``end`` word offsets and ``suppressed`` flag.

    A match is suppressed if it overlaps a higher-priority match or is contained in one of equal
    priority. When equal-priority matches cover the same span, the earlier rule takes precedence.
    """
    matches = _match_rules(docs, rules).where("rule IS NOT NULL")
    return matches.select(
        "doc_id", "rule", "label", "priority", "start", "end", "suppressed"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate the matches reported by ``detect_licenses`` into one row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover all base-rule matches,
    including suppressed ones. ``labels`` also includes the labels of other unsuppressed matches, and
    ``score`` is the highest confidence among all unsuppressed matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts
    are never truncated; a null or empty text has no words, no labels and a score of 0. Rows with a
    null id are dropped, and duplicate ids keep the lexicographically greatest text. Other columns
    are ignored.
    """

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    is_base = col("base")
    is_unsuppressed = ~col("suppressed") & col("label").isNotNull()
    return (
        _match_rules(docs, rules)
        .groupBy("doc_id", "n_words")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_unsuppressed).alias("labels"),
            F.max(when(is_unsuppressed, col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
        )
    )


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, or a single row with a null ``rule`` for an unmatched document."""
    rule_rows = [
        {**rule._asdict(), "rule": rule_index, "confidence": CONFIDENCE[rule.priority]}
        for rule_index, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    matched_keywords = array_intersect(
        split("words", " "), _nested_literal(keywords, "array<string>")
    )
    candidate_rules = F.filter(
        _nested_literal(rule_rows, _RULES_SCHEMA),
        lambda r: arrays_overlap(r["keywords"], "present"),
    )
    matches = when(
        size("present") > 0, flatten(transform(candidate_rules, _find_rule_matches))
    )
    start = F.sum("gap").over(Window.partitionBy("doc_id", "rule").orderBy("turn"))
    return (
        select_deduplicated_texts(docs)
        .select("doc_id", _normalize_text(col("text")).alias("words"))
        .withColumns(
            {
                "n_words": _count_spaces(col("words")).cast("long") - 1,
                "present": matched_keywords,
            }
        )
        .select("doc_id", "n_words", inline_outer(matches))
        .repartition("doc_id")
        .withColumn("start", start)
        .withColumn("end", col("start") + col("length"))
        .withColumn("suppressed", _is_suppressed())
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), data_type)


def _normalize_text(text: Column) -> Column:
    """Normalize text to a ``^`` start marker followed by words with one space on either side."""
    padded = concat(
        lit(" "), translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), lit(" ")
    )
    irregular_separator = rf"{_SEPARATOR}(?:{_SEPARATOR}+|(?<! ))"
    return concat(lit("^"), regexp_replace(padded, irregular_separator, " "))


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _find_rule_matches(rule: Column) -> Column:
    """Find a rule's matches in ``words``. ``gap`` is the word offset from the previous match's start.

    The pattern is wrapped in a lookahead so that matches can overlap.
    """
    lookahead = concat(lit("(?= ("), rule["pattern"], lit(") )"))
    matches = regexp_extract_all("words", lookahead, 1)
    pairs = arrays_zip(
        matches.alias("found"), split("words", lookahead).alias("before")
    )
    return transform(
        F.filter(pairs, lambda pair: pair["found"].isNotNull()),
        lambda pair, match_index: struct(
            *(
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "base", "confidence")
            ),
            match_index.alias("turn"),
            _count_spaces(pair["before"]).alias("gap"),
            (_count_spaces(pair["found"]) + 1).alias("length"),
        ),
    )


def _is_suppressed() -> Column:
    """Flag suppressed matches using running min/max windows per document to avoid a self-join."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    doc_window = Window.partitionBy("doc_id")
    preceding_window = doc_window.orderBy(start, end.desc(), priority.desc(), "rule")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    at_or_after_window = doc_window.orderBy(start.desc())
    suppressed = lit(False)
    for level in map(int, Priority):
        max_prev_end = F.max(when(priority == level, end)).over(preceding_window)
        next_start = F.min(when(priority == level, start)).over(at_or_after_window)
        suppressed |= (priority == level) & (max_prev_end >= end)
        suppressed |= (priority < level) & ((max_prev_end > start) | (next_start < end))
    return coalesce(suppressed, lit(False))
