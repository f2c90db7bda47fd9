"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import ipaddress
import re

import pytest

from orderloom.llm.entities import GIVEN_NAMES
from orderloom.llm.surrogates import replace_personal_data
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
)
from tests.support import get_executed_plan

# (entity kind, sample mention, regex that its surrogate must match)
MENTIONS = [
    (
        "email",
        "Kim.Doe7@mail.example",
        r"[A-Z][aeiou][a-z]\.[A-Z][aeiou]{2}\d@[a-z]{4}\.example",
    ),
    ("email", "почта@пример.example", r"[а-я]{5}@[а-я]{6}\.example"),
    ("phone", "+1 (202) 555-0147", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("phone", "+49 30 23125 999", r"\+49 \d\d \d{5} \d{3}"),
    ("card", "4000-0000-0000-0002", r"4\d{3}(-\d{4}){3}"),
    ("iban", "DE00 1111 2222 3333 4444 55", r"DE\d\d( \d{4}){4} \d\d"),
    ("national_id", "000-12-3456", r"\d{3}-\d\d-\d{4}"),
    ("ipv4", "192.0.2.17", r"\d{3}\.\d\.\d\.\d\d"),
    ("ipv6", "2001:DB8::ff00:42", r"\d{4}:[A-F]{2}\d::[a-f]{2}\d\d:\d\d"),
    ("mac", "00:00:5e:00:53:af", r"([0-9a-f]{2}:){5}[a-f]{2}"),
    ("access_key", "ghp_" + "madeUp00" * 3, r"ghp_([a-z]{4}[A-Z][a-z]\d\d){3}"),
]


def collect_pseudonymized(spark, texts, key="test key") -> list:
    return sorted(replace_personal_data(table(spark, enumerate(texts)), key).collect())


def test_surrogates_preserve_entity_kind_and_format(spark):
    rows = collect_pseudonymized(
        spark, [f"See {mention}, then." for _, mention, _ in MENTIONS]
    )
    surrogates = {}
    for row, (kind, mention, pattern) in zip(rows, MENTIONS, strict=True):
        (entity,) = row.entities
        assert (entity.kind, row.text) == (kind, f"See {entity.surrogate}, then.")
        assert re.fullmatch(pattern, entity.surrogate) and entity.surrogate != mention
        surrogates[kind] = entity.surrogate
    assert [
        ipaddress.ip_address(surrogates[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]
    digits = [int(digit) for digit in reversed(surrogates["card"].replace("-", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = surrogates["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin_row, cyrillic_row, surname_row = collect_pseudonymized(
        spark,
        [
            "Dr. Maria Quillfeather met John Quillfeather. Maria left; Quillfeather's dog stayed.",
            "Иван Выдумкин и Ольга Выдумкина",
            "Ask Mrs. Quillfeather. The Maria is a ship.",
        ],
    )
    pattern = r"Dr\. (\w+) (\w+) met (\w+) \2\. \1 left; \2's dog stayed\."
    female_name, surname, male_name = re.fullmatch(pattern, latin_row.text).groups()
    assert female_name in set(GIVEN_NAMES["latin", "female"].split()) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["latin", "male"].split()) - {"John"}
    assert re.fullmatch("[A-Z][a-z]{11}", surname) and surname != "Quillfeather"
    male_name, female_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]{5}ин и (\w+) [А-Я][а-я]{5}ина", cyrillic_row.text
    ).groups()
    assert (
        male_name in GIVEN_NAMES["cyrillic", "male"]
        and female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert surname_row.text == f"Ask Mrs. {surname}. The Maria is a ship."


def test_surrogates_are_deterministic_per_entity_and_key(spark):
    texts = [
        'kim@a.example (202) 555-0147 token = "00ff00ff11"',
        "KIM@A.EXAMPLE 202.555.0147",
    ]
    first, second = (
        [entity.surrogate for entity in row.entities]
        for row in collect_pseudonymized(spark, texts)
    )
    assert first[0].upper() == second[0] and re.findall(r"\d", first[1]) == re.findall(
        r"\d", second[1]
    )
    assert re.fullmatch("[0-9a-f]{10}", first[2])
    assert collect_pseudonymized(spark, texts[:1])[
        0
    ].text == '{} {} token = "{}"'.format(*first)
    assert (
        first[0]
        not in collect_pseudonymized(spark, texts[:1], key="another key")[0].text
    )


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    names = [consonant + vowel for consonant in "BCDFGHJKLMNPRS" for vowel in "aeiou"]
    rows = collect_pseudonymized(spark, [f"Mr. {name}" for name in names])
    surrogates = {row.text.removeprefix("Mr. ") for row in rows}
    assert len(surrogates) == len(names) and not surrogates & set(names)
    assert {len(name) for name in surrogates} > {2}


def test_ignores_values_that_only_resemble_pii(spark):
    text = "Version 1.2.3.4.5 of 2024-01-15, 12:30:45; 999.1.1.1 costs 1,234.56. A secret: something."
    assert collect_pseudonymized(spark, [text])[0].text == text


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = replace_personal_data(
        table(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} 192.0.2.1")]), "key"
    )
    actual = collect_by_id(result_df, "text")
    assert re.fullmatch(
        r" (?!192\.0\.2\.1)[\d.]{9}", actual.pop(9).removeprefix(LONG_TEXT)
    )
    assert actual == EDGE_CASE_TEXTS and not re.search(
        "Python|Pandas|InArrow", get_executed_plan(result_df)
    )
    assert collect_pseudonymized(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        collect_pseudonymized(spark, [], key="")
