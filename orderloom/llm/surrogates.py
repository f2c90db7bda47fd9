"""Pseudonymize personal data with keyed, format-preserving surrogates, using only Spark built-ins.

Mentions that differ only in case or formatting are one entity, which maps to one surrogate across
the corpus. A surrogate preserves the entity's script, its pattern of vowels, consonants and digits,
and a valid check digit; a given name maps to another of the same gender and script. Surrogates are
unique within each kind and, except for given names, never match an entity found in the corpus.
"""

import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from orderloom.folders import Workspace
from orderloom.llm.corpus import select_deduplicated_texts
from orderloom.llm.entities import (
    ALPHABETS,
    FAMILY_NAME,
    GIVEN_NAMES,
    ENTITY_KINDS,
    SECRET_PATTERN,
    ALNUM_CHARS,
    TITLES,
)

# After this many collisions, treat the entity's format as exhausted and add one character per retry.
FORMAT_PRESERVING_ATTEMPTS = 6

_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()
_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    Returns ``doc_id``, the pseudonymized ``text``, ``n_entities`` and ``entities`` in text order.
    Each entity has a ``kind`` and a ``surrogate``; original values are never returned. A person is
    detected when a known given name or a title precedes the family name, and each part of the name
    is then replaced throughout that text. The result is deterministic for a given key and corpus.
    Anyone with access to the key or to Spark's query plans can test guesses at the original values.

    Texts are searched in full, regardless of length. Texts without entities are unchanged, and null
    texts become empty. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a key")
    docs = select_deduplicated_texts(docs)
    with Workspace(docs.sparkSession, "surrogates") as workspace:
        mentions = workspace.store(_extract_mentions(docs))
        surrogates = assign_surrogates(
            mentions.select(*_ENTITY_KEY).distinct(), key, workspace
        )
        entity = struct(
            "kind", _apply_mention_format(col("surrogate")).alias("surrogate")
        )
        sorted_mentions = sort_array(
            collect_list(struct("place", entity.alias("entity")))
        )
        mentions_by_doc = mentions.join(surrogates, _ENTITY_KEY).groupBy("doc_id")
        doc_entities = workspace.keep(
            mentions_by_doc.agg(sorted_mentions["entity"].alias("entities"))
        )

    text = col("text")
    entities = coalesce("entities", array())
    gaps = split(text, _build_entity_pattern(_extract_person_names(text)))
    parts = zip_with(
        gaps, "entities.surrogate", lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    # Force a sort-merge join: duplicates compress so well that on-disk size understates broadcast size.
    return docs.join(doc_entities.hint("merge"), "doc_id", "left").select(
        "doc_id",
        when(col("entities").isNull(), text)
        .otherwise(array_join(parts, ""))
        .alias("text"),
        size(entities).cast("long").alias("n_entities"),
        entities.alias("entities"),
    )


def assign_surrogates(entities: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Assign a ``surrogate`` to each distinct entity (``kind``, ``value``), retrying on collisions.

    If several entities generate the same unused surrogate, it is assigned to the smallest value.
    """
    pending = entities = workspace.store(entities)
    used = entities.where("kind != 'given_name'").select(
        "kind", col("value").alias("surrogate")
    )
    assigned = []
    for attempt in count():
        unused = _generate_surrogates(pending, key, attempt).join(
            used, ["kind", "surrogate"], "left_anti"
        )
        assigned.append(
            workspace.store(
                unused.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
            )
        )
        pending = workspace.store(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        used = used.unionByName(assigned[-1].drop("value"))


def _extract_person_names(text: Column) -> Column:
    """Extract the distinct given and family names of the people detected in the text."""
    given = "|".join(_ALL_GIVEN_NAMES)
    titles = "|".join(TITLES.split())
    person_pattern = (
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}})(?<![{ALNUM_CHARS}])(?:(?:{titles})\.? ){{0,2}}"
        rf"(?:(?<=(?:{titles})\.? )|(?=(?:{given}) ))((?:(?:{given}) ){{0,3}}{FAMILY_NAME.pattern})"
        rf"(?![{ALNUM_CHARS}])"
    )
    names = array_join(regexp_extract_all(text, lit(person_pattern), 1), " ")
    return sort_array(array_except(split(names, " "), array(lit(""))), asc=False)


def _build_entity_pattern(names: Column) -> Column:
    """Build one regex for all entity kinds and ``names``. A lookahead skips the kinds for plain words."""
    kind_patterns = "|".join(kind.pattern for kind in ENTITY_KINDS)
    prefix = lit(
        rf"(?<![{ALNUM_CHARS}])(?:(?!\p{{LC}}{{1,19}}+[.,]?\s)(?:{kind_patterns}|{SECRET_PATTERN})"
    )
    return concat(concat_ws("|", prefix, names), lit(rf")(?![{ALNUM_CHARS}])"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per ``mention``, with its ordinal in the document (``place``) and entity key."""
    mention = col("mention")
    kind = coalesce(
        *(
            when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
            for kind in ENTITY_KINDS
        ),
        when(mention.isin(_ALL_GIVEN_NAMES), "given_name"),
        when(mention.rlike(f"^{FAMILY_NAME.pattern}$"), FAMILY_NAME.name).otherwise(
            "secret"
        ),
    )
    case_sensitive = col("kind").isin("secret", "access_key", "given_name")
    matches = regexp_extract_all(
        "text", _build_entity_pattern(_extract_person_names(col("text"))), 0
    )
    return (
        docs.select("doc_id", posexplode(matches).alias("place", "mention"))
        .withColumn("kind", kind)
        .withColumn(
            "value",
            _strip_formatting(when(case_sensitive, mention).otherwise(lower(mention))),
        )
    )


def _get_kind_field(field: str) -> Column:
    """Return a field of the row's ``EntityKind``, or an empty string for given names and secrets."""
    cases = (
        when(col("kind") == kind.name, getattr(kind, field))
        for kind in (*ENTITY_KINDS, FAMILY_NAME)
    )
    return coalesce(*cases, lit(""))


def _strip_formatting(mention: Column) -> Column:
    return regexp_replace(mention, _get_kind_field("layout"), lit(""))


def _transform_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return transform(regexp_extract_all(text, lit("."), 0), func)


def _apply_mention_format(surrogate: Column) -> Column:
    """Apply the formatting and capitalization of the row's ``mention`` to the surrogate."""

    def format_char(char: Column, index: Column) -> Column:
        new_char = surrogate.substr(
            length(_strip_formatting(left("mention", index + 1))), lit(1)
        )
        cased_char = when(char != lower(char), upper(new_char)).otherwise(new_char)
        return when(_strip_formatting(char) == "", char).otherwise(cased_char)

    extra_chars = substr(surrogate, length(_strip_formatting(col("mention"))) + 1)
    return concat(
        array_join(_transform_chars(col("mention"), format_char), ""), extra_chars
    )


def _generate_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate`` derived only from the key, the entity and the attempt number."""
    kind = col("kind")
    value = col("value")
    candidate = col("drawn")
    inner_key, outer_key = (
        lit(_hmac_digest(key, f"{role} {attempt}")) for role in ("inner", "outer")
    )
    seed = sha2(
        concat(outer_key, sha2(concat_ws(" ", inner_key, kind, value), 256)), 256
    )
    pattern = concat(
        lit("^("),
        _get_kind_field("head"),
        lit(")(.+?)("),
        _get_kind_field("tail"),
        lit(")$"),
    )
    prefix, body, suffix = (
        regexp_extract_all(value, pattern, group)[0] for group in (1, 2, 3)
    )
    padding = repeat(
        right(body, lit(1)), max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    )
    is_hex = kind.isin("ipv6", "mac") | (
        (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    )
    surrogate = (
        when(kind == "given_name", _build_given_name_map(key)[value])
        .when(
            (kind == "ipv4") & lit(attempt < 2 * FORMAT_PRESERVING_ATTEMPTS),
            _generate_ipv4_address(value, attempt),
        )
        .when(kind == "card", _with_luhn_digit(candidate))
        .when(kind == "iban", _with_iban_digits(candidate))
        .otherwise(candidate)
    )
    return (
        entities.withColumns({"seed": seed, "is_hex": is_hex})
        .withColumn(
            "drawn",
            concat(prefix, _substitute_chars(lower(concat(body, padding))), suffix),
        )
        .select(*_ENTITY_KEY, surrogate.alias("surrogate"))
    )


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _seeded_index(position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64("seed", position), n_choices).cast("int")


def _substitute_chars(text: Column) -> Column:
    def substitute_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            when(col("is_hex") & char.rlike("[a-f]"), "abcdef"),
            *(when(char.rlike(pattern), letters) for pattern, letters in ALPHABETS),
            char,
        )
        return alphabet.substr(_seeded_index(index, length(alphabet)) + 1, lit(1))

    return array_join(_transform_chars(text, substitute_char), "")


def _build_given_name_map(key: str) -> Column:
    """Map given names one-to-one, using a keyed cyclic permutation within each script and gender."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(names.split(), key=lambda name: _hmac_digest(key, name))
        pairs += [
            f"{name}:{surrogate}"
            for name, surrogate in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def _generate_ipv4_address(value: Column, attempt: int) -> Column:
    """Generate a valid address, preserving octet widths for the first ``FORMAT_PRESERVING_ATTEMPTS``."""

    def generate_octet(original: Column, index: Column) -> Column:
        if attempt >= FORMAT_PRESERVING_ATTEMPTS:
            return _seeded_index(index, lit(256))
        low, high = (
            lit([0, 10, 100, 256])[length(original) - offset] for offset in (1, 0)
        )
        return low + _seeded_index(index, high - low)

    return array_join(
        transform(split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(number, length(number) - 1)
    total = aggregate(
        _transform_chars(reverse(payload), apply_weight), lit(0), lambda acc, x: acc + x
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    rotated = concat(account, country, lit("00"))
    numbers = _transform_chars(rotated, lambda char, _: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
