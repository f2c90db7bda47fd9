"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "count row start end length score size digest kind value words part offset removed spans "
    "entities toxic root tile bucket n_words sequence_id kept"
).split()

LONG_TEXT = " ".join(f"long{i}" for i in range(120_000))

EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (None, None),
    (-5, None),
    (1, ""),
    (2, " \t\n\x0b "),
    (3, "twice the same"),
    (3, "twice the same"),
    (4, "one id, a lesser text"),
    (4, "one id, the greater text"),
    (4, None),
    (6, "Ünïcödé\u00a0İ \U0001f600 nul\x00byte\r\n"),
    (2**62, LONG_TEXT),
]

# Expected text per ID after an operator drops null IDs and deduplicates EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    -5: "",
    1: "",
    2: " \t\n\x0b ",
    3: "twice the same",
    4: "one id, the greater text",
    6: "Ünïcödé\u00a0İ \U0001f600 nul\x00byte\r\n",
    2**62: LONG_TEXT,
}


def table(spark: SparkSession, rows: Iterable[tuple], key: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus columns that operators should ignore."""
    schema = pa.schema({key: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = {name: lit("ignored") for name in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(2))
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_cols)


def collect_by_id(rows: DataFrame, *columns: str) -> dict:
    """Map each doc_id to its column value or tuple of values, asserting that IDs are unique."""
    collected = rows.select("doc_id", *columns).collect()
    assert len(collected) == len({row[0] for row in collected})
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_word_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted, vocab_size)
    return words


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
