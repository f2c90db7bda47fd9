"""Queries that run each operator with production settings on a folder of corpus tables.

The folder contains ``documents``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet. Large
operator outputs, such as token ids, are reported as checksums.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from orderloom.folders import new_scratch_path
from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import contamination_report
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.lines import deduplicate_lines
from orderloom.llm.near_duplicates import Similarity, find_near_duplicate_groups
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.packing import cut_pieces, place_pieces
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.surrogates import replace_personal_data
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.toxicity import fit_toxicity
from orderloom.operators.sizes import coalesce_for_write

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1

SURROGATE_KEY_SETTING = "spark.orderloom.surrogates.secret"


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their positions."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return coalesce_for_write(contamination_report(docs, benchmark))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all other embeddings, for each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return coalesce_for_write(
        nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids in the held-out test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, training without held-out labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = coalesce_for_write(
        fit_toxicity(docs, labels.where(~is_held_out())).score(docs)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's words in 13-grams seen in earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"), k=13)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return coalesce_for_write(
        cleaned.select("doc_id", "n_words", "n_removed", digest, "spans")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS seen FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses and rights statements mentioned in each document."""
    return coalesce_for_write(scan_licenses(read_table(spark, folder, "documents")))


BASE_LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        WHEN string_agg(word, ' ') OVER three = 'general public license' THEN 'gpl'
        WHEN string_agg(word, ' ') OVER three = 'all rights reserved' THEN 'reserved' END AS label
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place),
        three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, folder, "documents")
    pieces = cut_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    placed_pieces = place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
    return coalesce_for_write(placed_pieces)


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The key is read from the session config. The fallback key is public and only suitable for testing.
    """
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        log.warning(
            "%s is not set, so anyone can recompute these surrogates",
            SURROGATE_KEY_SETTING,
        )
    return coalesce_for_write(
        replace_personal_data(
            read_table(spark, folder, "documents"), key or "trial run"
        )
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and summarize each document."""
    docs = read_table(spark, folder, "documents")
    path = new_scratch_path(spark, "token-files")
    write_token_files(docs, path, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 85% over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), Similarity(percent=85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = id
)
SELECT doc_id, size AS n_shingles, min(id) AS component_id, doc_id = min(id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word sets have at least 80% Jaccard similarity to an earlier line."""
    return coalesce_for_write(
        deduplicate_lines(read_table(spark, folder, "documents"), percent=80)
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS id, list_distinct(regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), members AS (
    SELECT id, len(words) AS size, unnest(words) AS word FROM lines
), removed AS (
    SELECT DISTINCT a.id AS gone FROM members a JOIN members b ON a.word = b.word AND b.id < a.id
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY id) FILTER (gone IS NULL), '') AS text
FROM lines LEFT JOIN removed ON gone = id GROUP BY doc_id
"""
