"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless
of name. Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
Null and empty texts pass every filter, and empty input produces empty output.

    spark-submit corpus_pipeline.py <input directory> <output directory>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from orderloom.folders import Workspace
from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.lines import drop_repeated_lines
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.toxicity import fit_toxicity
from orderloom.operators.sizes import coalesce_for_write
from orderloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return coalesce_for_write(fit_toxicity(training_docs, labels).drop_toxic(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates of earlier lines and documents left with no lines; recompute ``n_chars``."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return coalesce_for_write(drop_repeated_lines(docs, length_column=length_column))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity."""
    return coalesce_for_write(drop_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return coalesce_for_write(
        drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in 1,024-token sequences."""
    return coalesce_for_write(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus pipeline"), tables).write.parquet(output)
