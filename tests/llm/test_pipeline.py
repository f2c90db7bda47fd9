import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    table,
)


def write_input_tables(spark, input_dir, docs, labels, benchmark_items) -> str:
    table(spark, docs).write.parquet(str(input_dir / "documents.parquet"))
    table(spark, benchmark_items, "item_id").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: " ".join(random_words(rng, 90)) for doc_id in range(100, 300)}
    # "grobnak" and "snivvet" are made-up stand-ins for abusive words.
    toxic = {
        doc_id: " ".join(random_words(rng, 40)) + " grobnak snivvet"
        for doc_id in range(300, 320)
    }
    benchmark_item = " ".join(random_words(rng, 30))
    injected = {
        400: clean[100],
        401: f"{clean[101]}\na line of its own",
        402: " ".join(
            w + "\n" * (n % 30 == 0) for n, w in enumerate(clean[102].split(), 1)
        ),
        403: f"quoted: {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    rows = [*EDGE_CASE_ROWS, *(clean | toxic | injected).items()]
    input_dir = write_input_tables(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, expected = docs_df.dtypes, {
        **EDGE_CASE_TEXTS,
        -5: None,
        **clean,
        **toxic,
        **injected,
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [400], [402], [403]]
    ):
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "line_dedup":
            expected[401] = "a line of its own"
        assert (
            docs_df.dtypes == input_dtypes
            and collect_by_id(docs_df, "text") == expected
        ), name
    pieces_df = corpus_pipeline.run(spark, input_dir)
    assert set(collect_by_id(pieces_df.where("start = 0"), "sequence_id")) == set(
        expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_tables_and_empty_texts(spark, tmp_path, docs):
    pieces_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, docs, [], [])
    )
    assert collect_by_id(pieces_df, "length") == {doc_id: 1 for doc_id, _ in docs}
