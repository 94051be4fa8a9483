"""Tests for the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql.functions import col, lit, nullif

import corpus_pipeline
from reviewmill.scale.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.rows import make_df

BENCHMARK_ITEM = generate_text(9000, 30)
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} blazzard wexhead dafter"
    for doc_id in range(0, 100, 4)
}
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 43)
    for doc_id in range(100)
    if doc_id not in TOXIC_DOCS
}
INJECTED_DOCS = {
    200: generate_text(200, 20_000),
    201: CLEAN_DOCS[1].replace(" ", "\n"),
    202: f"{generate_text(200, 20_000)} more",
}
INJECTED_DOCS |= {
    203: f"{generate_text(203, 50)} {BENCHMARK_ITEM}",
    204: None,
    205: "",
    None: generate_text(206, 30),
}
ROWS = [*(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items(), (2, CLEAN_DOCS[2])]


def write_input_datasets(spark, input_dir, rows: list[tuple]) -> str:
    source = nullif(col("doc_id") % 3, lit(0)).cast("string")
    tables = {
        "documents": documents(spark, rows).withColumn("source", source),
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(90) if rows],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)][: len(rows)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    input_dir = write_input_datasets(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = [doc_id for doc_id, _ in ROWS]
    for (name, stage), removed_ids in zip(
        filter_stages, [TOXIC_DOCS, [2, 201, 205], [202], [203]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes, name
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name
        docs_df = filtered_df

    usage = mix_stage(spark, docs_df, input_dir).collect()
    assert len(usage) == len(expected_ids) and sum(row.taken for row in usage) == sum(
        row.size for row in usage
    )


@pytest.mark.parametrize(
    ("rows", "left"),
    [([], []), ([(7, None), (5, None)], [5])],
    ids=["empty", "null_texts"],
)
def test_run_handles_empty_input_and_null_texts(spark, tmp_path, rows, left):
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_input_datasets(spark, tmp_path, rows)
        ).collect()
    ] == left
