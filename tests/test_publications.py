"""Tests for publishing to external consumers: re-exports overwrite earlier output and unrelated files are preserved."""

import random

import duckdb
import pytest
from pyspark.errors import AnalysisException

from reviewmill.jobs.etl import load_export
from reviewmill.jobs.exports import (
    export_product_documents,
    publish_tables,
    quarantine_rejected,
)
from reviewmill.storage.publications import publish
from reviewmill.storage.warehouse import Warehouse
from tests.rows import make_export_df, raw


def test_second_export_overwrites_first(spark, tmp_path):
    documents_path = str(tmp_path / "documents")
    quarantine_path = str(tmp_path / "quarantine")
    for rows in ([raw(product="old"), raw(stars="five")], [raw(product="new")]):
        export_product_documents(make_export_df(spark, *rows), documents_path)
        quarantine_rejected(make_export_df(spark, *rows), quarantine_path)
    assert [row.product_id for row in spark.read.json(documents_path).collect()] == [
        "new"
    ]
    assert spark.read.parquet(quarantine_path).collect() == []


def test_replacing_output_of_another_run_requires_overwrite(spark, tmp_path):
    output_path = str(tmp_path / "published")
    spark.range(1).write.parquet(output_path)
    with pytest.raises(AnalysisException, match="already exists"):
        publish(spark.range(5, 6), output_path)
    assert spark.read.parquet(output_path).collect() == [(0,)]
    assert publish(spark.range(5, 6), output_path, overwrite=True).collect() == [(5,)]


def test_stored_and_published_tables_compress_better_than_default_parquet(
    spark, tmp_path
):
    # Generate synthetic reviews with Zipf-distributed word frequencies to approximate natural language.
    rng = random.Random(1)
    words = [rng.randbytes(3).hex() for _ in range(200)]
    frequencies = [1 / rank for rank in range(1, 201)]
    texts = [" ".join(rng.choices(words, frequencies, k=60)) for _ in range(2_000)]
    export_df = make_export_df(
        spark, *(raw(f"R{index}", body=text) for index, text in enumerate(texts))
    )
    table_name = "reviews_by_product"
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    load_export(export_df, warehouse, 0, [table_name])
    publish_tables(warehouse, {table_name: str(tmp_path / "published")})[
        table_name
    ].write.parquet(str(tmp_path / "default"))

    def get_parquet_size(folder: str) -> int:
        return sum(
            file.stat().st_size for file in (tmp_path / folder).rglob("*.parquet")
        )

    assert max(
        get_parquet_size("stored"), get_parquet_size("published")
    ) < 0.7 * get_parquet_size("default")
    for folder in ("stored", "published"):
        codecs = duckdb.sql(
            f"SELECT DISTINCT compression FROM parquet_metadata('{tmp_path}/{folder}/**/*.parquet')"
        )
        assert codecs.fetchall() == [("ZSTD",)]
    published_rows = (
        duckdb.read_parquet(f"{tmp_path}/published/*.parquet")
        .select("review_body")
        .fetchall()
    )
    assert sorted(text for (text,) in published_rows) == sorted(texts)
