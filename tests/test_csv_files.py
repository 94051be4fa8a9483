"""Tests for reading source CSV files, either whole or in parallel blocks. The fuzzed text is synthetic."""

import csv
import gzip
import random
import re

import pytest
from pyspark.sql.functions import substring_index

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.sources import csv_files, csv_records
from reviewmill.sources.datasets import fingerprint, list_files, read_dataset
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, make_export_df, get_query_plan, raw

HEADER = ",".join(REVIEW_COLUMNS)


@pytest.fixture
def in_blocks(monkeypatch, configure):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    configure({"spark.sql.files.maxPartitionBytes": "700"})


@pytest.fixture(params=["whole", "in_blocks"])
def either_reader(request):
    if request.param == "in_blocks":
        request.getfixturevalue("in_blocks")


def generate_fuzzed_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    tokens = [
        "a",
        "é",
        "\U0001f600",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\t",
        "#",
        "007",
    ]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(4))) or None
            for _ in REVIEW_COLUMNS
        )
        for _ in range(count)
    ]


def read(spark, path) -> list:
    return csv_files.read_export(spark, str(path)).select(*REVIEW_COLUMNS).collect()


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, either_reader):
    rows = generate_fuzzed_rows(200, seed=1) + [raw(body="a long text\n" * 150)]
    (tmp_path / "june").mkdir()
    files = {
        "crlf.csv": to_csv_text(rows[:60]),
        "marked.csv": "﻿"
        + to_csv_text(rows[60:120], REVIEW_COLUMNS[::-1]).removesuffix("\r\n"),
        "june/lf.csv": to_csv_text(
            rows[120:],
            ["shop", *REVIEW_COLUMNS],
            lineterminator="\n",
            quoting=csv.QUOTE_ALL,
        ),
        "header_only.csv": HEADER,
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    assert_same_rows(read(spark, tmp_path), rows)


def test_handles_ragged_records_empty_lines_and_incomplete_headers(
    spark, tmp_path, either_reader
):
    valid_line = ",".join(raw())
    (tmp_path / "ragged.csv").write_bytes(
        f"\r\n\n{HEADER},review_id\n\nR2,P2\r\n{valid_line},second,surplus".encode()
    )
    (tmp_path / "narrow.csv").write_text(to_csv_text([raw()], REVIEW_COLUMNS[2:]))
    records_df = csv_files.read_records(spark, str(tmp_path))
    assert_same_rows(
        csv_records.extract_reviews(records_df).drop("file_name"),
        [raw(), ("R2", "P2", *[None] * 5)],
    )
    [rejected_file] = csv_records.find_incomplete_files(records_df).collect()
    assert (
        rejected_file.file_name.endswith("narrow.csv")
        and rejected_file.missing_columns == "product_id,review_id"
    )


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    rows = generate_fuzzed_rows(40, seed=2)
    (tmp_path / "plain.csv").write_bytes(to_csv_text(rows[:20]).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_text(rows[20:]).encode())
    )
    assert_same_rows(read(spark, tmp_path), rows)


def test_small_files_are_fingerprinted_and_read_from_one_listing(spark, tmp_path):
    (tmp_path / "early.csv").write_text(to_csv_text([raw("R1")]))
    listing = list_files(spark, str(tmp_path))
    digest = fingerprint(listing)
    (tmp_path / "late.csv").write_text(to_csv_text([raw("R2")]))
    records_df = csv_files.read_records_from_listing(listing, str(tmp_path))
    assert_same_rows(
        csv_records.extract_reviews(records_df).drop("file_name"), [raw("R1")]
    )
    assert (
        digest == fingerprint(listing) != fingerprint(list_files(spark, str(tmp_path)))
    )


def test_large_file_among_small_files_is_not_loaded_whole(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 500)
    configure({"spark.sql.sources.binaryFile.maxLength": "500"})
    (tmp_path / "small.csv").write_text(to_csv_text([raw()]))
    (tmp_path / "large.csv").write_text(to_csv_text([raw()] * 99))
    assert_same_rows(read(spark, tmp_path), [raw()] * 100)


def test_export_round_trip_preserves_rows(spark, tmp_path):
    rows = generate_fuzzed_rows(300, seed=3) + [(None,) * 7, raw(body='"' * 50_000)]
    csv_files.write_export(make_export_df(spark, *rows), str(tmp_path / "export"))
    assert_same_rows(read(spark, tmp_path / "export"), rows)


def test_quote_in_unquoted_field_is_literal(spark, tmp_path, either_reader):
    rows = [
        raw("R1", body='a 5" screen'),
        raw("R2"),
        raw("R3", body='not ""two""'),
        raw("R4", body='or 7"'),
    ]
    (tmp_path / "inches.csv").write_text("\n".join([HEADER, *map(",".join, rows)]))
    assert_same_rows(read(spark, tmp_path), rows)


def test_directory_and_content_column_yield_same_reviews(
    spark, tmp_path, awkward_data, either_reader
):
    contents_df = (
        read_dataset(spark, awkward_data, "review_files").select("content").dropna()
    )
    for index, (content,) in enumerate(contents_df.collect()):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    assert_same_rows(
        read(spark, tmp_path),
        csv_records.extract_reviews(csv_records.split_files(contents_df)),
    )


@pytest.mark.parametrize(
    "content", ["", "\n\n", "a,b\n1,2\n", f"junk\n{HEADER}\n{','.join(raw())}\n"]
)
def test_file_without_valid_header_yields_no_reviews(
    spark, tmp_path, either_reader, content
):
    (tmp_path / "only.csv").write_text(content)
    records_df = csv_files.read_records(spark, str(tmp_path / "only.csv"))
    assert csv_records.extract_reviews(records_df).collect() == []
    assert csv_records.find_incomplete_files(records_df).count() == bool(
        content.strip()
    )


def test_file_with_unclosed_quote_is_reported_and_skipped(
    spark, tmp_path, either_reader
):
    (tmp_path / "broken.csv").write_text(
        f'{to_csv_text([raw()])}R0,"open\n{to_csv_text([raw()] * 50)}'
    )
    (tmp_path / "broken_header.csv").write_text(f'"{to_csv_text([raw()] * 50)}')
    (tmp_path / "whole.csv").write_text(to_csv_text([raw("R2")]))
    records_df = csv_files.read_records(spark, str(tmp_path))
    assert_same_rows(
        csv_records.extract_reviews(records_df).drop("file_name"), [raw("R2")]
    )
    rejected_df = csv_records.find_incomplete_files(records_df).select(
        substring_index("file_name", "/", -1), "unclosed_quote"
    )
    assert_same_rows(rejected_df, [("broken.csv", True), ("broken_header.csv", True)])


@pytest.mark.parametrize("name", ["plain.csv", "packed.csv.gz"])
def test_parses_literal_quotes_and_multiline_fields_at_any_file_size(
    spark, tmp_path, either_reader, name
):
    rng = random.Random(4)
    rows = generate_fuzzed_rows(150, seed=4)
    lines = [
        to_csv_text([row], lineterminator="\r\n").partition("\r\n")[2][:-2]
        for row in rows
    ]
    for index in rng.sample(range(150), 7):
        rows[index] = raw(f"R{index}", body='a 5" screen')
        lines[index] = ",".join(rows[index])
    header = '\ufeff\n"shop\r\n' + "and\n" * 300 + f'""branch""",{HEADER}\n'
    content = (
        header + "".join(f"x,{line}" + rng.choice(["\n", "\r\n"]) for line in lines)
    ).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    assert_same_rows(read(spark, tmp_path), rows)


def test_block_reader_does_not_sort_or_shuffle_by_block(spark, tmp_path, in_blocks):
    (tmp_path / "large.csv").write_text(to_csv_text([raw()] * 99))
    plan = get_query_plan(csv_files.read_export(spark, str(tmp_path)))
    assert not re.search(r"\) (Sort|Window)\b|partitioning\([^)]*\bblock#", plan)


@pytest.mark.parametrize("lines_per_batch", ["1", "7"])
def test_quote_state_is_preserved_across_arrow_batches(
    spark, tmp_path, in_blocks, configure, lines_per_batch
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = generate_fuzzed_rows(90, seed=5) + [raw(body="a long text\n" * 90)]
    for index, file_rows in enumerate([rows[:2], rows[2:4], rows[4:6], rows[6:]]):
        (tmp_path / f"{index}.csv").write_bytes(to_csv_text(file_rows).encode())
    assert_same_rows(read(spark, tmp_path), rows)
