"""Tests for querying the serving tables through the library API and the CLI."""

import gzip
import json

import pytest

from reviewmill import cli
from reviewmill.jobs import serving
from reviewmill.jobs.etl import load_export
from reviewmill.operators import requests
from reviewmill.operators.counters import HIGH_RATER, LOW_RATER, PRODUCT
from reviewmill.plans.catalog import discover_queries
from reviewmill.sources.datasets import SCHEMAS
from reviewmill.storage.warehouse import ALL_TABLES, Warehouse
from reviewmill.streaming.reviews import FolderIngestJob
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, day, make_export_df, make_df, get_query_plan, raw

EXPORT_ROWS = [
    raw("R1", "A", "9", "5", "2024-01-01"),
    raw("R2", "A", "10", "5", "2024-01-01"),
    raw("R3", "A", "9", "1", "2024-02-01"),
    raw("R4", "B", "9", "4", "2/1/24"),
    raw("R5", "B", "10", "2", "2024-02-01", verified="0"),
    raw("R6", "B", None, "5.0", "2023-12-31"),
    raw("R7", "it's", "10", "3", "2024-03-01"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("served")
    (base_dir / "reviews.csv").write_text(to_csv_text(EXPORT_ROWS))
    cli.main(["load", str(base_dir / "reviews.csv"), str(base_dir / "warehouse")])
    return str(base_dir / "warehouse")


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("question", "column", "reply"),
    [
        ("product A", "review_id", ["R3", "R2", "R1"]),
        ("product B --stars 5", "review_id", ["R6"]),
        ("product it's", "review_id", ["R7"]),
        ("product a", "review_id", []),
        ("customer 9", "review_id", ["R4", "R3", "R1"]),
        ("customer 3000000000", "review_id", []),
        ("product-stats B", "avg_rating", [4.5]),
        ("product-trend B", "month", [None, 12]),
        ("customer-total 010", "verified_review_count", [2]),
        ("table rejected_files", "file_name", []),
        ("top product 2024-02-01", "product_id", ["B", "A"]),
        ("top backer 2024-01-01 --limit 1", "customer_id", [9]),
        ("top hater 2024-01-01", "customer_id", []),
        ("top verified 2024-01-01 --to 2024-02-29", "review_count", [3, 1]),
    ],
)
def test_cli_query_returns_rows_in_serving_order(
    root, tmp_path, question, column, reply
):
    command, *args = question.split()
    cli.main(
        [
            command,
            root,
            *args,
            "--output",
            str(tmp_path / "reply"),
            "--output-format",
            "json",
        ]
    )
    lines = [
        line
        for file in sorted(tmp_path.glob("reply/*.json"))
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line).get(column) for line in lines] == reply


def test_unbounded_period_covers_all_dates(warehouse):
    top_products_df = serving.get_top_n_for_period(warehouse, PRODUCT, limit=2)
    assert_same_rows(
        top_products_df.select("place", "product_id", "review_count"),
        [(1, "A", 3), (2, "B", 3)],
    )
    assert (
        serving.get_top_n_for_period(warehouse, PRODUCT, day(32), day(1)).collect()
        == []
    )


@pytest.mark.parametrize("limit", [0, -1])
def test_limit_below_one_is_rejected(warehouse, root, limit):
    with pytest.raises(ValueError, match="at least 1"):
        serving.get_top_n_for_day(warehouse, LOW_RATER, day(1), limit)
    with pytest.raises(SystemExit):
        cli.main(["top", root, "hater", "2024-01-01", "--limit", str(limit)])


def test_queries_push_down_filters_and_prune_partitions(warehouse):
    plan = get_query_plan(serving.product_reviews(warehouse, "A", 5))
    assert "EqualTo(product_id,A)" in plan and "EqualTo(star_rating,5)" in plan
    for result_df in (
        serving.product_reviews(warehouse, "A"),
        serving.get_top_n_for_day(warehouse, HIGH_RATER, day(1)),
    ):
        assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 1


def test_ranking_requests_read_only_requested_days(spark, warehouse):
    requests_df = make_df(
        spark,
        SCHEMAS["api_requests"],
        [(1, None, "most_backers", *[None] * 3, "2024-02-01", None, None)],
    )
    counters_df = warehouse.stored_counters(
        requests.collect_requested_days(requests_df)
    )
    [file] = counters_df.inputFiles()
    assert f"/{HIGH_RATER.table}/" in file and "/period=2024-02/" in file
    assert [
        row.customer_id
        for row in requests.build_ranking_responses(requests_df, counters_df).collect()
    ] == [9]


def test_named_query_prints_its_first_rows(spark, data_root, capsys):
    cli.main(["query", "product_review_stats", f"{data_root}/sf0.001", "--show", "2"])
    output = capsys.readouterr().out
    assert "avg_rating" in output and "only showing top 2 rows" in output


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_table_command_applies_output_format_and_writer_options(root, tmp_path):
    writer_args = [
        "--output-format",
        "csv",
        "--option",
        "path",
        str(tmp_path),
        "--option",
        "sep",
        ";",
        "--append",
    ]
    cli.main(["table", root, "customer_haters_by_date", *writer_args])
    lines = [
        line
        for file in tmp_path.glob("*.csv")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ["2024-02-01;10;1", "2024-02-01;9;1"]


def test_published_tables_can_be_overwritten(spark, root, tmp_path):
    cli.main(["publish", root, str(tmp_path)])
    low_rater_path = str(tmp_path / LOW_RATER.table)
    cli.main(
        ["table", root, LOW_RATER.table, "--output", low_rater_path, "--overwrite"]
    )
    assert_same_rows(
        spark.read.parquet(low_rater_path), [(day(32), 9, 1), (day(32), 10, 1)]
    )
    assert sorted(table_dir.name for table_dir in tmp_path.iterdir()) == sorted(
        ALL_TABLES
    )


def test_sizes_command_reports_all_tables(root, capsys):
    cli.main(["sizes", root])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|reviews_by_product|7|7|3|" in output and all(
        name in output for name in ALL_TABLES
    )


def test_nonexistent_warehouse_path_is_rejected(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        cli.main(["product", str(tmp_path / "typo"), "A"])


def test_compaction_preserves_rows_and_purges_stale_files_from_current_run(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    for load_seq, body in enumerate(["old", "new"]):
        load_export(
            make_export_df(spark, raw(body=body)),
            warehouse,
            load_seq,
            ["reviews_by_product"],
        )
    cli.main(["compact", str(tmp_path)])
    assert (
        capsys.readouterr().out == ""
        and len(warehouse.reviews_by_product.folder.names()) == 1
    )
    compacted_df = warehouse.reviews_by_product.read()
    assert "Exchange" not in get_query_plan(compacted_df) and [
        row.review_body for row in compacted_df.collect()
    ] == ["new"]


def test_ingest_processes_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    destination = str(tmp_path / "ingested")
    input_dir.mkdir()
    for batch_index, rows in enumerate([EXPORT_ROWS[:2], EXPORT_ROWS[1:3]]):
        (input_dir / f"export [{batch_index}].csv").write_text(to_csv_text(rows[:1]))
        (input_dir / f"{batch_index}.csv.gz").write_bytes(
            gzip.compress(to_csv_text(rows[1:]).encode())
        )
        (input_dir / f"narrow-{batch_index}.csv").write_text(
            to_csv_text(rows, ["review_id"])
        )
        cli.main(["ingest", str(input_dir), destination])
    ingested_rows = FolderIngestJob(spark, destination).read().collect()
    assert sorted(row.review_id for row in ingested_rows) == ["R1", "R2", "R2", "R3"]
