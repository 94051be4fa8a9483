"""Tests for the ETL job: initial loads, reloads, failure recovery and idempotency."""

import re
from unittest.mock import Mock

import pytest

from reviewmill.columns import EXPORT_SCHEMA, REVIEW_COLUMNS
from reviewmill.jobs import etl
from reviewmill.jobs.loads import IncrementalProductStats
from reviewmill.sources import csv_files
from reviewmill.storage.tables import Table
from reviewmill.storage.warehouse import COLLECTIONS, Warehouse
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, day, make_export_df, make_df, get_query_plan, raw

FIRST_LOAD_ROWS = [
    raw("R1", "A", "1", "5", "2024-01-01"),
    raw("R1", "A", "1", "5", "2024-01-01"),
    raw("R2", "A", "2", "1", "1/2/24", body="two\nlines"),
    raw("R3", "B", "guest", "2", "2024-01-02", verified="0"),
]
EXPECTED_AFTER_FIRST_LOAD = {
    "product_reviews": [("A", 3, 11 / 3)],
    "customer_reviews": [(1, 2), (2, 1)],
    "monthly_product_trends": [("A", 2024, 1, 2), ("A", None, None, 1)],
    "reviews_by_product": [
        ("A", 5, "R1", day(1), 1, "fine", True),
        ("A", 1, "R2", day(2), 2, "two\nlines", True),
        ("B", 2, "R3", day(2), None, "fine", False),
    ],
    "reviews_by_customer": [
        (1, day(1), "R1", "A", 5, "fine", True),
        (2, day(2), "R2", "A", 1, "two\nlines", True),
    ],
    "product_review_counts_by_date": [
        (day(1), "A", 2),
        (day(2), "A", 1),
        (day(2), "B", 1),
    ],
    "customer_verified_review_counts_by_date": [(day(1), 1, 2), (day(2), 2, 1)],
    "customer_haters_by_date": [(day(2), 2, 1)],
    "customer_backers_by_date": [(day(1), 1, 2)],
}


@pytest.fixture
def source(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "reviews.csv").write_text(to_csv_text(FIRST_LOAD_ROWS))
    return export_dir


@pytest.fixture
def output(tmp_path):
    return tmp_path / "warehouse"


def assert_warehouse_rows(warehouse: Warehouse, expected: dict[str, list]) -> None:
    for name, rows in expected.items():
        assert_same_rows(warehouse.tables[name].read().drop("load_seq"), rows)


def inject_write_failures(patch: pytest.MonkeyPatch, *path_suffixes: str) -> None:
    original_write = Table._write

    def write_or_fail(table: Table, *args) -> None:
        if table.folder.path.endswith(path_suffixes):
            raise OSError("made-up outage")
        original_write(table, *args)

    patch.setattr(Table, "_write", write_or_fail)


def test_reload_overwrites_aggregates_upserts_reviews_and_replaces_daily_counts(
    spark, source, output, caplog
):
    (source / "narrow.csv").write_text(
        to_csv_text(FIRST_LOAD_ROWS, REVIEW_COLUMNS[:-1])
    )
    warehouse = etl.run_etl(spark, str(source), str(output))
    assert_warehouse_rows(warehouse, EXPECTED_AFTER_FIRST_LOAD)
    assert [
        row.missing_columns for row in warehouse.rejected_files.read().collect()
    ] == ["review_body"]
    assert "incomplete files left out: 1" in caplog.text

    (source / "reviews.csv").write_text(
        to_csv_text([raw("R2", "A", "2", "3", "2024-01-02", body="edited")])
    )
    etl.run_etl(spark, str(source), str(output))
    assert_warehouse_rows(
        warehouse,
        {
            "product_reviews": [("A", 1, 3.0)],
            "reviews_by_product": [
                *EXPECTED_AFTER_FIRST_LOAD["reviews_by_product"],
                ("A", 3, "R2", day(2), 2, "edited", True),
            ],
            "reviews_by_customer": [
                EXPECTED_AFTER_FIRST_LOAD["reviews_by_customer"][0],
                (2, day(2), "R2", "A", 3, "edited", True),
            ],
            "product_review_counts_by_date": [(day(1), "A", 2), (day(2), "A", 1)],
            "customer_haters_by_date": [],
            "customer_backers_by_date": [(day(1), 1, 2)],
        },
    )


def test_retry_resumes_failed_load_and_rerun_is_noop(
    spark, source, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failures(patch, "/reviews_by_customer", "/customer_haters_by_date")
        etl.run_etl(spark, str(source), str(output))
    assert_warehouse_rows(
        Warehouse(spark, str(output)),
        {"reviews_by_customer": [], "customer_haters_by_date": []},
    )
    files_after_failure = set(output.rglob("*.parquet"))

    assert_warehouse_rows(
        etl.run_etl(spark, str(source), str(output)), EXPECTED_AFTER_FIRST_LOAD
    )
    files_after_retry = set(output.rglob("*.parquet"))
    rewritten_tables = {
        file.relative_to(output).parts[0]
        for file in files_after_retry - files_after_failure
    }
    assert rewritten_tables == {"reviews_by_customer", "customer_haters_by_date"}

    etl.run_etl(spark, str(source), str(output))
    assert set(output.rglob("*.parquet")) == files_after_retry


def test_collections_load_from_a_large_file_without_sorting_its_lines(
    spark, source, output, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(etl, "load_files", load_files_spy := Mock(wraps=etl.load_files))
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    warehouse = etl.run_etl(spark, str(source), str(output), tables=COLLECTIONS)
    assert_warehouse_rows(
        warehouse, {name: EXPECTED_AFTER_FIRST_LOAD[name] for name in COLLECTIONS}
    )
    assert not re.search(
        r"\) (Sort|Window)\b", get_query_plan(load_files_spy.call_args.args[0])
    )


def test_load_seq_is_reused_only_for_latest_source(spark, output):
    warehouse = Warehouse(spark, str(output))
    assert [warehouse.begin_load(source) for source in "AABA"] == [0, 0, 1, 2]
    etl.load_export(make_export_df(spark, raw()), warehouse, 11, ["product_reviews"])
    assert warehouse.begin_load("A") == 12


def test_product_stats_reject_out_of_order_load(spark, output):
    stats = IncrementalProductStats(spark, str(output))
    stats.start(make_export_df(spark, raw()))
    stats.refresh(make_df(spark, f"{EXPORT_SCHEMA}, load_seq int", [(*raw("R2"), 2)]))
    with pytest.raises(ValueError, match="too late"):
        stats.refresh(
            make_df(spark, f"{EXPORT_SCHEMA}, load_seq int", [(*raw("R3"), 1)])
        )


def test_unknown_source_format_is_rejected(spark, source, output):
    with pytest.raises(ValueError, match="source_format"):
        etl.run_etl(spark, str(source), str(output), "xml")
    assert not output.exists()


def test_product_stats_apply_updates_and_recover_from_write_failure(
    spark, output, monkeypatch
):
    stats = IncrementalProductStats(spark, str(output))
    initial_stats_df = stats.start(
        make_export_df(spark, raw("R1", "A", stars="5"), raw("R2", "B", stars="2"))
    )
    reassigned_row = (*raw("R1", "B", stars="4"), 1)
    unverified_row = (*raw("R2", "B", stars="2", verified="0"), 2)
    updates_df = make_df(
        spark, f"{EXPORT_SCHEMA}, load_seq int", [reassigned_row, unverified_row]
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failures(patch, "/current_reviews")
        stats.refresh(updates_df)
    assert_same_rows(
        stats.refresh(updates_df),
        [(1, "A", 0, None), (1, "B", 2, 3.0), (2, "B", 1, 4.0)],
    )
    assert stats.refresh(updates_df).collect() == []
    assert_same_rows(stats.read(), [("A", 0, None), ("B", 1, 4.0)])
    assert_same_rows(initial_stats_df, [(0, "A", 1, 5.0), (0, "B", 1, 2.0)])
