"""Tests for deleting withdrawn reviews and erasing customer data, including from the underlying files."""

import duckdb

from reviewmill import cli
from reviewmill.jobs.deletions import sync_full_days
from reviewmill.jobs.etl import load_export
from reviewmill.storage.warehouse import REVIEW_TABLES, Warehouse
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, day, make_export_df, raw


def test_sync_deletes_only_reviews_missing_from_their_daily_export(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [
        raw("gone", "P2", "2"),
        raw("dirty"),
        raw("rerated"),
        raw("moved"),
        raw("other day", date="2024-01-05"),
    ]
    load_export(make_export_df(spark, *initial_rows), warehouse, 0, REVIEW_TABLES)
    snapshot_df = make_export_df(
        spark,
        raw("dirty", stars="five"),
        raw("rerated", stars="1"),
        raw("moved", date="2024-01-02"),
    )
    expected_in_both = [("dirty", 0), ("other day", 0), ("rerated", 1), ("moved", 1)]
    for _ in range(2):
        sync_full_days(snapshot_df, warehouse, 1)
        by_product_df, by_customer_df = (
            warehouse.tables[name].read() for name in REVIEW_TABLES
        )
        assert_same_rows(
            by_product_df.select("review_id", "load_seq"),
            [*expected_in_both, ("rerated", 0)],
        )
        assert_same_rows(
            by_customer_df.select("review_id", "load_seq"),
            [*expected_in_both, ("moved", 0)],
        )


def test_upsert_and_delete_use_one_write_per_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_export(
        make_export_df(spark, raw("stays"), raw("gone"), raw("gone too", "P2", "2")),
        warehouse,
        0,
        REVIEW_TABLES,
    )
    sync_full_days(
        make_export_df(spark, raw("stays", body="edited"), raw("new")), warehouse, 1
    )
    for table in (warehouse.tables[name] for name in REVIEW_TABLES):
        assert_same_rows(
            table.read().select("review_id", "review_body"),
            [("stays", "edited"), ("new", "fine")],
        )
        assert table.folder.names() == ["version=000000002"]


def test_withdraw_command_applies_a_csv_export(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, root)
    load_export(
        make_export_df(spark, raw("stays"), raw("gone")),
        warehouse,
        warehouse.begin_load("first"),
        REVIEW_TABLES,
    )
    (tmp_path / "day.csv").write_text(to_csv_text([raw("stays")]))
    cli.main(["withdraw", str(tmp_path / "day.csv"), root])
    for name in REVIEW_TABLES:
        assert_same_rows(
            warehouse.tables[name].read().select("review_id", "load_seq"),
            [("stays", 1)],
        )


def test_erasure_updates_product_stats_and_purges_old_versions(spark, tmp_path, capsys):
    export_rows = [
        raw("R1", "A", "1"),
        raw("R1", "A", " 07"),
        raw("R2", "B", "7", "1"),
        raw("R3", "A", None, "2"),
    ]
    (tmp_path / "export.csv").write_text(to_csv_text(export_rows))
    (tmp_path / "customers.txt").write_text("7\n404\n")
    customers_path, source_path, root = (
        str(tmp_path / name) for name in ("customers.txt", "export.csv", "warehouse")
    )
    cli.main(["load", source_path, root, "--buckets", "2", "--period", "day"])
    cli.main(["erase", customers_path, source_path, root])
    assert capsys.readouterr().out == ""

    expected = {
        "product_reviews": [("A", 2, 3.5)],
        "customer_reviews": [(1, 1), (None, 1)],
        "monthly_product_trends": [("A", 2024, 1, 2)],
        "reviews_by_product": [
            ("A", 5, "R1", day(1), 1, "fine", True, 0),
            ("A", 2, "R3", day(1), None, "fine", True, 0),
        ],
        "reviews_by_customer": [(1, day(1), "R1", "A", 5, "fine", True, 0)],
        "product_review_counts_by_date": [(day(1), "A", 2, 0)],
        "customer_verified_review_counts_by_date": [(day(1), 1, 1, 0)],
        "customer_backers_by_date": [(day(1), 1, 1, 0)],
    }
    for name, rows in expected.items():
        assert_same_rows(
            duckdb.read_parquet(
                f"{root}/{name}/**/*.parquet", hive_partitioning=False
            ).fetchall(),
            rows,
        )
    assert not list(
        (tmp_path / "warehouse" / "customer_haters_by_date").rglob("*.parquet")
    )
