"""Tests for change tracking across incremental loads, using small inputs that are easy to verify by hand."""

from reviewmill.columns import EXPORT_SCHEMA, STRICT_SCHEMA
from reviewmill.operators import changes, keyed
from tests.compare import assert_same_rows
from tests.rows import day, make_df, raw, make_strict_df, make_strict_row


def make_loads_df(
    spark, rows_by_load: dict[int, list[tuple]], schema: str = STRICT_SCHEMA
):
    rows_with_load_seq = [
        (*row, load_seq) for load_seq, rows in rows_by_load.items() for row in rows
    ]
    return make_df(spark, f"{schema}, load_seq int", rows_with_load_seq)


def test_deduplicate_without_text_still_uses_text_as_tiebreaker(spark):
    rows = [
        make_strict_row("R1", body="a"),
        make_strict_row("R1", verified=False, body="b"),
        make_strict_row("R2", body="a"),
        make_strict_row("R2", body="b"),
    ]
    deduped_df = keyed.deduplicate_without_text(
        make_strict_df(spark, *rows), keyed.BY_PRODUCT
    )
    assert_same_rows(
        deduped_df,
        [("P1", 5, "R1", day(1), 1, False), ("P1", 5, "R2", day(1), 1, True)],
    )


def test_version_history_skips_unchanged_rows_but_records_reverts(spark):
    initial_df = make_loads_df(
        spark, {0: [make_strict_row(body="old"), make_strict_row(body=None)]}
    )
    updates_df = make_loads_df(
        spark,
        {
            1: [make_strict_row(body="old")],
            2: [make_strict_row(body=None)],
            5: [make_strict_row(body="old")],
        },
    )
    history_df = changes.build_version_history(initial_df, updates_df).select(
        "version_no", "review_body", "from_load", "to_load"
    )
    assert_same_rows(
        history_df, [(1, "old", 0, 2), (2, None, 2, 5), (3, "old", 5, None)]
    )


def test_review_is_withdrawn_only_if_missing_from_latest_export_for_its_date(spark):
    initial_df = make_loads_df(
        spark,
        {
            0: [
                make_strict_row("gone"),
                make_strict_row("back again"),
                make_strict_row("other day", on=2),
            ]
        },
    )
    reloads_df = make_loads_df(
        spark,
        {1: [raw("short-lived", stars="1")], 2: [raw("back again", stars="2")]},
        EXPORT_SCHEMA,
    )
    assert_same_rows(
        changes.find_withdrawn_reviews(initial_df, reloads_df),
        [(day(1), "gone", 0, "P1", 1, 5, 2), (day(1), "short-lived", 1, "P1", 1, 1, 2)],
    )


def test_review_reloaded_with_invalid_values_or_new_date_is_not_withdrawn(spark):
    initial_df = make_loads_df(
        spark,
        {
            0: [
                make_strict_row(review_id)
                for review_id in ("gone", "dirty", "undated", "moved", "moved early")
            ]
        },
    )
    latest_load_rows = [
        raw("new"),
        raw("dirty", stars="five"),
        raw("undated", date=None),
        raw("moved", date="2024-01-09"),
    ]
    reloads_df = make_loads_df(
        spark,
        {1: [raw("moved early", date="2024-01-08")], 2: latest_load_rows},
        EXPORT_SCHEMA,
    )
    assert [
        row.review_id
        for row in changes.find_withdrawn_reviews(initial_df, reloads_df).collect()
    ] == ["gone"]
