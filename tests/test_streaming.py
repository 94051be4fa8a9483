"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reviewmill.columns import EXPORT_SCHEMA
from reviewmill.operators.keyed import BY_PRODUCT
from reviewmill.sources.datasets import SCHEMAS
from reviewmill.storage.warehouse import create_review_table
from reviewmill.streaming.base import StreamJob
from reviewmill.streaming.reviews import ReviewDedupJob, FileIngestJob, ReviewUpsertJob
from reviewmill.streaming.sprees import HaterSpreeJob
from reviewmill.streaming.totals import DailyCountersJob, ProductStatsJob
from reviewmill.streaming.traffic import RequestTrafficJob
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, day, make_export_df, make_df, raw, make_strict_row


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that processes rows as a micro-batch and returns the job's output.

    ``replay`` simulates a crash by deleting the batch's checkpoint commit, so the batch runs twice.
    """

    def run_batch(
        job: StreamJob, batch_df: DataFrame, replay: bool = False
    ) -> DataFrame:
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            str(tmp_path / "inbox")
        )
        job.catch_up(stream_df)
        if replay:
            commits_dir = Path(job.path, "checkpoint", "commits")
            latest_commit = max(commits_dir.glob("[0-9]")).name
            for name in (latest_commit, f".{latest_commit}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            job.catch_up(stream_df)
        return job.read()

    return run_batch


def test_counters_count_rows_exactly_once_after_far_future_date(spark, path, deliver):
    first_batch_df = make_export_df(
        spark, raw(stars="1", verified="0"), raw(date="1-1-68", customer=None)
    )
    future_row = ("product", datetime.date(2068, 1, 1), "P1", None, 1)
    expected_after_first = [
        future_row,
        ("product", day(1), "P1", None, 1),
        ("hater", day(1), None, 1, 1),
    ]
    assert_same_rows(
        deliver(DailyCountersJob(spark, path), first_batch_df, replay=True),
        expected_after_first,
    )
    assert_same_rows(
        deliver(DailyCountersJob(spark, path), make_export_df(spark, raw(stars="2"))),
        [
            future_row,
            ("product", day(1), "P1", None, 2),
            ("hater", day(1), None, 1, 2),
            ("verified", day(1), None, 1, 1),
        ],
    )


def test_average_weights_ratings_equally_across_batches(spark, path, deliver):
    job = ProductStatsJob(spark, path)
    first_batch_df = make_export_df(
        spark, raw(stars="5"), raw(stars="five"), raw(product="P2", stars="five")
    )
    assert_same_rows(
        deliver(job, first_batch_df, replay=True), [("P1", 2, 5.0), ("P2", 1, None)]
    )
    assert_same_rows(
        deliver(job, make_export_df(spark, *[raw(stars="1")] * 3)),
        [("P1", 5, 2.0), ("P2", 1, None)],
    )


def test_late_row_from_older_load_does_not_overwrite_newer_row(spark, path, deliver):
    def make_changes_df(*rows: tuple) -> DataFrame:
        return make_df(spark, f"{EXPORT_SCHEMA}, load_seq int", rows)

    job = ReviewUpsertJob(
        create_review_table(spark, f"{path}/reviews", BY_PRODUCT), path
    )
    deliver(
        job,
        make_changes_df((*raw("R1", body=None), 2), (*raw("R2", body="a"), 2)),
        replay=True,
    )
    result_df = deliver(
        job, make_changes_df((*raw("R1", body="older"), 1), (*raw("R2", body="b"), 2))
    )
    assert_same_rows(
        result_df.select("review_id", "review_body", "load_seq"),
        [("R1", None, 2), ("R2", "b", 2)],
    )


def test_differently_formatted_duplicate_is_dropped_after_restart(spark, path, deliver):
    deliver(
        ReviewDedupJob(spark, path), make_export_df(spark, raw(), raw()), replay=True
    )
    second_batch_df = make_export_df(
        spark,
        raw(customer="01", stars="5.0", date="1/1/24", verified="TRUE"),
        raw(body=None),
    )
    assert_same_rows(
        deliver(ReviewDedupJob(spark, path), second_batch_df),
        [make_strict_row(), make_strict_row(body=None)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replayed_files_are_appended_once(spark, path, deliver):
    contents = [
        ("a", to_csv_text([raw()] * 2)),
        ("empty", None),
        ("narrow", to_csv_text([raw()], ["review_id"])),
    ]
    result_df = deliver(
        FileIngestJob(spark, path),
        make_df(spark, "file_name string, content string", contents),
        replay=True,
    )
    assert_same_rows(result_df, [("a", *make_strict_row())] * 2)


def test_late_rating_merges_two_sprees_without_affecting_other_customers(
    spark, path, deliver
):
    def make_low_ratings(customer_id: str, *days: int) -> list[tuple]:
        return [
            raw(
                f"R{day_number}",
                f"P{day_number % 2}",
                customer_id,
                "1",
                str(day(day_number)),
            )
            for day_number in days
        ]

    job = HaterSpreeJob(spark, path)
    unaffected_spree = (2, day(1), day(7), 3, 2)
    first_batch_df = make_export_df(
        spark,
        *make_low_ratings("1", 1, 2, 3, 9, 10, 11),
        *make_low_ratings("2", 1, 4, 7),
        *make_low_ratings("3", 1, 1, 1, 5, 6),
    )
    assert_same_rows(
        deliver(job, first_batch_df),
        [(1, day(1), day(3), 3, 2), (1, day(9), day(11), 3, 2), unaffected_spree],
    )
    assert_same_rows(
        deliver(job, make_export_df(spark, *make_low_ratings("1", 3, 6)), replay=True),
        [(1, day(1), day(11), 7, 2), unaffected_spree],
    )


def test_spree_batch_reads_only_affected_history(spark, path, deliver):
    def make_low_ratings_df(*days: int) -> DataFrame:
        return make_export_df(
            spark,
            *(
                raw(f"R{day_number}", stars="1", date=str(day(day_number)))
                for day_number in days
            ),
        )

    job = HaterSpreeJob(spark, path, period="day")
    deliver(job, make_low_ratings_df(1, 2, 3, 20, 23, 26, 29, 32, 50, 53))
    # Corrupt the first spree's rating files to verify that the next batch does not read them.
    corrupted = [
        file.write_text("damaged")
        for file in Path(path).glob("low_ratings/*/period=2024-01-0?/*.parquet")
    ]
    sprees_df = deliver(job, make_low_ratings_df(35, 56)).select(
        "first_date", "last_date", "low_reviews"
    )
    assert len(corrupted) == 3
    assert_same_rows(
        sprees_df, [(day(1), day(3), 3), (day(20), day(35), 6), (day(50), day(56), 3)]
    )


def test_duplicate_request_is_counted_once_after_batch_replay(spark, path, deliver):
    noon = datetime.datetime(2024, 7, 1, 12)

    def make_request(
        request_id: int,
        offset_seconds: int,
        product_id: str,
        no_cache: str | None = None,
    ) -> tuple:
        return (
            request_id,
            noon + datetime.timedelta(seconds=offset_seconds),
            "product",
            product_id,
            *[None] * 4,
            no_cache,
        )

    sizes_df = make_df(
        spark, "route string, asked string, stored_rows bigint", [("product", "P1", 7)]
    )
    job = RequestTrafficJob(spark, path, sizes_df)
    schema = SCHEMAS["api_requests"]
    deliver(
        job,
        make_df(
            spark, schema, [make_request(1, 0, "P1", "TRUE"), make_request(2, 300, "")]
        ),
        replay=True,
    )
    traffic_df = deliver(
        job,
        make_df(
            spark,
            schema,
            [make_request(1, 0, "P1", "TRUE"), make_request(3, 299, "unknown")],
        ),
    )
    assert_same_rows(
        traffic_df,
        [
            (noon, "product", 2, 0, 1, 1, 7),
            (noon.replace(minute=5), "product", 1, 1, 0, 0, 0),
        ],
    )
