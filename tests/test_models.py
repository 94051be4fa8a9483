"""Tests for the models: held-out accuracy on the largest sample and behaviour on small synthetic datasets."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from reviewmill.models import forecast, recommendations, segments, suspicion
from reviewmill.models.biases import BiasModel
from reviewmill.models.sentiment import SentimentModel, select_labelled_texts
from reviewmill.operators.counters import aggregate_customer_days
from reviewmill.plans.inputs_sql import BY_CUSTOMER
from tests.compare import assert_same_rows
from tests.rows import day, make_df, make_strict_df, make_strict_row

TREND_SCHEMA = "product_id string, year int, month int, monthly_review_count bigint"


@pytest.fixture
def sample(data_root) -> str:
    return f"{data_root}/sf0.1"


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_bias_model_predicts_mean_rating_for_unseen_ids(spark):
    model = BiasModel(
        make_strict_df(
            spark,
            make_strict_row(product="good", stars=5),
            make_strict_row(product="bad", customer=2, stars=2),
        ),
        2,
    )
    input_df = make_df(
        spark,
        "customer_id int, product_id string",
        [(9, "new"), (9, "good"), (9, "bad")],
    )
    predicted = {
        row.product_id: row.predicted_rating
        for row in model.predict(input_df).collect()
    }
    assert predicted["bad"] < predicted["new"] == 3.5 < predicted["good"]


def test_sentiment_model_scores_all_texts_without_truncation(spark):
    training_df = make_strict_df(
        spark,
        *[make_strict_row(stars=1, body="Défectueux, broken")] * 30,
        *[make_strict_row(body="lovely gift")] * 30,
    )
    texts = [
        "",
        "?!",
        "unheard of",
        "LOVELY",
        "filler " * 20_000 + "DÉFECTUEUX",
        "broken " * 20_000,
    ]
    input_df = make_df(spark, "number int, review_body string", enumerate(texts))
    scored_df = SentimentModel(select_labelled_texts(training_df)).score(
        input_df, keep=["number"]
    )
    empty, punctuation, unknown, positive, trailing_negative, repeated_negative = (
        row.low_score for row in sorted(scored_df.collect())
    )
    assert (
        positive
        < empty
        == punctuation
        == unknown
        == 0.5
        < trailing_negative
        < repeated_negative
        <= 1
    )


def test_recommends_remaining_products_when_most_are_already_reviewed(
    spark, as_if_large
):
    history = [
        make_strict_row(product=f"P{index}", customer=100 + index % 7)
        for index in range(40)
    ]
    history += [
        make_strict_row(product=f"P{index}", customer=1, stars=5 if index == 2 else 1)
        for index in range(2, 40)
    ]
    history += [make_strict_row(product="unloved", customer=2, stars=1)]
    recs_by_customer = to_pandas(
        recommendations.recommend(make_strict_df(spark, *history), today=day(2))
    ).groupby("customer_id")
    assert sorted(recs_by_customer.get_group(1).product_id) == ["P0", "P1"]
    assert recs_by_customer.place.agg(sorted).to_dict() == {1: [1, 2]} | dict.fromkeys(
        range(100, 107), list(range(1, 11))
    )


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    reviews_df = make_strict_df(
        spark,
        make_strict_row(customer=1),
        make_strict_row(customer=2),
        make_strict_row(customer=3, stars=1, verified=False),
    )
    expected = [(1, 0.0, 1.0, 1.0, 0), (2, 0.0, 1.0, 1.0, 0), (3, 1.0, 0.0, 0.0, 1)]
    assert_same_rows(segments.segment_reviewers(reviews_df), expected)


def test_forecast_has_no_leakage_from_target_or_later_months(spark):
    past = [("steady", 2023, month, 10) for month in range(5, 13)] + [
        ("once", 1969, 12, 1),
        ("undated", None, None, 4),
    ]
    future = [("steady", 2024, 1, 900), ("steady", 2024, 2, 900), ("new", 2024, 1, 5)]
    without_future, with_future = (
        sorted(
            forecast.forecast_month(
                make_df(spark, TREND_SCHEMA, trends), 2024, 1
            ).collect()
        )
        for trends in (past, past + future)
    )
    assert [row[:3] for row in with_future] == [("once", 0, 0), ("steady", 10, 900)]
    assert (
        [row.forecast for row in with_future]
        == [row.forecast for row in without_future]
        == pytest.approx([0, 10], abs=0.5)
    )


def test_burst_of_low_ratings_ranks_first_in_moderation_queue(spark):
    normal_rows = [
        make_strict_row(
            customer=customer_id,
            stars=1 + (customer_id + day_number) % 5,
            on=day_number,
        )
        for customer_id in range(100)
        for day_number in range(1 + customer_id % 4)
    ]
    burst_rows = [make_strict_row(customer=666, stars=1, verified=False)] * 25
    queue_df = suspicion.build_moderation_queue(
        aggregate_customer_days(
            make_strict_df(
                spark, *normal_rows, *burst_rows, make_strict_row(customer=None)
            )
        )
    )
    rows = sorted(queue_df.collect(), key=lambda row: row.queue_place)
    assert [row.queue_place for row in rows] == list(range(1, 102))
    assert rows[0].customer_id == 666 and rows[0].score > 3 * rows[1].score
