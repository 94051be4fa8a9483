"""Tests for detecting repeated requests in the API request log."""

import datetime

from reviewmill.operators.requests import repeated_requests
from reviewmill.sources.datasets import SCHEMAS
from tests.rows import make_df


def make_request_row(
    offset_seconds: int, customer: str, no_cache: str | None = None
) -> tuple:
    requested_at = datetime.datetime(2024, 7, 1) + datetime.timedelta(
        seconds=offset_seconds
    )
    return (
        offset_seconds,
        requested_at,
        "customer",
        None,
        None,
        customer,
        None,
        None,
        no_cache,
    )


def test_counts_repeats_within_five_minutes_of_cacheable_request(spark):
    first = make_request_row(10, "7")
    duplicate = make_request_row(10, "7")
    zero_padded = make_request_row(309, "007")
    cache_bypass = make_request_row(400, "7", "true")
    after_ttl = make_request_row(609, "7")
    invalid = make_request_row(610, "seven")
    requests_df = make_df(
        spark,
        SCHEMAS["api_requests"],
        [first, duplicate, zero_padded, cache_bypass, after_ttl, invalid],
    )
    assert repeated_requests(requests_df).collect() == [("customer", 4, 1, 1, 0.25)]
