"""Batch validation and response generation for the query service's request log."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import requests
from reviewmill.plans import inputs
from reviewmill.sources.datasets import read_dataset
from reviewmill.storage.warehouse import COUNTER_TABLES, REVIEW_TABLES


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged request by whether it is valid and whether its response is empty."""
    return requests.classify_request_outcomes(
        _read_request_log(spark, data_dir), inputs.read_response_sizes(spark, data_dir)
    )


def answer_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged review lookups from the stored review tables."""
    warehouse = inputs.build_warehouse(spark, data_dir, *REVIEW_TABLES)
    by_product = warehouse.reviews_by_product.read()
    by_customer = warehouse.reviews_by_customer.read()
    return requests.build_review_responses(
        _read_request_log(spark, data_dir), by_product, by_customer
    )


def answer_ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged ranking requests from the stored counters."""
    warehouse = inputs.build_warehouse(spark, data_dir, *COUNTER_TABLES)
    request_log = _read_request_log(spark, data_dir)
    return requests.build_ranking_responses(
        request_log,
        warehouse.stored_counters(requests.collect_requested_days(request_log)),
    )


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests repeated within five minutes per route, an upper bound on response cache hits."""
    return requests.repeated_requests(_read_request_log(spark, data_dir))


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_requests")
