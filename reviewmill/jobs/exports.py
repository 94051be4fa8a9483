"""Exports for downstream teams: serving tables, quarantined rows and product documents.

Each export replaces its previous output as described in ``publish`` and is returned as an external client would read it.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from reviewmill.operators import keyed, summaries
from reviewmill.operators.cleaning import clean_lenient, clean_strict, rejected_rows
from reviewmill.scale.numbering import top_per_group
from reviewmill.scale.parallel import run_concurrently
from reviewmill.storage.publications import publish
from reviewmill.storage.warehouse import Warehouse

NEWEST_REVIEWS = 5


def publish_tables(
    warehouse: Warehouse, output_paths: Mapping[str, str], overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write a snapshot of each named table to its output path as plain Parquet."""
    write_tasks = [
        partial(
            publish,
            warehouse.tables[name].read().drop("load_seq"),
            path,
            overwrite=overwrite,
        )
        for name, path in output_paths.items()
    ]
    return dict(zip(output_paths, run_concurrently(warehouse.spark, write_tasks)))


def quarantine_rejected(
    export_df: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Write the rows rejected by strict cleaning, along with the rejection reason."""
    return publish(rejected_rows(export_df), path, overwrite=overwrite)


def export_product_documents(
    export_df: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Write one JSON document per product, ready for a document store."""
    documents_df = build_product_documents(
        clean_lenient(export_df), keyed.reviews_by_product(clean_strict(export_df))
    )
    return publish(documents_df, path, "json", overwrite)


def build_product_documents(
    lenient_df: DataFrame, product_reviews_df: DataFrame
) -> DataFrame:
    """Return each product's totals, monthly counts and latest reviews, aggregating or limiting rows before collecting them."""
    monthly_trend = sort_array(
        collect_list(struct("year", "month", "monthly_review_count"))
    )
    months_df = (
        summaries.product_month_trends(lenient_df)
        .groupBy("product_id")
        .agg(monthly_trend.alias("months"))
    )

    ranked_df = top_per_group(
        product_reviews_df,
        ["product_id"],
        ["-review_date", "-review_id", "star_rating"],
        NEWEST_REVIEWS,
    )
    review_struct = struct(
        "review_id", "review_date", "star_rating", "review_body"
    ).alias("review")
    sorted_reviews = sort_array(collect_list(struct("place", review_struct)))["review"]
    latest_df = ranked_df.groupBy("product_id").agg(
        sorted_reviews.alias("newest_reviews")
    )

    documents_df = (
        summaries.product_review_stats(lenient_df)
        .join(months_df, "product_id")
        .join(latest_df, "product_id", "full")
    )
    array_cols = {
        name: coalesce(name, array()) for name in ("months", "newest_reviews")
    }
    return documents_df.fillna({"total_reviews": 0}).withColumns(array_cols)
