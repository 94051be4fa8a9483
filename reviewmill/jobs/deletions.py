"""Delete withdrawn reviews and erase customer data from the serving tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewmill.jobs.etl import SUMMARIES
from reviewmill.operators.cleaning import (
    clean_strict,
    lenient_rows,
    strict_rows,
    type_reviews,
)
from reviewmill.operators.counters import (
    CUSTOMER_COUNTERS,
    PRODUCT,
    compute_daily_counts,
)
from reviewmill.operators.keyed import BY_PRODUCT, reviews_by_product
from reviewmill.scale.joins import broadcast_calendar, prefilter, salted_join
from reviewmill.scale.parallel import run_concurrently
from reviewmill.scale.scratch import ScratchDir
from reviewmill.storage.merging import UpsertTable
from reviewmill.storage.warehouse import REVIEW_TABLES, Warehouse

_CUSTOMER_TABLES = (
    "customer_reviews",
    "reviews_by_customer",
    *(counter.table for counter in CUSTOMER_COUNTERS),
)


def sync_full_days(export: DataFrame, warehouse: Warehouse, load_seq: int) -> None:
    """Upsert an export of complete days into both review tables and delete those days' withdrawn reviews.

    A review counts as withdrawn only if its id is absent from the entire export. One that is re-exported malformed,
    or with a different rating or date, keeps its stored rows. The operation is idempotent.
    """

    def sync_table(table: UpsertTable, reviews: DataFrame, scratch: ScratchDir) -> None:
        export_dates = broadcast_calendar(reviews.select("review_date").distinct())
        existing_keys = (
            table.read()
            .join(export_dates, "review_date", "left_semi")
            .select(*table.keying.key)
        )
        export_ids = export.select("review_id").distinct()
        # The upsert only touches exported ids, so deletes can be computed first and applied in the same write.
        deleted_keys = scratch.keep(
            salted_join(
                existing_keys, export_ids, ["review_id"], table.keying.key, "left_anti"
            )
        )
        table.load(reviews, load_seq, deleted=deleted_keys)
        table.purge()

    with ScratchDir(warehouse.spark) as scratch:
        reviews = scratch.keep(
            clean_strict(export).withColumn("load_seq", lit(load_seq))
        )
        tables = [warehouse.tables[name] for name in REVIEW_TABLES]
        run_concurrently(
            warehouse.spark,
            [partial(sync_table, table, reviews, scratch) for table in tables],
        )


def erase_customers(
    customers: DataFrame, export: DataFrame, warehouse: Warehouse
) -> list[str]:
    """Erase the given ``customer_id`` values from a warehouse built from ``export``, as if never loaded.

    Deletes the customers' rows, then recomputes the affected product aggregates and review keys from the
    remaining customers' rows. The operation is idempotent, so an interrupted run can be retried.
    Returns the directories holding stale versions from earlier runs, which the owner must delete.
    """
    with ScratchDir(warehouse.spark) as scratch:
        erased_ids = scratch.keep(
            customers.select(col("customer_id").try_cast("int")).dropna().distinct()
        )
        typed_reviews = type_reviews(export)
        erased_reviews = scratch.keep(_filter_by_keys(typed_reviews, erased_ids))
        affected_products = scratch.keep(erased_reviews.select("product_id").distinct())
        candidate_reviews = prefilter(typed_reviews, affected_products)
        retained_reviews = scratch.keep(
            salted_join(
                candidate_reviews,
                erased_ids,
                ["customer_id"],
                ["review_id"],
                "left_anti",
            )
        )

        daily_keys = (
            strict_rows(erased_reviews).select("review_date", "product_id").distinct()
        )
        review_keys = strict_rows(erased_reviews).select(*BY_PRODUCT.key).distinct()
        changes = {name: (erased_ids, None) for name in _CUSTOMER_TABLES}
        for name in ("product_reviews", "monthly_product_trends"):
            changes[name] = affected_products, _filter_by_keys(
                SUMMARIES[name](lenient_rows(retained_reviews)), affected_products
            )
        changes[PRODUCT.table] = daily_keys, _filter_by_keys(
            compute_daily_counts(strict_rows(retained_reviews), PRODUCT), daily_keys
        )
        changes["reviews_by_product"] = review_keys, _filter_by_keys(
            reviews_by_product(prefilter(strict_rows(retained_reviews), review_keys)),
            review_keys,
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(_replace_table_rows, warehouse, name, *change)
                for name, change in changes.items()
            ],
        )
    return warehouse.purge()


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return salted_join(
        prefilter(rows, keys), keys, keys.columns, rows.columns, "left_semi"
    )


def _replace_table_rows(
    warehouse: Warehouse, name: str, keys: DataFrame, rows: DataFrame | None
) -> None:
    table = warehouse.tables[name]
    table.replace_rows(
        keys,
        None if rows is None else rows.withColumn("load_seq", lit(table.last_load())),
    )
