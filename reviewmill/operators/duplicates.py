"""Detect duplicate ids in strictly cleaned reviews and the drift they cause between counters and keyed tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.operators.counters import COUNTER_KEY, CUSTOMER_COUNTERS, PRODUCT
from reviewmill.operators.keyed import (
    BY_CUSTOMER,
    BY_PRODUCT,
    deduplicate_without_text,
    filter_known_customers,
)
from reviewmill.scale.joins import HotKeys, prefilter
from reviewmill.scale.scratch import materialize


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Report each duplicated review id's copy and version counts, conflicting columns and keyed-table row counts."""
    duplicate_ids = materialize(
        reviews.groupBy("review_id").count().filter(col("count") > 1)
    )
    candidates = prefilter(reviews, duplicate_ids.select("review_id"))
    # Review bodies are only compared for equality, so shuffle their hashes instead of the full text.
    hashed = candidates.withColumn("review_body", sha2("review_body", 256))
    versions = hashed.groupBy(*REVIEW_COLUMNS).agg(count("*").alias("copies"))
    hot_keys = HotKeys(duplicate_ids, ["review_id"], col("count"))
    duplicates = hot_keys.join(
        versions, duplicate_ids, spread=REVIEW_COLUMNS, how="left_semi"
    )

    # Wrap each column in a struct so that min and max compare nulls instead of ignoring them.
    differing_columns = (
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in sorted(set(REVIEW_COLUMNS) - {"review_id"})
    )
    return duplicates.groupBy("review_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
        count_distinct("product_id", "star_rating").alias("product_table_rows"),
        count_distinct("customer_id", "review_date").alias("customer_table_rows"),
    )


def compute_counter_drift(reviews: DataFrame) -> DataFrame:
    """Return the counter rows whose count exceeds the equivalent count over the keyed review tables."""
    counts = _compute_product_drift(reviews).unionByName(
        _compute_customer_drift(reviews), allowMissingColumns=True
    )
    surplus = (col("counter_count") - col("stored_count")).alias("surplus")
    return counts.select(*COUNTER_KEY, "counter_count", "stored_count", surplus).filter(
        col("surplus") > 0
    )


def _compute_product_drift(reviews: DataFrame) -> DataFrame:
    """Compute daily product counts before and after deduplication, which keeps each key only on its latest date."""
    daily_counts = reviews.groupBy(*BY_PRODUCT.key, "review_date").agg(
        count("*").alias("copies")
    )
    is_latest = col("review_date") == F.max("review_date").over(
        Window.partitionBy(*BY_PRODUCT.key)
    )
    return (
        daily_counts.withColumn("stored", is_latest)
        .groupBy("review_date", "product_id")
        .agg(
            lit(PRODUCT.name).alias("counter"),
            F.sum("copies").alias("counter_count"),
            count_if("stored").alias("stored_count"),
        )
    )


def _compute_customer_drift(reviews: DataFrame) -> DataFrame:
    """Compute daily customer counts before and after deduplication, counting duplicates in the dedup aggregation."""
    count_exprs = [
        count_if(counter.counts()).alias(counter.name) for counter in CUSTOMER_COUNTERS
    ]
    deduplicated = deduplicate_without_text(
        filter_known_customers(reviews), BY_CUSTOMER, *count_exprs
    )
    counter_structs = [
        struct(
            lit(counter.name).alias("counter"),
            F.sum(counter.name).alias("counter_count"),
            count_if(counter.counts()).alias("stored_count"),
        )
        for counter in CUSTOMER_COUNTERS
    ]
    return deduplicated.groupBy("review_date", "customer_id").agg(
        inline(array(counter_structs))
    )
