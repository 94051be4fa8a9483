"""Change detection across incremental loads. Inputs carry a ``load_seq``, where a higher number is newer.

Rows are reduced to one per key and load before any window function runs, so a heavily
duplicated key cannot overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.operators.cleaning import (
    clean_strict,
    passes_strict_cleaning,
    type_reviews,
)
from reviewmill.operators.counters import COUNTER_KEY, compute_all_counters
from reviewmill.operators.keyed import (
    BY_CUSTOMER,
    BY_PRODUCT,
    BY_REVIEW,
    DedupSpec,
    deduplicate,
    filter_known_customers,
)
from reviewmill.scale.joins import HotKeys, broadcast_calendar, prefilter
from reviewmill.scale.scratch import materialize

# A review is late-arriving if it is received at least this many days after its review date.
LATE_AFTER_DAYS = 2
# The only review columns that affect product metrics.
METRIC_INPUT_COLUMNS = ("product_id", "star_rating", "verified_purchase")


def build_version_history(initial_load: DataFrame, later_loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 review history, with versions valid from ``from_load`` until ``to_load`` (null if current)."""
    version_window = Window.partitionBy("review_id").orderBy("load_seq")
    versions = _get_versions_per_load(initial_load, later_loads, BY_REVIEW).filter(
        "changed"
    )
    return versions.select(
        *REVIEW_COLUMNS,
        row_number().over(version_window).alias("version_no"),
        col("load_seq").alias("from_load"),
        lead("load_seq").over(version_window).alias("to_load"),
    )


def summarize_load_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the row outcomes of upserting each load of raw ``updates`` into the by-product table."""
    is_valid = passes_strict_cleaning()
    is_late = (
        datediff(col("received_at").cast("date"), "review_date") >= LATE_AFTER_DAYS
    )
    input_counts = (
        type_reviews(updates)
        .groupBy("load_seq")
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_valid).alias("strict_rows"),
            count_if(is_valid & is_late).alias("late_rows"),
        )
    )
    cleaned = clean_strict(updates)
    versions = _get_versions_per_load(
        _prefilter_affected_rows(existing, cleaned, BY_PRODUCT.key), cleaned, BY_PRODUCT
    )
    is_new = isnull("previous")
    upsert_counts = versions.groupBy("load_seq").agg(
        count("*").alias("keys"),
        count_if(is_new).alias("inserted_rows"),
        count_if(~is_new & col("changed")).alias("updated_rows"),
        count_if(~col("changed")).alias("unchanged_rows"),
    )
    return (
        input_counts.join(upsert_counts, "load_seq", "left")
        .fillna(0)
        .select(
            "load_seq",
            "raw_rows",
            (col("raw_rows") - col("strict_rows")).alias("rejected_rows"),
            (col("strict_rows") - col("keys")).alias("superseded_rows"),
            "inserted_rows",
            "updated_rows",
            "unchanged_rows",
            "late_rows",
        )
    )


def compute_product_deltas(
    existing: DataFrame, cleaned_updates: DataFrame
) -> DataFrame:
    """Compute the change in verified review count and rating sum per load and product.

    Each new version in ``cleaned_updates`` (strict profile) adds its contribution and retracts that of the
    previous version, found in an earlier load or in ``existing``, which must have one row per review id.
    """
    columns = ["review_id", "load_seq", *METRIC_INPUT_COLUMNS]
    incoming = deduplicate(cleaned_updates, BY_REVIEW.per_load()).select(columns)
    combined = (
        _prefilter_affected_rows(existing, cleaned_updates, BY_REVIEW.key)
        .select(columns)
        .unionByName(incoming)
    )
    versions = (
        _with_previous_values(combined, BY_REVIEW.key, METRIC_INPUT_COLUMNS)
        .filter("changed")
        .dropna(subset="load_seq")
    )
    contributions = versions.select(
        "load_seq",
        inline(
            array(_signed_contribution("", 1), _signed_contribution("previous.", -1))
        ),
    )
    deltas = (
        contributions.filter("verified")
        .groupBy("load_seq", "product_id")
        .agg(
            F.sum("reviews").alias("total_reviews"), F.sum("stars").alias("rating_sum")
        )
    )
    return deltas.filter((col("total_reviews") != 0) | (col("rating_sum") != 0))


def find_stale_review_rows(reviews: DataFrame) -> DataFrame:
    """Find keyed-table rows whose key no longer matches the review's current version in strictly cleaned ``reviews``."""
    key_columns = ["review_date", "product_id", "customer_id", "star_rating"]
    # The body and verified flag only break ties between rows that match on all these columns, so they are not read.
    latest = F.max(struct("load_seq", *key_columns)).alias("current")
    key_changed = (F.min(struct(*key_columns)) != F.max(struct(*key_columns))).alias(
        "moved"
    )
    rekeyed = materialize(
        reviews.groupBy("review_id")
        .agg(latest, key_changed, count("*").alias("rows"))
        .filter("moved")
    )
    versions = prefilter(reviews, rekeyed.select("review_id"))
    key_versions = versions.groupBy("review_id", *key_columns).agg(
        F.max("load_seq").alias("load_seq")
    )
    candidates = materialize(
        HotKeys(rekeyed, ["review_id"], col("rows")).join(
            key_versions, rekeyed, spread=key_columns
        )
    )
    by_product = _find_stale_rows(
        candidates, "reviews_by_product", BY_PRODUCT.up_to("customer_id")
    )
    by_customer = _find_stale_rows(
        filter_known_customers(candidates),
        "reviews_by_customer",
        BY_CUSTOMER.up_to("star_rating"),
    )
    return by_product.unionByName(by_customer)


def find_stale_counter_rows(initial_load: DataFrame, reloads: DataFrame) -> DataFrame:
    """Find daily counts from earlier loads that no longer match the day's latest load.

    A store whose key includes the count retains these rows alongside the current ones until they are deleted.
    """
    counts = compute_all_counters(
        _filter_to_reloaded_days(initial_load, reloads), per=["load_seq", "latest_load"]
    )
    latest_count = when(
        col("load_seq") == col("latest_load"), col("review_count")
    ).otherwise(0)
    with_current = counts.withColumn(
        "current_count", F.max(latest_count).over(Window.partitionBy(*COUNTER_KEY))
    )
    return (
        with_current.filter(col("review_count") != col("current_count"))
        .groupBy(*COUNTER_KEY, col("review_count").alias("stale_count"))
        .agg(
            F.max("load_seq").alias("last_load_seq"),
            F.max("current_count").alias("current_count"),
        )
    )


def find_withdrawn_reviews(initial_load: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the last known version of each review that is missing from its day's latest export.

    ``reloads`` contains raw rows: a review is not withdrawn if it appears as an invalid row in that or a
    later export, or if it has moved to another day. A reload overwrites a day's counts but never deletes
    from the review tables, so withdrawn reviews are still being served.
    """
    typed = materialize(
        type_reviews(reloads)
        .withColumn("readable", passes_strict_cleaning())
        .drop("review_body")
    )
    dedup_spec = DedupSpec(
        ("review_date", "review_id"),
        ("load_seq", "product_id", "customer_id", "star_rating"),
    )
    columns = [*dedup_spec.key, *dedup_spec.precedence]
    reloaded_day_rows = _filter_to_reloaded_days(
        initial_load.select(columns), typed.filter("readable").select(columns)
    )
    last_seen = deduplicate(
        reloaded_day_rows, dedup_spec, F.max("latest_load").alias("latest_load_seq")
    )
    missing = last_seen.filter(col("load_seq") < col("latest_load_seq"))

    last_loads_by_review = typed.groupBy(col("review_id").alias("sent_id")).agg(
        F.max("load_seq").alias("last_sent"),
        F.max(when(col("readable"), col("load_seq"))).alias("last_read"),
    )
    was_resent = (col("last_sent") >= col("latest_load_seq")) | (
        col("last_read") > col("load_seq")
    )
    withdrawn = missing.join(
        last_loads_by_review,
        (col("review_id") == col("sent_id")) & was_resent,
        "left_anti",
    )
    return withdrawn.withColumnRenamed("load_seq", "last_load_seq")


def _filter_to_reloaded_days(initial_load: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return rows from all loads for the reloaded days, adding each day's ``latest_load``."""
    latest_loads = reloads.groupBy("review_date").agg(
        F.max("load_seq").alias("latest_load")
    )
    return initial_load.unionByName(reloads).join(
        broadcast_calendar(latest_loads), "review_date"
    )


def _prefilter_affected_rows(
    existing: DataFrame, cleaned_updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that updates may replace, with a null ``load_seq`` so they sort first."""
    return prefilter(existing, cleaned_updates.select(*key)).withColumn(
        "load_seq", lit(None).cast("int")
    )


def _get_versions_per_load(
    initial_load: DataFrame, later_loads: DataFrame, dedup_spec: DedupSpec
) -> DataFrame:
    """Deduplicate to one row per key and load, then apply ``_with_previous_values``."""
    # Match the partitioning of the deduplicated initial load to avoid shuffling it a second time.
    incoming = deduplicate(later_loads, dedup_spec.per_load()).repartition(
        *dedup_spec.grouping
    )
    combined = deduplicate(initial_load, dedup_spec.across_loads()).unionByName(
        incoming
    )
    return _with_previous_values(combined, dedup_spec.grouping, dedup_spec.precedence)


def _with_previous_values(
    versions: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Add each key's ``previous`` values and a ``changed`` flag. Rows must be unique per key and load."""
    values = struct(*tracked_columns)
    with_previous = versions.withColumn(
        "previous", lag(values).over(Window.partitionBy(*key).orderBy("load_seq"))
    )
    return with_previous.withColumn("changed", ~values.eqNullSafe(col("previous")))


def _signed_contribution(prefix: str, sign: int) -> Column:
    return struct(
        col(f"{prefix}product_id").alias("product_id"),
        col(f"{prefix}verified_purchase").alias("verified"),
        lit(sign).alias("reviews"),
        (col(f"{prefix}star_rating").cast("bigint") * sign).alias("stars"),
    )


def _find_stale_rows(
    candidates: DataFrame, table_name: str, dedup_spec: DedupSpec
) -> DataFrame:
    key_columns = [name for name in dedup_spec.key if name != "review_id"]
    is_current = struct(*key_columns) == struct(
        *(f"current.{name}" for name in key_columns)
    )
    stale = deduplicate(
        candidates.filter(~is_current),
        DedupSpec(dedup_spec.key, ("load_seq", *dedup_spec.precedence, "current")),
    )
    return stale.select(
        lit(table_name).alias("table_name"),
        "review_id",
        "product_id",
        "star_rating",
        "customer_id",
        "review_date",
        "load_seq",
        col("current.load_seq").alias("current_load_seq"),
    )
