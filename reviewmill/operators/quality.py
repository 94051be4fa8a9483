"""Data quality reports on raw exports and the effects of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.functions import dates, values
from reviewmill.operators.cleaning import (
    clean_strict,
    passes_strict_cleaning,
    type_reviews,
)
from reviewmill.scale.joins import with_group_aggregates
from reviewmill.scale.scratch import materialize
from reviewmill.sources.csv_records import split_files


def profile_date_strings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and parsed date under each cleaning profile."""
    raw_date = col("raw_date")
    date_counts = raw_df.groupBy(col("review_date").alias("raw_date")).agg(
        count("*").alias("row_count")
    )
    return date_counts.filter(raw_date.isNotNull()).withColumns(
        {
            "strict_date": dates.parse_review_date(raw_date),
            "format_no": dates.date_format_number(raw_date),
            "iso_date": dates.parse_iso_date(raw_date),
        }
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return missing, unparseable and distinct value counts and the maximum length per review column.

    Values are grouped first, so each distinct value is parsed once. Review text is grouped by its hash.
    """
    column_values = raw_df.select(
        inline(
            array(
                [
                    _column_value_struct(name, col(name), rows=1)
                    for name in REVIEW_COLUMNS
                ]
            )
        )
    )
    null_string = lit(None).cast("string")
    placeholder_rows = raw_df.sparkSession.range(1, numPartitions=1).select(
        inline(
            array(
                [
                    _column_value_struct(name, null_string, rows=0)
                    for name in REVIEW_COLUMNS
                ]
            )
        )
    )
    per_value = column_values.unionByName(placeholder_rows).groupBy(
        "column_name", "value", "length"
    )
    value_counts = per_value.agg(F.sum("rows").alias("rows"))

    name, value = col("column_name"), col("value")
    is_unparseable = value.isNotNull() & (
        when(name == "star_rating", values.parse_stars(value).isNull())
        .when(name == "customer_id", values.parse_customer_id(value).isNull())
        .when(name == "review_date", dates.parse_review_date(value).isNull())
        .when(name == "verified_purchase", ~values.is_flag(value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        _sum_rows_where(value.isNull()).alias("missing_rows"),
        _sum_rows_where(is_unparseable).alias("unreadable_rows"),
        count("value").alias("distinct_values"),
        F.max("length").alias("max_length"),
    )


def measure_ambiguous_date_impact(raw_df: DataFrame) -> DataFrame:
    """Compare daily strict row counts when dates such as 05/06/24 are parsed month-first and day-first."""
    strict_df = clean_strict(raw_df.withColumn("raw_date", col("review_date")))
    date_counts = strict_df.groupBy(
        "raw_date", col("review_date").alias("month_first")
    ).agg(count("*").alias("rows"))
    parsed_dates = date_counts.withColumn(
        "day_first", dates.parse_review_date(col("raw_date"), dates.DAY_FIRST)
    )
    unpivoted = parsed_dates.withColumn(
        "ambiguous", col("month_first") != col("day_first")
    ).unpivot(
        ["rows", "ambiguous"], ["month_first", "day_first"], "reading", "review_date"
    )
    is_month_first = col("reading") == "month_first"
    return unpivoted.groupBy("review_date").agg(
        _sum_rows_where(is_month_first).alias("month_first_rows"),
        _sum_rows_where(~is_month_first).alias("day_first_rows"),
        _sum_rows_where(is_month_first & col("ambiguous")).alias("ambiguous_rows"),
    )


def compare_cleaning_profiles(raw_df: DataFrame) -> DataFrame:
    """Count the rows each cleaning profile keeps per product, with a breakdown of the differences."""
    is_strict = col("strict")
    is_lenient = col("lenient_keeps")
    has_rating = col("rated")
    flags = passes_strict_cleaning().alias("strict"), col(
        "star_rating"
    ).isNotNull().alias("rated")
    flag_counts = (
        type_reviews(raw_df)
        .groupBy("product_id", "lenient_keeps", *flags)
        .agg(count("*").alias("rows"))
    )
    comparison = flag_counts.groupBy("product_id").agg(
        _sum_rows_where(is_strict).alias("strict_rows"),
        _sum_rows_where(is_lenient).alias("lenient_rows"),
        _sum_rows_where(is_strict & is_lenient).alias("both_rows"),
        _sum_rows_where(is_strict & ~is_lenient).alias("strict_only"),
        _sum_rows_where(is_lenient & ~has_rating).alias("lenient_bad_rating"),
        _sum_rows_where(is_lenient & has_rating & ~is_strict).alias("lenient_bad_date"),
    )
    return comparison.filter(col("strict_rows") + col("lenient_rows") > 0)


def audit_files(files: DataFrame) -> DataFrame:
    """Report whether each delivered file can be loaded, its ragged record counts and any file it duplicates."""
    hashed_files = files.select(
        "file_id", "file_name", "content", sha2("content", 256).alias("digest")
    )
    records = type_reviews(split_files(hashed_files))
    is_data = ~col("is_header")
    width = col("record_width")
    header_width = col("header_width")
    file_stats = records.groupBy(
        "file_id", "file_name", "digest", "missing_columns"
    ).agg(
        (count("is_header") == 0).alias("empty"),
        count_if(is_data).alias("records"),
        count_if(is_data & (width < header_width)).alias("short_records"),
        count_if(is_data & (width > header_width)).alias("long_records"),
        count_if(is_data & isnull("missing_columns") & passes_strict_cleaning()).alias(
            "strict_rows"
        ),
    )
    with_original_id = with_group_aggregates(
        materialize(file_stats.fillna({"digest": ""})),
        ["digest"],
        ["file_id"],
        F.min("file_id").alias("original"),
    )
    is_empty = col("empty")
    missing_columns = col("missing_columns")
    original_id = col("original")
    return with_original_id.select(
        "file_id",
        "file_name",
        when(is_empty, "empty")
        .when(missing_columns.isNotNull(), "missing_columns")
        .otherwise("ok")
        .alias("status"),
        when(~is_empty, missing_columns).alias("missing_columns"),
        "records",
        "short_records",
        "long_records",
        "strict_rows",
        when(~is_empty & (original_id != col("file_id")), original_id).alias("copy_of"),
    )


def _column_value_struct(name: str, raw_value: Column, rows: int) -> Column:
    normalized = values.null_if_empty(raw_value)
    value = sha2(normalized, 256) if name == "review_body" else normalized
    return struct(
        lit(name).alias("column_name"),
        value.alias("value"),
        length(normalized).alias("length"),
        lit(rows).alias("rows"),
    )


def _sum_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
