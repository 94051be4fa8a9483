"""Cleaning and data quality queries for an export."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs.exports import quarantine_rejected
from reviewmill.operators import duplicates, quality
from reviewmill.plans import inputs


def reviews_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, complete reviews, the input to the keyed tables and daily counters."""
    return inputs.strict(spark, data_dir)


def reviews_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, verified reviews with only ISO dates parsed, the input to the summary collections."""
    return inputs.read_lenient(spark, data_dir)


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by strict cleaning and return them with their rejection reasons."""
    return quarantine_rejected(
        inputs.export(spark, data_dir), inputs.new_output_path(spark)
    )


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the export and its parsed date under each cleaning profile."""
    return quality.profile_date_strings(inputs.export(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values in each column of the export."""
    return quality.profile_columns(inputs.export(spark, data_dir))


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how daily counts would change if ambiguous dates were parsed day-first."""
    return quality.measure_ambiguous_date_impact(inputs.export(spark, data_dir))


def cleaning_profile_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences in product totals between the summary collections and the counters."""
    return quality.compare_cleaning_profiles(inputs.export(spark, data_dir))


def duplicate_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate review ids in the export and the columns on which their rows differ."""
    return duplicates.find_duplicate_reviews(inputs.strict(spark, data_dir))


def counter_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the counters, which include duplicates, exceed the counts in the deduplicated tables."""
    return duplicates.compute_counter_drift(inputs.strict(spark, data_dir))
