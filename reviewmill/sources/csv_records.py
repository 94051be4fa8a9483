"""Parse CSV records, mapping fields to columns by each file's own header. Also supports streaming DataFrames.

*Records* have the columns that identify their file, ``is_header``, ``header_width``, ``record_width``,
``missing_columns``, ``unclosed_quote`` (the file ends inside a quoted field) and the seven review columns as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    get,
    isnull,
    lit,
    posexplode_outer,
    transform,
    when,
)

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.functions import csv_text
from reviewmill.functions.barrier import pushdown_barrier

LAYOUT_COLUMNS = ("header_width", "missing_columns", "unclosed_quote", "positions")


def split_files(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into records. A file with no records yields one row of nulls."""
    content = col("content")
    with_quote_flag = files.withColumn(
        "unclosed_quote", pushdown_barrier(csv_text.has_unclosed_quote(content))
    )
    with_layout = with_header_layout(
        with_quote_flag.withColumn("header", csv_text.first_record(content))
    )
    records = with_layout.select(
        "*",
        posexplode_outer(csv_text.split_records(content)).alias("record_no", "record"),
    )
    return bind_fields(
        records.withColumn("is_header", col("record_no") == 0).drop(
            "content", "record_no"
        )
    )


def extract_reviews(records: DataFrame) -> DataFrame:
    """Return the data records of files that have all seven columns in their header and no unclosed quote."""
    data_records = records.filter(~col("is_header") & _is_complete())
    return data_records.drop("is_header", "record_width", *LAYOUT_COLUMNS)


def find_incomplete_files(records: DataFrame) -> DataFrame:
    """Return the files that ``extract_reviews`` rejects, with the reasons."""
    return records.filter(col("is_header") & ~_is_complete()).select(
        "file_name", "missing_columns", "unclosed_quote"
    )


def with_header_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with its field count, its missing review columns and the ``positions`` of all seven."""
    header_names = col("header")
    parsed = df.withColumn(
        "header",
        pushdown_barrier(
            transform(csv_text.split_fields(header_names), csv_text.unquote)
        ),
    )
    missing = array_except(lit(sorted(REVIEW_COLUMNS)), header_names)
    layout = {
        "header_width": array_size(header_names),
        "missing_columns": when(array_size(missing) > 0, array_join(missing, ",")),
        "positions": array(
            [
                array_position(header_names, name).cast("int") - 1
                for name in REVIEW_COLUMNS
            ]
        ),
    }
    return parsed.withColumns(layout).drop("header")


def bind_fields(records: DataFrame) -> DataFrame:
    """Replace ``record`` and ``positions`` with the record's field count and its seven review columns."""
    with_fields = records.withColumn(
        "fields", pushdown_barrier(csv_text.split_fields(col("record")))
    )
    fields = {
        name: get("fields", col("positions")[index])
        for index, name in enumerate(REVIEW_COLUMNS)
    }
    extracted = with_fields.withColumns(
        {"record_width": array_size("fields"), **fields}
    )
    unquoted = {name: csv_text.unquote(col(name)) for name in REVIEW_COLUMNS}
    return extracted.withColumns(unquoted).drop("record", "positions", "fields")


def _is_complete() -> Column:
    return isnull("missing_columns") & ~col("unclosed_quote")
