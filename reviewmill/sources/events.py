"""Shop events as a second source of reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    date_format,
    get_json_object,
    lit,
    pmod,
    try_parse_json,
    when,
)

# Event types ordered by the star rating they map to, from one to five.
EVENT_TYPES = ("error", "click", "signup", "view", "purchase")
# Date formats that event ids cycle through, followed by an unparseable date and a null.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "MM-dd-yy",
    "MM/dd/yy",
    "yyyy/MM/dd",
    "dd-MM-yy",
    "dd/MM/yy",
)
UNPARSEABLE_DATE = "not-a-date"
VERIFIED_PER_TEN_EVENTS = 7


def convert_events_to_reviews(events: DataFrame) -> DataFrame:
    """Convert each event to an export row, reproducing the mix of date formats and flags found in exports."""
    format_index = pmod("event_id", lit(len(DATE_FORMATS) + 2))
    event_date = col("ts").cast("date")
    review_date = when(format_index == len(DATE_FORMATS), UNPARSEABLE_DATE)
    for index, pattern in enumerate(DATE_FORMATS):
        review_date = review_date.when(
            format_index == index, date_format(event_date, pattern)
        )

    star_rating = array_position(lit(list(EVENT_TYPES)), col("event_type"))
    is_verified = pmod("event_id", lit(10)) < VERIFIED_PER_TEN_EVENTS
    return events.select(
        concat(lit("R"), col("event_id").cast("string")).alias("review_id"),
        concat(lit("P"), _extract_json_field(col("props"), "k")).alias("product_id"),
        col("user_id").cast("string").alias("customer_id"),
        when(star_rating > 0, star_rating.cast("string")).alias("star_rating"),
        review_date.alias("review_date"),
        when(is_verified, "1").otherwise("0").alias("verified_purchase"),
        concat("event_type", lit(" "), "props").alias("review_body"),
    )


def _extract_json_field(json_text: Column, field_name: str) -> Column:
    """Extract a field from a JSON object as a string, or null if the JSON is malformed.

    ``get_json_object`` ignores trailing content after the object. Requiring the text to be valid both as an
    array element and as an object value rules that out. It also accepts single quotes, so strings that
    contain one are additionally validated with the strict parser.
    """
    field_value = get_json_object(
        concat(lit("["), json_text, lit("]")), f"$[0].{field_name}"
    )
    is_single_value = get_json_object(
        concat(lit('{"only":'), json_text, lit("}")), "$.only"
    ).isNotNull()
    return when(
        is_single_value
        & (~json_text.contains("'") | try_parse_json(json_text).isNotNull()),
        field_value,
    )
