"""Review column definitions and schemas shared by all layers."""

# The seven review columns and their types after strict cleaning.
STRICT_TYPES = {
    "review_id": "string",
    "product_id": "string",
    "customer_id": "int",
    "star_rating": "int",
    "review_date": "date",
    "verified_purchase": "boolean",
    "review_body": "string",
}
REVIEW_COLUMNS = tuple(STRICT_TYPES)

# Reviews missing any of these values are dropped during cleaning.
REQUIRED_COLUMNS = ("review_id", "product_id", "star_rating", "review_date")


def build_strict_schema(*column_names: str) -> str:
    """Build a DDL schema string for the given review columns using their strict types."""
    return ", ".join(f"{name} {STRICT_TYPES[name]}" for name in column_names)


STRICT_SCHEMA = build_strict_schema(*REVIEW_COLUMNS)
# Exports are read as strings because casting is up to the cleaning profile, not the reader.
EXPORT_SCHEMA = ", ".join(f"{name} string" for name in REVIEW_COLUMNS)
