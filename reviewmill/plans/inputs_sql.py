"""DuckDB SQL builders shared by the other ``*_sql`` modules: parsing, cleaning and deduplication."""

REVIEW_COLUMNS_SQL = "review_id, product_id, customer_id, star_rating, review_date, verified_purchase, review_body"

_ASCII_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_UNICODE_WHITESPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
# Date format ID -> (separator, field order).
_DATE_FORMATS = {
    1: ("-", "Ymd"),
    2: ("-", "mdy"),
    3: ("/", "mdy"),
    4: ("/", "Ymd"),
    5: ("-", "dmy"),
    6: ("/", "dmy"),
}
_DATE_FIELD_PATTERNS = {
    "Y": r"\d{4}",
    "y": r"\d{2}",
    "m": r"\d{1,2}",
    "d": r"(\d{1,2}| \d)",
}

# Counter name -> (ID column to group by, filter condition).
COUNTER_RULES = {
    "product": ("product_id", "true"),
    "verified": ("customer_id", "customer_id IS NOT NULL AND verified_purchase"),
    "hater": ("customer_id", "customer_id IS NOT NULL AND star_rating IN (1, 2)"),
    "backer": ("customer_id", "customer_id IS NOT NULL AND star_rating IN (4, 5)"),
}


def parse_date_with_format(expr: str, format_id: int) -> str:
    """Build SQL that parses ``expr`` as a date using one of the six supported formats."""
    separator, fields = _DATE_FORMATS[format_id]
    stripped = f"regexp_replace({expr}, '^{_UNICODE_WHITESPACE}+|{_UNICODE_WHITESPACE}+$', '', 'g')"
    parts = {
        field.lower(): f"TRY_CAST(split_part({stripped}, '{separator}', {position}) AS INTEGER)"
        for position, field in enumerate(fields, 1)
    }
    year = (
        f"nullif({parts['y']}, 0)"
        if "Y" in fields
        else f"1969 + ({parts['y']} + 31) % 100"
    )
    pattern = separator.join(_DATE_FIELD_PATTERNS[field] for field in fields)
    parsed_date = f"TRY(make_date({year}, {parts['m']}, {parts['d']}))"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '{pattern}') THEN {parsed_date} END"
    )


def strict_date(expr: str, format_ids: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> str:
    """Build SQL that parses ``expr`` as a date using the first format that succeeds."""
    return f"coalesce({', '.join(parse_date_with_format(expr, format_id) for format_id in format_ids)})"


def iso_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date only if it matches YYYY-MM-DD exactly."""
    matches_pattern = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')"
    return f"CASE WHEN {matches_pattern} AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing ASCII whitespace from ``expr``."""
    return f"trim({expr}, {_ASCII_WHITESPACE})"


def parse_integer(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 32-bit integer, rejecting surrounding whitespace."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS INTEGER) END"


def parse_rating(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number."""
    number = f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)"
    matches_pattern = rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {matches_pattern} AND isfinite({number}) THEN {number} END"


def stars(expr: str) -> str:
    """Build SQL that parses ``expr`` as a rating and truncates it toward zero."""
    return f"TRY_CAST(trunc({parse_rating(expr)}) AS INTEGER)"


def validated_rows(source: str) -> str:
    """Build SQL that adds parsed values and a validity flag per cleaning profile to every row of ``source``."""
    return f"""
        SELECT *,
               coalesce(review_id <> '' AND product_id <> '' AND stars IS NOT NULL
                        AND dated IS NOT NULL, false) AS is_strict,
               coalesce(review_id <> '' AND product_id <> '' AND star_rating <> ''
                        AND review_date <> '' AND verified
                        AND lower({trim_whitespace("star_rating")}) <> 'nan', false) AS is_lenient
        FROM (SELECT *,
                     {parse_integer(trim_whitespace("customer_id"))} AS customer,
                     {stars("star_rating")} AS stars,
                     {strict_date("review_date")} AS dated,
                     coalesce(lower({trim_whitespace("verified_purchase")}) IN ('1', 'true'), false)
                         AS verified
              FROM {source})"""


def strict_rows(source: str, *extra_columns: str) -> str:
    """Build SQL that cleans ``source`` with the strict profile, passing through ``extra_columns``."""
    return f"""
        SELECT review_id, product_id, customer AS customer_id, stars AS star_rating,
               dated AS review_date, verified AS verified_purchase,
               nullif(review_body, '') AS review_body {"".join(f", {name}" for name in extra_columns)}
        FROM ({validated_rows(source)}) WHERE is_strict"""


def lenient_rows(source: str, *extra_columns: str) -> str:
    """Build SQL that cleans ``source`` with the lenient profile, passing through ``extra_columns``."""
    return f"""
        SELECT review_id, product_id, customer AS customer_id,
               {parse_rating("star_rating")} AS star_rating, {iso_date("review_date")} AS review_date,
               verified AS verified_purchase,
               nullif(review_body, '') AS review_body {"".join(f", {name}" for name in extra_columns)}
        FROM ({validated_rows(source)}) WHERE is_lenient"""


def deduplicate(query: str, key_columns: str, precedence: str) -> str:
    """Build SQL that keeps the first row per key, ordered by the ``precedence`` columns descending."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in precedence.split(", "))
    return f"""
        SELECT {key_columns}, {precedence} FROM ({query})
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {order_by}) = 1"""


def by_product(query: str, first: str = "") -> str:
    """Build SQL for the by-product table from strict rows; ``first`` is an optional leading precedence column."""
    precedence = "review_date, customer_id, review_body, verified_purchase"
    return deduplicate(
        query,
        "product_id, star_rating, review_id",
        f"{first}, {precedence}" if first else precedence,
    )


def by_customer(query: str, first: str = "") -> str:
    """Build SQL for the by-customer table from strict rows; ``first`` is an optional leading precedence column."""
    precedence = "product_id, star_rating, review_body, verified_purchase"
    filtered = f"SELECT * FROM ({query}) WHERE customer_id IS NOT NULL"
    return deduplicate(
        filtered,
        "customer_id, review_date, review_id",
        f"{first}, {precedence}" if first else precedence,
    )


def daily_counts(query: str, counter: str) -> str:
    """Build SQL that computes one daily counter from strict rows."""
    id_column, condition = COUNTER_RULES[counter]
    return f"SELECT review_date, {id_column}, count(*) AS review_count FROM ({query}) WHERE {condition} GROUP BY ALL"


def all_counters(query: str, *group_columns: str) -> str:
    """Build SQL that computes all four daily counters from strict rows, also grouping by ``group_columns``."""
    counters_sql = " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS counter, {", ".join((*group_columns, "review_date", id_column))},
                   count(*) AS review_count
            FROM counted WHERE {condition} GROUP BY ALL"""
        for name, (id_column, condition) in COUNTER_RULES.items()
    )
    return f"""
        WITH counted AS ({query})
        SELECT counter, review_date, product_id, customer_id, {", ".join(("review_count", *group_columns))}
        FROM ({counters_sql})"""


STRICT = strict_rows("raw_reviews")
LENIENT = lenient_rows("raw_reviews")
BY_PRODUCT = by_product(STRICT)
BY_CUSTOMER = by_customer(STRICT)

# The initial export as load 0, unioned with either the incremental updates or the full-day reloads.
WITH_UPDATES = f"(SELECT *, 0 AS load_seq FROM raw_reviews UNION ALL SELECT {REVIEW_COLUMNS_SQL}, load_seq FROM review_updates)"
WITH_RELOADS = (
    "(SELECT *, 0 AS load_seq FROM raw_reviews UNION ALL SELECT * FROM review_reloads)"
)
IN_PERIOD = "review_date BETWEEN coalesce(date_from, review_date) AND coalesce(date_to, review_date)"
