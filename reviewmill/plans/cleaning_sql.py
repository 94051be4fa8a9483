"""DuckDB SQL for the cleaning and quality queries."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans.inputs_sql import (
    BY_CUSTOMER,
    BY_PRODUCT,
    LENIENT,
    REVIEW_COLUMNS_SQL,
    STRICT,
)

REVIEWS_STRICT = STRICT
REVIEWS_LENIENT = LENIENT

REJECTED_REVIEWS = f"""
    SELECT {REVIEW_COLUMNS_SQL},
           CASE WHEN coalesce(review_id, '') = '' THEN 'missing_review_id'
                WHEN coalesce(product_id, '') = '' THEN 'missing_product_id'
                WHEN coalesce(star_rating, '') = '' THEN 'missing_rating'
                WHEN stars IS NULL THEN 'bad_rating'
                WHEN coalesce(review_date, '') = '' THEN 'missing_date'
                ELSE 'bad_date' END AS reason
    FROM ({sql.validated_rows("raw_reviews")}) WHERE NOT is_strict"""

_FORMAT_NUMBER = " ".join(
    f"WHEN {sql.parse_date_with_format('raw_date', n)} IS NOT NULL THEN {n}"
    for n in range(1, 7)
)

DATE_PARSE = f"""
    SELECT raw_date, row_count, {sql.strict_date("raw_date")} AS strict_date,
           CASE {_FORMAT_NUMBER} END AS format_no, {sql.iso_date("raw_date")} AS iso_date
    FROM (SELECT review_date AS raw_date, count(*) AS row_count
          FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY ALL)"""

_UNPARSEABLE_CONDITIONS = {
    "star_rating": "stars IS NULL",
    "customer_id": "customer IS NULL",
    "review_date": "dated IS NULL",
    "verified_purchase": f"lower({sql.trim_whitespace('verified_purchase')}) NOT IN ('1', '0', 'true', 'false')",
}

RAW_COLUMN_PROFILE = f"WITH judged AS ({sql.validated_rows('raw_reviews')})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER (coalesce({name}, '') = '') AS missing_rows,
           count(*) FILTER ({name} <> '' AND {_UNPARSEABLE_CONDITIONS.get(name, "false")}) AS unreadable_rows,
           count(DISTINCT nullif({name}, '')) AS distinct_values,
           max(length(nullif({name}, '')))::INTEGER AS max_length
    FROM judged""" for name in REVIEW_COLUMNS_SQL.split(", ")
)

AMBIGUOUS_DATE_IMPACT = f"""
    WITH readings AS (
        SELECT dated AS usual, {sql.strict_date("review_date", (1, 4, 5, 6, 2, 3))} AS other
        FROM ({sql.validated_rows("raw_reviews")}) WHERE is_strict),
    usual AS (
        SELECT usual AS review_date, count(*) AS n, count(*) FILTER (usual <> other) AS ambiguous
        FROM readings GROUP BY ALL),
    other AS (SELECT other AS review_date, count(*) AS n FROM readings GROUP BY ALL)
    SELECT review_date, coalesce(usual.n, 0) AS month_first_rows,
           coalesce(other.n, 0) AS day_first_rows, coalesce(ambiguous, 0) AS ambiguous_rows
    FROM usual FULL JOIN other USING (review_date)"""

CLEANING_PROFILE_GAP = f"""
    SELECT product_id,
           count(*) FILTER (is_strict) AS strict_rows,
           count(*) FILTER (is_lenient) AS lenient_rows,
           count(*) FILTER (is_strict AND is_lenient) AS both_rows,
           count(*) FILTER (NOT is_lenient) AS strict_only,
           count(*) FILTER (NOT is_strict AND stars IS NULL) AS lenient_bad_rating,
           count(*) FILTER (NOT is_strict AND stars IS NOT NULL) AS lenient_bad_date
    FROM ({sql.validated_rows("raw_reviews")}) WHERE is_strict OR is_lenient GROUP BY ALL"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(REVIEW_COLUMNS_SQL.split(", ")[1:])
)

DUPLICATE_REVIEW_AUDIT = f"""
    SELECT review_id, count(*) AS copies, count(DISTINCT ({REVIEW_COLUMNS_SQL})) AS versions,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
           count(DISTINCT (product_id, star_rating)) AS product_table_rows,
           count(DISTINCT (customer_id, review_date)) FILTER (customer_id IS NOT NULL)
               AS customer_table_rows
    FROM ({STRICT}) GROUP BY review_id HAVING count(*) > 1"""

COUNTER_DRIFT_AUDIT = f"""
    WITH counted AS ({sql.all_counters(STRICT)}),
    kept AS (
        SELECT * FROM ({sql.all_counters(BY_PRODUCT)}) WHERE counter = 'product'
        UNION ALL SELECT * FROM ({sql.all_counters(BY_CUSTOMER)}) WHERE counter <> 'product')
    SELECT c.counter, c.review_date, c.product_id, c.customer_id, c.review_count AS counter_count,
           coalesce(k.review_count, 0) AS stored_count, counter_count - stored_count AS surplus
    FROM counted c LEFT JOIN kept k
      ON c.counter = k.counter AND c.review_date = k.review_date
     AND c.product_id IS NOT DISTINCT FROM k.product_id
     AND c.customer_id IS NOT DISTINCT FROM k.customer_id
    WHERE surplus <> 0"""
