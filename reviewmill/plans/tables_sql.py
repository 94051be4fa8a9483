"""DuckDB SQL for the nine serving tables."""

from reviewmill.plans.inputs_sql import (
    BY_CUSTOMER,
    BY_PRODUCT,
    LENIENT,
    STRICT,
    daily_counts,
)

PRODUCT_REVIEW_STATS = f"""
    SELECT product_id, count(*) AS total_reviews, avg(star_rating) AS avg_rating
    FROM ({LENIENT}) GROUP BY ALL"""

CUSTOMER_VERIFIED_TOTALS = f"""
    SELECT customer_id, count(*) AS verified_review_count FROM ({LENIENT}) GROUP BY ALL"""

PRODUCT_MONTH_TRENDS = f"""
    SELECT product_id, year(review_date)::INTEGER AS year, month(review_date)::INTEGER AS month,
           count(*) AS monthly_review_count
    FROM ({LENIENT}) GROUP BY ALL"""

REVIEWS_BY_PRODUCT = BY_PRODUCT
REVIEWS_BY_CUSTOMER = BY_CUSTOMER

PRODUCT_COUNTS_BY_DATE = daily_counts(STRICT, "product")
VERIFIED_COUNTS_BY_DATE = daily_counts(STRICT, "verified")
HATER_COUNTS_BY_DATE = daily_counts(STRICT, "hater")
BACKER_COUNTS_BY_DATE = daily_counts(STRICT, "backer")
