"""DuckDB SQL for the lookups with their default parameters."""

from reviewmill.plans import tables_sql as tables
from reviewmill.plans.lookups import CUSTOMER_ID, PRODUCT_ID, STAR_RATING

LOOKUP_PRODUCT = f"""
    SELECT *, row_number() OVER (ORDER BY star_rating, review_id DESC) AS row_no
    FROM ({tables.REVIEWS_BY_PRODUCT}) WHERE product_id = '{PRODUCT_ID}'"""

LOOKUP_PRODUCT_STAR = f"""
    SELECT *, row_number() OVER (ORDER BY review_id DESC) AS row_no
    FROM ({tables.REVIEWS_BY_PRODUCT})
    WHERE product_id = '{PRODUCT_ID}' AND star_rating = {STAR_RATING}"""

LOOKUP_CUSTOMER = f"""
    SELECT *, row_number() OVER (ORDER BY review_date DESC, review_id DESC) AS row_no
    FROM ({tables.REVIEWS_BY_CUSTOMER}) WHERE customer_id = {CUSTOMER_ID}"""

LOOKUP_PRODUCT_STATS = f"""
    SELECT * FROM ({tables.PRODUCT_REVIEW_STATS}) WHERE product_id = '{PRODUCT_ID}'"""

LOOKUP_CUSTOMER_TOTAL = f"""
    SELECT * FROM ({tables.CUSTOMER_VERIFIED_TOTALS}) WHERE customer_id = {CUSTOMER_ID}"""

LOOKUP_PRODUCT_TREND = f"""
    SELECT *, row_number() OVER (ORDER BY year NULLS FIRST, month) AS row_no
    FROM ({tables.PRODUCT_MONTH_TRENDS}) WHERE product_id = '{PRODUCT_ID}'"""
