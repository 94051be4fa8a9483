"""DuckDB SQL for the final output of the streaming jobs after all input is processed."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans.deliveries_sql import READ_REVIEW_FILES
from reviewmill.plans.inputs_sql import REVIEW_COLUMNS_SQL, STRICT
from reviewmill.plans.loads_sql import UPSERT_REVIEWS
from reviewmill.plans.requests_sql import REQUEST_OUTCOMES
from reviewmill.plans.tables_sql import PRODUCT_REVIEW_STATS

STREAM_REVIEW_FILES = f"""
    SELECT file_id, {REVIEW_COLUMNS_SQL} FROM ({sql.strict_rows(f"({READ_REVIEW_FILES})", "file_id")})"""

STREAM_DAILY_COUNTERS = sql.all_counters(STRICT)
STREAM_PRODUCT_STATS = PRODUCT_REVIEW_STATS
STREAM_UPSERT_REVIEWS = UPSERT_REVIEWS
STREAM_DISTINCT_REVIEWS = (
    f"SELECT DISTINCT * FROM ({sql.strict_rows('review_updates')})"
)

STREAM_HATER_SPREES = f"""
    WITH low AS (
        SELECT * FROM ({STRICT}) WHERE customer_id IS NOT NULL AND star_rating IN (1, 2)),
    starts AS (
        SELECT DISTINCT customer_id, review_date AS first_date FROM low
        WHERE NOT EXISTS (SELECT 1 FROM low p WHERE p.customer_id = low.customer_id
                          AND p.review_date BETWEEN low.review_date - 3 AND low.review_date - 1))
    SELECT low.customer_id, first_date, max(review_date) AS last_date,
           count(DISTINCT (review_date, review_id)) AS low_reviews,
           count(DISTINCT product_id) AS products
    FROM low ASOF JOIN starts ON low.customer_id = starts.customer_id AND review_date >= first_date
    GROUP BY ALL HAVING low_reviews >= 3"""

STREAM_REQUEST_TRAFFIC = f"""
    SELECT time_bucket(INTERVAL 5 MINUTES, requested_at) AS window_start, route,
           count(*) AS requests, count(*) FILTER (status = 'invalid') AS invalid_requests,
           count(*) FILTER (status = 'empty') AS empty_requests,
           count(*) FILTER (lower(no_cache) IN ('1', 'true')) AS uncached_requests,
           coalesce(sum(reply_rows), 0)::BIGINT AS rows_served
    FROM ({REQUEST_OUTCOMES})
    JOIN (SELECT DISTINCT request_id, requested_at, no_cache FROM api_requests) USING (request_id)
    WHERE status <> 'other' GROUP BY ALL"""
