"""DuckDB SQL for the reports."""

from reviewmill.plans.inputs_sql import BY_CUSTOMER, BY_PRODUCT, STRICT
from reviewmill.plans.tables_sql import PRODUCT_MONTH_TRENDS, PRODUCT_REVIEW_STATS

_REVIEW_COUNT_AGGS = """
    count(*) AS review_count, count(*) FILTER (verified_purchase) AS verified_count,
    count(*) FILTER (star_rating IN (1, 2)) AS low_count,
    count(*) FILTER (star_rating IN (4, 5)) AS high_count"""

REVIEW_VOLUME_ROLLUP = f"""
    SELECT grain,
           CASE WHEN grain <> 'all' THEN date_trunc(grain, review_date)::DATE END AS period_start,
           {_REVIEW_COUNT_AGGS}, count(DISTINCT customer_id) AS customers,
           count(DISTINCT product_id) AS products, avg(star_rating) AS avg_rating
    FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM ({STRICT}))
    GROUP BY ALL"""

PRODUCT_SCORECARD = f"""
    SELECT product_id, count(*) AS review_count,
           {", ".join(f"count(*) FILTER (star_rating = {n}) AS stars_{n}" for n in range(1, 6))},
           count(*) FILTER (star_rating NOT BETWEEN 1 AND 5) AS stars_other,
           count(*) FILTER (verified_purchase) AS verified_count, avg(star_rating) AS avg_rating,
           count(DISTINCT customer_id) AS reviewers, min(review_date) AS first_date,
           max(review_date) AS last_date,
           first(review_date ORDER BY that_day DESC, review_date) AS peak_date
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, review_date) AS that_day
          FROM ({BY_PRODUCT}))
    GROUP BY ALL"""

CUSTOMER_SCORECARD = f"""
    WITH runs AS (
        SELECT *, review_date - (dense_rank() OVER (PARTITION BY customer_id
                                                    ORDER BY review_date))::INTEGER AS run
        FROM ({BY_CUSTOMER}))
    SELECT customer_id, {_REVIEW_COUNT_AGGS}, avg(star_rating) AS avg_rating,
           count(DISTINCT product_id) AS products, count(DISTINCT review_date) AS active_days,
           min(review_date) AS first_date, max(review_date) AS last_date,
           max(streak) AS longest_streak
    FROM runs JOIN (SELECT customer_id, run, count(DISTINCT review_date) AS streak
                    FROM runs GROUP BY ALL) USING (customer_id, run)
    GROUP BY ALL"""

PRODUCT_MONTH_GROWTH = f"""
    WITH months AS (
        SELECT *, year * 12 + month AS n FROM ({PRODUCT_MONTH_TRENDS}) WHERE year IS NOT NULL)
    SELECT m.product_id, m.year, m.month, m.monthly_review_count,
           coalesce(p.monthly_review_count, 0) AS previous_count,
           (m.monthly_review_count - p.monthly_review_count) / p.monthly_review_count AS growth,
           (sum(m.monthly_review_count) OVER (PARTITION BY m.product_id ORDER BY m.n))::BIGINT
               AS running_total,
           m.monthly_review_count / sum(m.monthly_review_count) OVER (PARTITION BY m.n)
               AS month_share
    FROM months m LEFT JOIN months p ON p.product_id = m.product_id AND p.n = m.n - 1"""

LOW_RATING_BURSTS = f"""
    WITH low AS (SELECT * FROM ({STRICT}) WHERE star_rating IN (1, 2))
    SELECT * FROM (
        SELECT product_id, review_date, count(*) AS low_count,
               (SELECT count(*) FROM low p WHERE p.product_id = d.product_id
                   AND p.review_date BETWEEN d.review_date - 28 AND d.review_date - 1)
                   AS prior_count,
               count(DISTINCT customer_id) AS raters,
               count(*) FILTER (NOT verified_purchase) AS unverified_count
        FROM low d GROUP BY product_id, review_date)
    WHERE low_count >= 3 AND 28 * low_count > 3 * prior_count"""

PRODUCT_DOCUMENTS = f"""
    SELECT product_id, coalesce(total_reviews, 0) AS total_reviews, avg_rating,
           coalesce(months, []) AS months, coalesce(reviews[:5], []) AS newest_reviews
    FROM ({PRODUCT_REVIEW_STATS})
    JOIN (SELECT product_id, list(struct_pack(year, month, monthly_review_count)
                                  ORDER BY year NULLS FIRST, month) AS months
          FROM ({PRODUCT_MONTH_TRENDS}) GROUP BY ALL) USING (product_id)
    FULL JOIN (SELECT product_id,
                      list(struct_pack(review_id, review_date, star_rating, review_body)
                           ORDER BY review_date DESC, review_id DESC, star_rating) AS reviews
               FROM ({BY_PRODUCT}) GROUP BY ALL) USING (product_id)"""
