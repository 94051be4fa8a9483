"""DuckDB SQL for the table contents and sizes produced by end-to-end ETL runs."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans import tables_sql as tables
from reviewmill.plans.deliveries_sql import READ_REVIEW_FILES

_COUNTER_TABLES = {
    "product": "product_review_counts_by_date",
    "verified": "customer_verified_review_counts_by_date",
    "hater": "customer_haters_by_date",
    "backer": "customer_backers_by_date",
}
_TABLES_BEFORE_RESTART = [
    "product_reviews",
    "customer_reviews",
    "monthly_product_trends",
    "reviews_by_product",
]
_ALL_TABLES = [
    *_TABLES_BEFORE_RESTART,
    "reviews_by_customer",
    *_COUNTER_TABLES.values(),
]
_REVIEW_TABLES = f"""
    SELECT 'reviews_by_product' AS table_name, * FROM ({sql.by_product("FROM clean", "load_seq")})
    UNION ALL BY NAME
    SELECT 'reviews_by_customer' AS table_name, * FROM ({sql.by_customer("FROM clean", "load_seq")})"""


def _table_sizes_per_load(source: str) -> str:
    """Build SQL for the sizes of all nine tables after load 0 and each other ``load_seq`` in ``source``."""
    return f"""
        WITH raw AS (SELECT * FROM {source}),
        loads AS (SELECT load_seq FROM raw UNION SELECT 0),
        clean AS ({sql.strict_rows("raw", "load_seq")}),
        lenient AS ({sql.lenient_rows("raw", "load_seq")}),
        so_far AS (
            SELECT loads.load_seq, clean.* RENAME (load_seq AS came_with),
                   max(clean.load_seq) OVER (PARTITION BY loads.load_seq, review_date) AS latest
            FROM loads JOIN clean ON clean.load_seq <= loads.load_seq),
        kept(load_seq, table_name, lookup_key, reviews) AS (
            SELECT load_seq, 'product_reviews', product_id, count(*) FROM lenient GROUP BY ALL
            UNION ALL
            SELECT load_seq, 'customer_reviews', customer_id::VARCHAR, count(*)
            FROM lenient GROUP BY ALL
            UNION ALL
            SELECT load_seq, 'monthly_product_trends', product_id, count(*)
            FROM lenient GROUP BY load_seq, product_id, year(review_date), month(review_date)
            UNION ALL
            SELECT load_seq, 'reviews_by_product', product_id, 1
            FROM so_far GROUP BY load_seq, product_id, star_rating, review_id
            UNION ALL
            SELECT load_seq, 'reviews_by_customer', customer_id::VARCHAR, 1
            FROM so_far WHERE customer_id IS NOT NULL
            GROUP BY load_seq, customer_id, review_date, review_id
            UNION ALL
            SELECT load_seq, (MAP {_COUNTER_TABLES})[counter], review_date::VARCHAR, review_count
            FROM ({sql.all_counters("SELECT * FROM so_far WHERE came_with = latest", "load_seq")}))
        SELECT load_seq, table_name, count(reviews) AS row_count,
               coalesce(sum(reviews), 0)::BIGINT AS review_total,
               count(DISTINCT lookup_key) AS lookup_keys
        FROM (SELECT load_seq, unnest({_ALL_TABLES}) AS table_name FROM loads)
        LEFT JOIN kept USING (load_seq, table_name) GROUP BY ALL"""


SUMMARY_COLLECTIONS_JOB = f"""
    SELECT table_name, product_id, customer_id, year, month,
           coalesce(total_reviews, verified_review_count, monthly_review_count) AS review_count,
           avg_rating
    FROM (SELECT 'product_reviews' AS table_name, * FROM ({tables.PRODUCT_REVIEW_STATS})
          UNION ALL BY NAME
          SELECT 'customer_reviews' AS table_name, * FROM ({tables.CUSTOMER_VERIFIED_TOTALS})
          UNION ALL BY NAME
          SELECT 'monthly_product_trends' AS table_name, * FROM ({tables.PRODUCT_MONTH_TRENDS}))"""

SERVING_TABLES_JOB = f"""
    SELECT table_name, product_id, customer_id, review_date, star_rating, review_id, review_body,
           verified_purchase, review_count
    FROM (SELECT 'reviews_by_product' AS table_name, * FROM ({tables.REVIEWS_BY_PRODUCT})
          UNION ALL BY NAME
          SELECT 'reviews_by_customer' AS table_name, * FROM ({tables.REVIEWS_BY_CUSTOMER})
          UNION ALL BY NAME
          SELECT (MAP {_COUNTER_TABLES})[counter] AS table_name, *
          FROM ({sql.all_counters(sql.STRICT)}))"""

FULL_ETL_RUN = f"""
    SELECT * EXCLUDE (load_seq)
    FROM ({_table_sizes_per_load(f"(SELECT *, 0 AS load_seq FROM ({READ_REVIEW_FILES}))")})"""

FULL_ETL_RESTART = f"""
    WITH finished AS (
        SELECT * EXCLUDE (load_seq)
        FROM ({_table_sizes_per_load("(SELECT *, 0 AS load_seq FROM raw_reviews)")}))
    SELECT 'finished' AS phase, * FROM finished
    UNION ALL SELECT 'stopped', * FROM finished WHERE table_name IN {_TABLES_BEFORE_RESTART}
    UNION ALL
    SELECT 'stopped', table_name, 0, 0, 0 FROM finished WHERE table_name NOT IN {_TABLES_BEFORE_RESTART}"""

FULL_ETL_RELOAD = _table_sizes_per_load(sql.WITH_RELOADS)


def _all_table_rows(source: str) -> str:
    """Build SQL for the rows of all nine tables after applying every load in ``source``."""
    return f"""
        WITH raw AS (SELECT * FROM {source}),
        clean AS ({sql.strict_rows("raw", "load_seq")}),
        lenient AS (FROM ({sql.lenient_rows("raw", "load_seq")}) WHERE load_seq = (SELECT max(load_seq) FROM raw)),
        latest AS (FROM clean QUALIFY load_seq = max(load_seq) OVER (PARTITION BY review_date))
        SELECT table_name, product_id, customer_id, review_date, star_rating, review_id, year, month,
               review_body, verified_purchase, review_count, avg_rating
        FROM (SELECT 'product_reviews' AS table_name, product_id, count(*) AS review_count,
                     avg(star_rating) AS avg_rating
              FROM lenient GROUP BY ALL
              UNION ALL BY NAME
              SELECT 'customer_reviews' AS table_name, customer_id, count(*) AS review_count
              FROM lenient GROUP BY ALL
              UNION ALL BY NAME
              SELECT 'monthly_product_trends' AS table_name, product_id, year(review_date)::INTEGER AS year,
                     month(review_date)::INTEGER AS month, count(*) AS review_count
              FROM lenient GROUP BY ALL
              UNION ALL BY NAME {_REVIEW_TABLES}
              UNION ALL BY NAME
              SELECT (MAP {_COUNTER_TABLES})[counter] AS table_name, * FROM ({sql.all_counters("FROM latest")}))"""


PUBLISH_TABLES_JOB = _all_table_rows(sql.WITH_RELOADS)

ERASE_CUSTOMERS_JOB = _all_table_rows(
    f"""(SELECT *, 0 AS load_seq FROM raw_reviews
         WHERE ({sql.parse_integer(sql.trim_whitespace("customer_id"))}) IS DISTINCT FROM 10000008)"""
)

DELETE_WITHDRAWN_JOB = f"""
    WITH clean AS ({sql.strict_rows(sql.WITH_RELOADS, "load_seq")}),
    exported_days AS (SELECT DISTINCT load_seq, review_date FROM clean)
    SELECT table_name, review_id, product_id, star_rating, customer_id, review_date, review_body,
           verified_purchase, load_seq
    FROM ({_REVIEW_TABLES}) own
    WHERE NOT EXISTS (
        FROM exported_days later
        WHERE later.review_date = own.review_date AND later.load_seq > own.load_seq
          AND NOT EXISTS (FROM review_reloads sent
                          WHERE sent.load_seq = later.load_seq AND sent.review_id = own.review_id))"""
