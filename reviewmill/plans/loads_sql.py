"""DuckDB SQL for the queries on incremental updates and reloads."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans.inputs_sql import REVIEW_COLUMNS_SQL

_ALL_LOADS = sql.strict_rows(sql.WITH_UPDATES, "load_seq")
_REVIEW_PRECEDENCE = (
    "review_date, product_id, customer_id, star_rating, review_body, verified_purchase"
)
_REVIEW_PER_LOAD = sql.deduplicate(
    _ALL_LOADS, "review_id, load_seq", _REVIEW_PRECEDENCE
)
_COUNTERS_PER_LOAD = sql.all_counters(
    sql.strict_rows(sql.WITH_RELOADS, "load_seq"), "load_seq"
)

UPSERT_REVIEWS = f"""
    SELECT * EXCLUDE (load_seq), load_seq FROM ({sql.by_product(_ALL_LOADS, first="load_seq")})"""

UPSERT_CUSTOMER_REVIEWS = f"""
    SELECT * EXCLUDE (load_seq), load_seq FROM ({sql.by_customer(_ALL_LOADS, first="load_seq")})"""

CURRENT_REVIEWS = f"""
    SELECT {REVIEW_COLUMNS_SQL}, load_seq
    FROM ({sql.deduplicate(_ALL_LOADS, "review_id", f"load_seq, {_REVIEW_PRECEDENCE}")})"""

RELOAD_DAILY_COUNTERS = f"""
    SELECT * FROM ({_COUNTERS_PER_LOAD})
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY review_date)"""

REFRESH_PRODUCT_STATS = f"""
    WITH versions AS ({_REVIEW_PER_LOAD}),
    loads AS (SELECT DISTINCT load_seq FROM versions),
    states AS (
        SELECT loads.load_seq, product_id, star_rating, verified_purchase
        FROM loads JOIN versions ON versions.load_seq <= loads.load_seq
        QUALIFY versions.load_seq
            = max(versions.load_seq) OVER (PARTITION BY loads.load_seq, review_id)),
    figures AS (
        SELECT load_seq, product_id, count(star_rating) AS total_reviews,
               coalesce(sum(star_rating), 0) AS stars, avg(star_rating) AS avg_rating
        FROM (SELECT DISTINCT loads.load_seq, product_id
              FROM loads JOIN versions ON versions.load_seq <= loads.load_seq)
        LEFT JOIN (SELECT * FROM states WHERE verified_purchase) USING (load_seq, product_id)
        GROUP BY ALL)
    SELECT load_seq, product_id, total_reviews, avg_rating FROM figures
    WINDOW by_load AS (PARTITION BY product_id ORDER BY load_seq)
    QUALIFY total_reviews <> lag(total_reviews, 1, 0) OVER by_load
         OR stars <> lag(stars, 1, 0) OVER by_load"""

STALE_COUNTER_ROWS = f"""
    SELECT old.counter, old.review_date, old.product_id, old.customer_id,
           old.review_count AS stale_count, max(old.load_seq) AS last_load_seq,
           coalesce(new.review_count, 0) AS current_count
    FROM ({_COUNTERS_PER_LOAD}) old LEFT JOIN ({RELOAD_DAILY_COUNTERS}) new
      ON old.counter = new.counter AND old.review_date = new.review_date
     AND old.product_id IS NOT DISTINCT FROM new.product_id
     AND old.customer_id IS NOT DISTINCT FROM new.customer_id
    WHERE old.review_count IS DISTINCT FROM new.review_count GROUP BY ALL"""

WITHDRAWN_REVIEWS = f"""
    WITH exported AS (
        SELECT *, max(load_seq) OVER (PARTITION BY review_date) AS latest_load_seq
        FROM ({sql.strict_rows(sql.WITH_RELOADS, "load_seq")}))
    SELECT review_date, review_id, load_seq AS last_load_seq, product_id, customer_id, star_rating,
           latest_load_seq
    FROM exported own
    WHERE NOT EXISTS (FROM review_reloads sent
                      WHERE sent.review_id = own.review_id AND sent.load_seq >= own.latest_load_seq)
      AND NOT EXISTS (FROM exported later WHERE later.review_id = own.review_id AND later.load_seq > own.load_seq)
      AND load_seq < latest_load_seq
    QUALIFY row_number() OVER (
        PARTITION BY review_date, review_id
        ORDER BY load_seq DESC, product_id DESC, customer_id DESC NULLS LAST, star_rating DESC) = 1"""

STALE_REVIEW_ROWS = f"""
    WITH kept AS (
        SELECT 'reviews_by_product' AS table_name, * FROM ({UPSERT_REVIEWS})
        UNION ALL BY NAME
        SELECT 'reviews_by_customer' AS table_name, * FROM ({UPSERT_CUSTOMER_REVIEWS}))
    SELECT table_name, review_id, k.product_id, k.star_rating, k.customer_id, k.review_date,
           k.load_seq, c.load_seq AS current_load_seq
    FROM kept k JOIN ({CURRENT_REVIEWS}) c USING (review_id)
    WHERE CASE table_name
          WHEN 'reviews_by_product'
          THEN k.product_id <> c.product_id OR k.star_rating <> c.star_rating
          ELSE k.customer_id IS DISTINCT FROM c.customer_id OR k.review_date <> c.review_date END"""

_PRODUCT_KEY = "product_id, star_rating, review_id"
_PRODUCT_VALUES = "review_date, customer_id, review_body, verified_purchase"

LOAD_CHANGE_SUMMARY = f"""
    WITH received AS (
        SELECT load_seq, count(*) AS raw_rows, count(*) FILTER (NOT is_strict) AS rejected_rows,
               count(*) FILTER (is_strict)
                   - count(DISTINCT (product_id, stars, review_id)) FILTER (is_strict)
                   AS superseded_rows,
               count(*) FILTER (is_strict AND dated <= received_at::DATE - 2) AS late_rows
        FROM ({sql.validated_rows("review_updates")}) GROUP BY ALL),
    outcomes AS (
        SELECT load_seq,
               CASE WHEN row_number() OVER by_load = 1 THEN 'inserted'
                    WHEN ({REVIEW_COLUMNS_SQL}) IS DISTINCT FROM lag(({REVIEW_COLUMNS_SQL})) OVER by_load THEN 'updated'
                    ELSE 'unchanged' END AS outcome
        FROM ({sql.deduplicate(_ALL_LOADS, f"{_PRODUCT_KEY}, load_seq", _PRODUCT_VALUES)})
        WINDOW by_load AS (PARTITION BY {_PRODUCT_KEY} ORDER BY load_seq))
    SELECT load_seq, raw_rows, rejected_rows, superseded_rows,
           count(*) FILTER (outcome = 'inserted') AS inserted_rows,
           count(*) FILTER (outcome = 'updated') AS updated_rows,
           count(*) FILTER (outcome = 'unchanged') AS unchanged_rows, late_rows
    FROM received LEFT JOIN outcomes USING (load_seq) GROUP BY ALL"""

REVIEW_VERSION_HISTORY = f"""
    SELECT {REVIEW_COLUMNS_SQL}, (row_number() OVER by_load)::INTEGER AS version_no, load_seq AS from_load,
           lead(load_seq) OVER by_load AS to_load
    FROM (SELECT * FROM ({_REVIEW_PER_LOAD})
          QUALIFY ({REVIEW_COLUMNS_SQL}) IS DISTINCT FROM
                  lag(({REVIEW_COLUMNS_SQL})) OVER (PARTITION BY review_id ORDER BY load_seq))
    WINDOW by_load AS (PARTITION BY review_id ORDER BY load_seq)"""
