"""DuckDB SQL for the queries on the request log."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans.inputs_sql import (
    BY_CUSTOMER,
    BY_PRODUCT,
    REVIEW_COLUMNS_SQL,
    STRICT,
)

_REQUESTS = f"""
    SELECT *,
           CASE WHEN route = 'product' THEN product_id IS NOT NULL
                WHEN route = 'product_star' THEN product_id IS NOT NULL AND star_rating IS NOT NULL
                WHEN route = 'customer' THEN customer_id IS NOT NULL
                WHEN counter IS NOT NULL
                THEN review_date IS NOT NULL AND coalesce(row_limit, 0) >= 1 END AS is_valid
    FROM (SELECT DISTINCT request_id, requested_at, route, nullif(product_id, '') AS product_id,
                 coalesce(lower(no_cache) IN ('1', 'true'), false) AS uncached,
                 {sql.parse_integer("star_rating")} AS star_rating,
                 {sql.parse_integer("customer_id")} AS customer_id,
                 {sql.iso_date("review_date")} AS review_date,
                 {sql.parse_integer("coalesce(row_limit, '10')")} AS row_limit,
                 CASE route WHEN 'most_reviewed' THEN 'product'
                            WHEN 'most_productive' THEN 'verified'
                            WHEN 'most_haters' THEN 'hater'
                            WHEN 'most_backers' THEN 'backer' END AS counter
          FROM api_requests)"""

REQUEST_OUTCOMES = f"""
    WITH by_product AS ({BY_PRODUCT}), by_customer AS ({BY_CUSTOMER}),
    counters AS ({sql.all_counters(STRICT)}),
    replies AS (
        SELECT *, CASE
            WHEN is_valid IS NOT true THEN NULL
            WHEN route = 'product'
            THEN (SELECT count(*) FROM by_product t WHERE t.product_id = r.product_id)
            WHEN route = 'product_star'
            THEN (SELECT count(*) FROM by_product t
                  WHERE t.product_id = r.product_id AND t.star_rating = r.star_rating)
            WHEN route = 'customer'
            THEN (SELECT count(*) FROM by_customer t WHERE t.customer_id = r.customer_id)
            ELSE least(row_limit, (SELECT count(*) FROM counters t
                                   WHERE t.counter = r.counter AND t.review_date = r.review_date))
            END AS reply_rows
        FROM ({_REQUESTS}) r)
    SELECT request_id, route,
           CASE WHEN is_valid IS NULL THEN 'other' WHEN NOT is_valid THEN 'invalid'
                WHEN reply_rows = 0 THEN 'empty' ELSE 'ok' END AS status, reply_rows
    FROM replies"""

_LOOKUPS = (
    ("product", "product_id", BY_PRODUCT, "star_rating"),
    ("product_star", "product_id, star_rating", BY_PRODUCT, "star_rating"),
    ("customer", "customer_id", BY_CUSTOMER, "review_date DESC"),
)

ANSWER_REVIEW_REQUESTS = " UNION ALL ".join(f"""
    SELECT route, concat_ws('/', {key}) AS asked,
           row_number() OVER (PARTITION BY {key} ORDER BY {order}, review_id DESC) AS row_no,
           request_count, {REVIEW_COLUMNS_SQL}
    FROM (SELECT route, {key}, count(*) AS request_count
          FROM ({_REQUESTS}) WHERE route = '{route}' AND is_valid GROUP BY ALL)
    JOIN ({table}) USING ({key})""" for route, key, table, order in _LOOKUPS)

ANSWER_RANKING_REQUESTS = f"""
    SELECT route, review_date, row_limit,
           (row_number() OVER (PARTITION BY route, review_date, row_limit
                               ORDER BY review_count DESC, product_id, customer_id))::INTEGER
               AS place,
           request_count, product_id, customer_id, review_count
    FROM (SELECT route, counter, review_date, row_limit, count(*) AS request_count
          FROM ({_REQUESTS}) WHERE is_valid GROUP BY ALL)
    JOIN ({sql.all_counters(STRICT)}) USING (counter, review_date)
    QUALIFY place <= row_limit"""

REPEATED_REQUESTS = f"""
    SELECT route, count(*) AS valid_requests, count(*) FILTER (uncached) AS uncached_requests,
           count(*) FILTER (NOT uncached AND requested_at < previous + INTERVAL 300 SECONDS)
               AS repeated_requests,
           repeated_requests / valid_requests AS repeated_share
    FROM (SELECT *, lag(requested_at) OVER (
                        PARTITION BY route, uncached,
                                     CASE WHEN route LIKE 'product%' THEN product_id END,
                                     CASE WHEN route = 'product_star' THEN star_rating END,
                                     CASE WHEN route = 'customer' THEN customer_id END,
                                     CASE WHEN counter IS NOT NULL THEN (review_date, row_limit) END
                        ORDER BY requested_at) AS previous
          FROM ({_REQUESTS}) WHERE is_valid)
    GROUP BY route"""
