"""DuckDB SQL for the graph queries that do not need to iterate until convergence."""

from reviewmill.plans.inputs_sql import STRICT

_RANK_ITERATIONS = "".join(
    f""",
    products_{n} AS (
        SELECT product_id, count(*) AS links, 0.15 + 0.85 * sum(score / links) AS score
        FROM backed JOIN customers_{n - 1} USING (customer_id) GROUP BY ALL),
    customers_{n} AS (
        SELECT customer_id, count(*) AS links, 0.15 + 0.85 * sum(score / links) AS score
        FROM backed JOIN products_{n} USING (product_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

BACKER_PRODUCT_RANK = f"""
    WITH backed AS MATERIALIZED (
        SELECT DISTINCT customer_id, product_id FROM ({STRICT})
        WHERE customer_id IS NOT NULL AND star_rating IN (4, 5)),
    customers_0 AS (
        SELECT customer_id, count(*) AS links, 1::DOUBLE AS score FROM backed GROUP BY ALL)
    {_RANK_ITERATIONS}
    SELECT product_id, links AS backers, score FROM products_10"""

COORDINATED_RATERS = f"""
    WITH visits AS (
        SELECT DISTINCT customer_id, product_id, review_date,
               CASE WHEN star_rating < 3 THEN 'low' ELSE 'high' END AS side
        FROM ({STRICT}) WHERE star_rating IN (1, 2, 4, 5))
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, side,
           count(DISTINCT product_id) AS shared_products, min(review_date) AS first_date,
           max(review_date) AS last_date
    FROM visits a JOIN visits b USING (product_id, review_date, side)
    WHERE a.customer_id < b.customer_id GROUP BY ALL HAVING shared_products >= 3"""
