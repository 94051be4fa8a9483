"""DuckDB SQL for bias-adjusted ratings, the only model whose output is fully determined by its definition."""

from reviewmill.plans.inputs_sql import BY_CUSTOMER

_BIAS_ITERATIONS = "".join(
    f""",
    products_{n} AS (
        SELECT product_id, sum(star_rating - mean - bias) / (count(*) + 5) AS bias
        FROM rated JOIN customers_{n - 1} USING (customer_id) GROUP BY ALL),
    customers_{n} AS (
        SELECT customer_id, sum(star_rating - mean - bias) / (count(*) + 5) AS bias
        FROM rated JOIN products_{n} USING (product_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

BIAS_ADJUSTED_RATINGS = f"""
    WITH rated AS MATERIALIZED (
        SELECT customer_id, product_id, star_rating, avg(star_rating) OVER () AS mean
        FROM ({BY_CUSTOMER}) WHERE star_rating BETWEEN 1 AND 5),
    customers_0 AS (SELECT DISTINCT customer_id, 0::DOUBLE AS bias FROM rated)
    {_BIAS_ITERATIONS}
    SELECT product_id, count(*) AS review_count, avg(star_rating) AS avg_rating,
           max(mean + bias) AS adjusted_rating
    FROM rated JOIN products_10 USING (product_id) GROUP BY ALL"""
