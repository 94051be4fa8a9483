"""DuckDB SQL for the rankings with their default parameters."""

from reviewmill.plans.inputs_sql import COUNTER_RULES, IN_PERIOD, STRICT, daily_counts
from reviewmill.plans.rankings import DAY, LIMIT_EACH_DAY


def _top_for_day(counter: str) -> str:
    id_column, _ = COUNTER_RULES[counter]
    return f"""
        SELECT *, (row_number() OVER (ORDER BY review_count DESC, {id_column}))::INTEGER AS place
        FROM ({daily_counts(STRICT, counter)}) WHERE review_date = '{DAY}' QUALIFY place <= 10"""


def _top_per_period(counter: str) -> str:
    id_column, condition = COUNTER_RULES[counter]
    return f"""
        SELECT period_id,
               (row_number() OVER (PARTITION BY period_id
                                   ORDER BY count(*) DESC, {id_column}))::INTEGER AS place,
               {id_column}, count(*) AS review_count
        FROM ({STRICT}) JOIN report_periods ON {IN_PERIOD} WHERE {condition}
        GROUP BY period_id, row_limit, {id_column} QUALIFY place <= coalesce(row_limit, 10)"""


TOP_PRODUCTS_DAY = _top_for_day("product")
TOP_VERIFIED_CUSTOMERS_DAY = _top_for_day("verified")
TOP_HATERS_DAY = _top_for_day("hater")
TOP_BACKERS_DAY = _top_for_day("backer")

TOP_PRODUCTS_PERIOD = _top_per_period("product")
TOP_VERIFIED_CUSTOMERS_PERIOD = _top_per_period("verified")
TOP_HATERS_PERIOD = _top_per_period("hater")
TOP_BACKERS_PERIOD = _top_per_period("backer")

PERIOD_PRODUCT_COUNTS = f"""
    SELECT period_id, product_id, count(*) AS review_count,
           count(DISTINCT review_date) AS active_days
    FROM ({STRICT}) JOIN report_periods ON {IN_PERIOD} GROUP BY ALL"""

TOP_PRODUCTS_EACH_DAY = f"""
    SELECT review_date,
           (row_number() OVER (PARTITION BY review_date
                               ORDER BY review_count DESC, product_id))::INTEGER AS place,
           product_id, review_count
    FROM ({daily_counts(STRICT, "product")}) QUALIFY place <= {LIMIT_EACH_DAY}"""

ROLLING_TOP_PRODUCTS = f"""
    WITH leaders AS (
        SELECT window_end,
               (row_number() OVER (PARTITION BY window_end
                                   ORDER BY count(*) DESC, product_id))::INTEGER AS place,
               product_id, count(*) AS review_count
        FROM (SELECT product_id, review_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end
              FROM ({STRICT}))
        GROUP BY window_end, product_id QUALIFY place <= 10)
    SELECT today.*, earlier.place AS previous_place
    FROM leaders today LEFT JOIN leaders earlier
      ON earlier.product_id = today.product_id AND earlier.window_end = today.window_end - 1"""
