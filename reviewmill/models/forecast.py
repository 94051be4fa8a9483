"""Forecast each product's review count for a target month.

The forecast is an exponentially smoothed level, multiplied by a scale factor, minus a small deduction.
The deduction accounts for most products being reviewed intermittently, so their most likely count is
below the mean. All products share the three parameters, tuned by backtesting on the preceding month.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from reviewmill.functions.dates import month_index
from reviewmill.scale.scratch import materialize

# Candidate decay factors: each month's weight as a percentage of the following month's weight.
SMOOTHING_FACTORS = (60, 30, 0)
SCALES = (1.0, 0.9, 0.8, 1.1)
DEDUCTIONS = (0.0, 0.25, 0.5)


class _ForecastRule(NamedTuple):
    memory: int
    scale: float
    deduction: float

    def forecast(self, months_back: int) -> Column:
        return expr(
            f"greatest(0D, level_{self.memory}_{months_back} * {self.scale}D - {self.deduction}D)"
        )


def forecast_month(trends: DataFrame, year: int, month: int) -> DataFrame:
    """Return the ``forecast``, previous month's count and actual count for each product with earlier reviews.

    The forecast uses only months before the target; the actual count is included for evaluation.
    """
    lag = month_index(lit(year), lit(month)) - month_index(col("year"), col("month"))
    levels = (
        _smoothed_level(decay_pct, months_back)
        for decay_pct in SMOOTHING_FACTORS
        for months_back in (0, 1)
    )
    products = (
        trends.withColumn("age", lag)
        .groupBy("product_id")
        .agg(
            F.max("age").alias("first_age"),
            _count_at_lag(1).alias("last_count"),
            _count_at_lag(0).alias("actual_count"),
            *levels,
        )
    )
    with_history = materialize(products.filter(col("first_age") > 0))

    rules = [
        _ForecastRule(*params)
        for params in product(SMOOTHING_FACTORS, SCALES, DEDUCTIONS)
    ]
    error_exprs = (F.sum(F.abs(rule.forecast(1) - col("last_count"))) for rule in rules)
    errors = dict(
        zip(rules, with_history.filter(col("first_age") > 1).agg(*error_exprs).first())
    )
    best_rule = min(rules, key=lambda rule: round(errors[rule] or 0, 6))
    return with_history.select(
        "product_id",
        "last_count",
        "actual_count",
        best_rule.forecast(0).alias("forecast"),
    )


def _count_at_lag(lag: int) -> Column:
    return F.sum(when(col("age") == lag, col("monthly_review_count")).otherwise(0))


def _smoothed_level(decay_pct: int, months_back: int) -> Column:
    """Return the exponentially smoothed count over months more than ``months_back`` before the target."""
    steps = col("age") - months_back - 1
    weight = when(
        steps >= 0, (1 - decay_pct / 100) * F.pow(decay_pct / 100, steps)
    ).otherwise(0.0)
    return F.sum(weight * col("monthly_review_count")).alias(
        f"level_{decay_pct}_{months_back}"
    )
