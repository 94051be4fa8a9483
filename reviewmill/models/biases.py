"""Baseline rating model: global mean plus product bias plus customer bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from reviewmill.functions.values import STARS
from reviewmill.graph.links import CUSTOMER, PRODUCT
from reviewmill.graph.propagation import run_alternating_updates
from reviewmill.scale.joins import HotKeys
from reviewmill.scale.scratch import materialize

# Regularization: shrinks each bias toward zero, equivalent to adding this many zero-residual ratings.
SHRINKAGE = 5
ITERATIONS = 10


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return the reviews rated from one to five stars."""
    return reviews.filter(col("star_rating").isin(*STARS))


class BiasModel:
    """Product and customer biases fitted by alternating least squares, weighting all ``ratings`` rows equally."""

    def __init__(self, ratings: DataFrame, iterations: int = ITERATIONS):
        pairs = ratings.groupBy(CUSTOMER, PRODUCT)
        self._links = materialize(
            pairs.agg(count("*").alias("ratings"), F.sum("star_rating").alias("stars"))
        )
        mean = self._links.agg(F.sum("stars") / F.sum("ratings")).first()[0]
        self.mean: float = sum(STARS) / len(STARS) if mean is None else mean

        residual_sum = F.sum(col("stars") - col("ratings") * (self.mean + col("value")))
        initial_biases = (
            self._links.select(CUSTOMER).distinct().withColumn("value", lit(0.0))
        )
        bias = residual_sum / (F.sum("ratings") + SHRINKAGE)
        self._products, self._customers = run_alternating_updates(
            self._links, initial_biases, bias, iterations
        )

    def adjusted_ratings(self) -> DataFrame:
        """Return each product's review count, raw mean rating and rating adjusted for customer bias."""
        product_stats = self._links.groupBy(PRODUCT).agg(
            F.sum("ratings").alias("review_count"),
            (F.sum("stars") / F.sum("ratings")).alias("avg_rating"),
        )
        adjusted = self._products.select(
            PRODUCT, (self.mean + col("value")).alias("adjusted_rating")
        )
        return product_stats.join(adjusted, PRODUCT)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` clipped to the rating scale. Unseen ids get a bias of zero."""
        scored = df.withColumn("predicted_rating", lit(self.mean))
        for join_key, biases in (
            (PRODUCT, self._products),
            (CUSTOMER, self._customers),
        ):
            joined = HotKeys.measure(df, [join_key]).join(
                scored, biases, spread=df.columns, how="left"
            )
            prediction = col("predicted_rating") + coalesce("value", lit(0.0))
            scored = joined.select(*df.columns, prediction.alias("predicted_rating"))
        clipped = least(greatest("predicted_rating", lit(min(STARS))), lit(max(STARS)))
        return scored.withColumn("predicted_rating", clipped)
