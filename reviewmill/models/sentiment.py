"""Classify review text as low- or high-rated using naive Bayes with feature hashing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    lit,
    log,
    pmod,
    when,
)

from reviewmill.functions.text import words
from reviewmill.functions.values import is_high, is_low
from reviewmill.scale.scratch import materialize

# Hashing words into a fixed number of buckets bounds the size of the broadcast model.
NUM_HASH_BUCKETS = 2**20
# Additive smoothing count per bucket, split between the classes so that it favours neither.
SMOOTHING_PSEUDOCOUNT = 20
# Weights are fixed-point integers, so a text's score does not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def select_labelled_texts(reviews: DataFrame) -> DataFrame:
    """Return low- and high-rated reviews with a non-null body, labelled with ``is_low``."""
    return reviews.filter(
        col("review_body").isNotNull() & (is_low() | is_high())
    ).withColumn("is_low", is_low())


class SentimentModel:
    """Naive Bayes classifier trained in one pass over the output of ``select_labelled_texts``.

    Class priors are uniform, so the model is not biased against the minority class of low-rated reviews.
    """

    def __init__(self, training: DataFrame):
        by_bucket = _explode_word_indices(training, ["is_low"]).dropna().groupBy("slot")
        class_counts = count_if("is_low").alias("low"), count_if(~col("is_low")).alias(
            "high"
        )
        counts = materialize(by_bucket.agg(*class_counts))
        low_total, high_total = (
            (total or 0) + 1
            for total in counts.agg(F.sum("low"), F.sum("high")).first()
        )
        smoothing = SMOOTHING_PSEUDOCOUNT / (low_total + high_total)
        log_odds = log(
            (col("low") / low_total + smoothing)
            / (col("high") / high_total + smoothing)
        )
        self._weights = counts.select(
            "slot", F.round(log_odds * _WEIGHT_SCALE).cast("bigint").alias("weight")
        )

    def score(self, texts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with a ``low_score`` from 0 to 1 and a ``predicted_low`` flag.

        The ``keep`` columns must uniquely identify a row. A text with no known words scores 0.5.
        """
        weighted = _explode_word_indices(texts, keep).join(
            broadcast(self._weights), "slot", "left"
        )
        log_odds = coalesce(F.sum("weight"), lit(0)) / _WEIGHT_SCALE
        scores = weighted.groupBy(*keep).agg(
            (1 / (1 + exp(-log_odds))).alias("low_score")
        )
        return scores.withColumn("predicted_low", col("low_score") >= 0.5)


def _explode_word_indices(texts: DataFrame, keep: Sequence[str]) -> DataFrame:
    word = col("word")
    bucket = when(word.isNotNull(), pmod(F.hash(word), lit(NUM_HASH_BUCKETS)))
    return texts.select(*keep, explode_outer(words()).alias("word")).select(
        *keep, bucket.alias("slot")
    )
