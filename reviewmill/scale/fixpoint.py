"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from reviewmill.scale.scratch import ScratchDir


def iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], metric: Column
) -> DataFrame:
    """Apply ``step`` until ``metric`` is unchanged between iterations.

    ``metric`` must be an aggregate that changes whenever the data does. Each iteration is checkpointed
    to the shared scratch directory, and the metric is observed during the write. This keeps query
    plans short and limits recomputation after an executor failure to one iteration.
    """
    scratch = ScratchDir(df.sparkSession)
    previous_metrics = None
    while True:
        observation = Observation()
        df = scratch.advance(df.observe(observation, metric.alias("progress")))
        if observation.get == previous_metrics:
            return df
        previous_metrics = observation.get
        df = step(df)
