"""Backfill a streaming job from a stored dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from reviewmill.scale.scratch import ScratchDir
from reviewmill.streaming.base import StreamJob

NUM_DELIVERIES = 3


def replay(
    df: DataFrame, job: StreamJob, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay all rows through a new job as several file deliveries, and return its result.

    Rows are distributed round-robin, so they arrive out of order. As under a scheduler, the job restarts
    from its checkpoint for each delivery and stops once it has caught up.
    """
    with ScratchDir(df.sparkSession) as scratch:
        with_delivery = df.withColumn(
            "delivery", pmod(monotonically_increasing_id(), lit(num_deliveries))
        )
        with_delivery.write.partitionBy("delivery").parquet(f"{scratch.path}/waiting")
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        for delivery_id in range(num_deliveries):
            if scratch.has(f"waiting/delivery={delivery_id}"):
                scratch.move(f"waiting/delivery={delivery_id}", f"inbox/{delivery_id}")
                job.catch_up(reader.parquet(f"{scratch.path}/inbox"))
    return job.read()
