"""Deduplicate a stream, no matter how late the duplicates arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def deduplicate_stream(stream: DataFrame, dedup_key: Column) -> DataFrame:
    """Drop duplicate rows. ``dedup_key`` identifies a row in the state store and must be equal only for duplicates.

    Spark shuffles all duplicates of a row to one task without the partial aggregation it applies in a
    batch query. Each Arrow batch is therefore deduplicated before that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    partially_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    return (
        partially_deduplicated.withColumn("identity", dedup_key)
        .dropDuplicates(["identity"])
        .drop("identity")
    )
