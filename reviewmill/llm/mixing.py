"""Mix sources into a single training order with proportions that change over time.

Training runs from position 0 to position 1. A source's schedule defines its weight at evenly spaced
positions, with linear interpolation between them. The integral of the whole schedule determines how many
words the source contributes, and the integral up to a position how many it must supply by then. Inverting
this cumulative distribution assigns each sampled document a position; a range sort by position gives the order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from reviewmill.llm.documents import text_or_empty
from reviewmill.llm.expressions import first_words, prefix_sums, word_count
from reviewmill.scale.joins import HotKeys, auto_salted_join, compute_hot_key_threshold
from reviewmill.scale.scratch import materialize

MAX_EPOCHS = 3


@dataclass(frozen=True)
class Mix:
    """A planned training order.

    ``draws`` has one row per use of a document, stored in files that are range-sorted by position: doc_id,
    source, epoch (zero-based), words, position, first_word (word offset in the training order) and row_no.
    ``sized`` has one row per input row: row_no, doc_id, source, size, source_size, target and text_key.
    ``texts`` maps each text_key to its ``text``; only ``training_texts`` reads it.
    """

    draws: DataFrame
    sized: DataFrame
    texts: DataFrame

    def training_texts(self) -> DataFrame:
        """Return the draws with their ``text``, range-sorted into training order and ready to write as shards.

        A source's last draw is truncated to its ``words``. The join is salted to avoid skew from heavily repeated rows.
        """
        keyed_draws = materialize(
            self.draws.join(self.sized.select("row_no", "size", "text_key"), "row_no")
        )
        joined = auto_salted_join(keyed_draws, self.texts, ["text_key"], ["first_word"])
        text, words = col("text"), col("words")
        truncated = joined.withColumn(
            "text", when(words < col("size"), first_words(text, words)).otherwise(text)
        )
        return truncated.select(*self.draws.drop("row_no").columns, "text").orderBy(
            "first_word"
        )

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        Columns: doc_id, size, source_size, target, taken (words sampled, including repeats), source, positions.
        """
        draw_stats = self.draws.groupBy("row_no").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        return self.sized.join(draw_stats, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("positions", array()).alias("positions"),
        )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Plan a mix that samples ``budget_share`` of the corpus's words, stratified by the ``source`` column.

    ``schedules`` maps each ``source`` to an array of ``weights``; a single element means a constant weight.
    Targets are proportional to the integrals of the weights, capped at ``max_epochs`` times a source's size;
    any excess is redistributed to the other sources. A source's documents are cycled through in an order
    determined by ``seed`` until its word target is met exactly, so its last draw may be a partial document.

    Null is a valid source. Sources without a schedule contribute nothing; if a source has several, the greatest
    is used. Null or negative weights count as 0. Null and blank texts have size 0 and are never sampled.
    Duplicate rows and rows with null IDs are separate documents, ties in position are broken by source, and
    empty input produces no rows.
    """
    text = text_or_empty()
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    sort_hash = xxhash64(lit(seed), doc_id, text).alias("lot")
    doc_sizes = materialize(
        docs.select(doc_id, source_key, word_count(text).alias("size"), sort_hash)
    )
    doc_offsets = running_total(
        doc_sizes, ["origin", "lot", "doc_id"], "size", "offset"
    )

    sources = doc_offsets.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.min("offset").alias("source_offset"),
        count("*").alias("docs"),
    )
    curves = _integrate_schedules(
        schedules.groupBy(source_key).agg(
            F.max(col("weights").cast("array<double>")).alias("weights")
        )
    )
    sources = materialize(
        sources.join(curves, "origin", "left").fillna({"weight": 0.0})
    )
    targets = sources.withColumn(
        "target", _water_fill_targets(sources, budget_share, max_epochs)
    )
    sized = HotKeys(
        sources, ["origin"], col("docs"), compute_hot_key_threshold(doc_sizes)
    ).join(doc_offsets, targets, ["lot"])
    sized = sized.withColumns(
        {"source": col("origin.source"), "text_key": struct("doc_id", "lot")}
    )

    draws = running_total(
        _build_draws(sized, max_epochs),
        ["position", "source", "start"],
        "words",
        "first_word",
    )
    return Mix(
        draws.select(
            "doc_id",
            "source",
            "epoch",
            "words",
            "position",
            "first_word",
            col("drawn").alias("row_no"),
        ),
        sized.select(
            "row_no", "doc_id", "source", "size", "source_size", "target", "text_key"
        ),
        docs.select(
            struct(doc_id, sort_hash).alias("text_key"), text.alias("text")
        ).dropDuplicates(["text_key"]),
    )


def running_total(
    df: DataFrame, sort_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Range-sort and materialize ``df``, adding the exclusive running sum of ``value_col`` and a unique ``row_no``.

    Sums are computed within each partition; only one total per partition is collected and broadcast.
    """

    def add_local_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value_col].to_numpy()
            yield batch.append_column(
                output_col, pa.array(total + np.cumsum(values) - values, pa.int64())
            )
            total += values.sum()

    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_sums = sorted_df.mapInArrow(
        add_local_sums, StructType([*df.schema, StructField(output_col, LongType())])
    )
    id_cols = {
        "range_no": spark_partition_id(),
        "row_no": monotonically_increasing_id(),
    }
    indexed_df = materialize(local_sums.withColumns(id_cols))

    partitions = (
        indexed_df.groupBy("range_no")
        .agg(F.sum(value_col).alias("total"))
        .toArrow()
        .sort_by("range_no")
    )
    totals = partitions["total"].to_numpy()
    offsets = pa.table(
        {"range_no": partitions["range_no"], "shift": np.cumsum(totals) - totals}
    )
    joined_df = indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "range_no"
    )
    return joined_df.select(
        *df.columns, "row_no", (col(output_col) + col("shift")).alias(output_col)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each knot with unit-width segments, and the overall ``weight``."""
    clamped = transform(
        "weights", lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0))
    )
    knots = schedules.filter(F.size("weights") > 0).withColumn(
        "weights",
        when(F.size("weights") == 1, concat(clamped, clamped)).otherwise(clamped),
    )
    weights = col("weights")
    trapezoids = transform(
        weights,
        lambda weight, i: coalesce((get(weights, i - 1) + weight) / 2, lit(0.0)),
    )
    with_areas = knots.withColumn("areas", prefix_sums(trapezoids))
    return with_areas.withColumn(
        "weight", element_at("areas", -1) / (F.size("areas") - 1)
    )


def _water_fill_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Allocate the word budget in proportion to weight by water-filling, capping each source at ``max_epochs``."""
    weight = col("weight")
    size = col("source_size")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= size * max_epochs
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return least(weight * level, (size * max_epochs).cast("double"))
        level = max(
            level,
            (budget_share * total_words - max_epochs * capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _build_draws(sized: DataFrame, max_epochs: int) -> DataFrame:
    start = col("start")
    words = col("words")
    target_words = F.round("target").cast("bigint")
    doc_epochs = sized.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    offset_in_source = col("offset") - col("source_offset")
    doc_epochs = doc_epochs.withColumn(
        "start", col("epoch") * col("source_size") + offset_in_source
    )
    draws = doc_epochs.withColumn("words", least("size", target_words - start)).filter(
        words > 0
    )
    position = _position_for_share((start + words / 2) / target_words).alias("position")
    return draws.select(
        col("row_no").alias("drawn"),
        "doc_id",
        "source",
        "epoch",
        "start",
        "words",
        position,
    )


def _position_for_share(share: Column) -> Column:
    """Return the position by which a source must supply ``share`` of its words (inverse CDF), for 0 < share < 1."""
    weights, areas = col("weights"), col("areas")
    target_area = share * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x^2 / 2 = remainder, using a form that is also valid when the slope is 0.
    segment_offset = (
        2
        * remainder
        / (weight + sqrt(greatest(weight * weight + 2 * slope * remainder, lit(0.0))))
    )
    return (segment + segment_offset) / (F.size(areas) - 1)
