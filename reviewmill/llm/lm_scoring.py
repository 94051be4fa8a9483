"""Score documents with a Bloom filter language model and its exact unigram baseline.

The filter is broadcast if its measured size is within the limit. Otherwise the lookup keys are shuffled
to the filter's shards, which produces the same scores. Similarly, frequent vocabulary words are
broadcast and the rest are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from reviewmill.llm.bloom import LogFrequencyFilter
from reviewmill.llm.documents import select_texts
from reviewmill.llm.language_model import (
    LanguageModel,
    get_lookup_keys,
    compute_log_probabilities,
    pack_by_shard,
    tokenise,
)
from reviewmill.llm.words import hash_strings, iter_chunks
from reviewmill.scale.joins import salted_join
from reviewmill.scale.scratch import materialize

# Every Python worker holds its own copy of both broadcasts.
MAX_FILTER_BYTES = 192 * 2**20
MAX_VOCABULARY_BYTES = 32 * 2**20

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, rare_words array<string>"


class _Scorer(NamedTuple):
    """The model state a task needs to score texts, excluding the Bloom filter."""

    order: int
    add_one_total: int
    frequent_words: Broadcast

    def score(
        self, chunk: pa.RecordBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        tokens = tokenise(chunk["text"])
        counts = self._exact_counts(tokens.distinct)
        is_rare = (counts == 0)[tokens.codes]
        rare_sizes = np.bincount(tokens.owner[is_rare], minlength=len(chunk))
        rare_words = tokens.distinct.take(tokens.codes[is_rare])
        scores = compute_log_probabilities(
            tokens, lookup_levels, self.order, self.add_one_total
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.sizes,
                "n_known": tokens.sizes - rare_sizes,
                "log_counts": np.bincount(
                    tokens.owner, np.log10(counts + 1)[tokens.codes]
                ),
                "score": np.bincount(tokens.owner, scores),
                "rare_words": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(rare_sizes)), rare_words
                ),
            }
        )

    def _exact_counts(self, words: pa.Array) -> np.ndarray:
        """Return the count of each frequent word and 0 for others. Hash matches are verified by string comparison."""
        hashes, known_words, counts = self.frequent_words.value
        if not len(hashes):
            return np.zeros(len(words), np.int64)
        indices = np.searchsorted(hashes, hash_strings(words)).clip(max=len(hashes) - 1)
        return counts[indices] * pc.equal(known_words.take(indices), words).to_numpy(
            zero_copy_only=False
        )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each input row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under add-one
    unigrams with exact counts. ``n_known`` counts the tokens seen in training. A null or empty text counts as
    a single end token. Duplicate rows and null IDs are scored normally, empty input produces no rows, and a
    model trained on an empty corpus scores every text as 0.
    """
    frequent_words = _broadcast_frequent_words(model.vocabulary, max_vocabulary_bytes)
    scorer = _Scorer(model.order, model.add_one_total, frequent_words)
    filter_bytes = model.shards.agg(F.sum(length("words"))).first()[0] or 0
    probe = (
        _probe_broadcast_filter if filter_bytes <= max_filter_bytes else _probe_shards
    )
    partial_df = materialize(
        probe(select_texts(docs), model, scorer).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )

    rare_words = partial_df.select("row_no", explode("rare_words").alias("word"))
    rare_stats = (
        salted_join(rare_words, model.vocabulary, ["word"], ["row_no"])
        .groupBy("row_no")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(col("count") + 1)).alias("more_log_counts"),
        )
    )
    joined_df = (
        partial_df.drop("rare_words")
        .join(rare_stats, "row_no", "left")
        .fillna(0, ["more_known", "more_log_counts"])
    )
    log_counts = col("log_counts") + col("more_log_counts")
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(model.add_one_total)).alias(
            "base_score"
        ),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _broadcast_frequent_words(vocabulary: DataFrame, max_bytes: int) -> Broadcast:
    """Broadcast the most frequent words as (hashes, words, counts), sorted by hash.

    The minimum count is the lowest power of two for which the selected words fit in ``max_bytes``.
    """
    magnitude = floor(log2("count")).alias("magnitude")
    sizes = (
        vocabulary.groupBy(magnitude).agg(F.sum(octet_length("word") + 20)).collect()
    )
    valid_cutoffs = [
        cutoff
        for cutoff, _ in sizes
        if sum(size for mag, size in sizes if mag >= cutoff) <= max_bytes
    ]
    frequent = vocabulary.filter(magnitude >= min(valid_cutoffs, default=64)).toArrow()
    hashes = np.concatenate(
        [np.zeros(0, np.uint64), *map(hash_strings, frequent["word"].chunks)]
    )
    sort_indices = np.argsort(hashes)
    words = frequent["word"].take(sort_indices).combine_chunks()
    counts = frequent["count"].to_numpy()[sort_indices]
    return vocabulary.sparkSession.sparkContext.broadcast(
        (hashes[sort_indices], words, counts)
    )


def _probe_broadcast_filter(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    sizes = np.ones(model.shard_count, np.int64)
    for shard, size in model.shards.select("shard", length("words")).collect():
        sizes[shard] = size // 8
    bounds = np.append(0, np.cumsum(sizes))
    bit_array = np.zeros(bounds[-1], np.uint64)
    for shard, content in model.shards.toLocalIterator():
        bit_array[bounds[shard] : bounds[shard + 1]] = np.frombuffer(content, np.uint64)
    filter_broadcast = texts.sparkSession.sparkContext.broadcast((bit_array, bounds))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield scorer.score(
                chunk, LogFrequencyFilter(*filter_broadcast.value).levels
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)


def _probe_shards(texts: DataFrame, model: LanguageModel, scorer: _Scorer) -> DataFrame:
    """Shuffle each chunk's distinct keys to their filter shards, then score the chunk with the returned levels."""
    order = model.order
    shard_count = model.shard_count

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            list_arrays = [
                pa.ListArray.from_arrays([0, len(chunk)], column)
                for column in chunk.columns
            ]
            yield pa.record_batch(list_arrays, chunk.column_names)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk_texts in zip(batch["piece_no"], batch["text"]):
                lookups = pack_by_shard(
                    shard_count,
                    keys=np.unique(
                        get_lookup_keys(tokenise(chunk_texts.values), order)
                    ),
                )
                yield lookups.append_column(
                    "piece_no", pa.repeat(chunk_id, len(lookups))
                )

    def score_chunk(packed: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = pa.record_batch(
            {name: packed[name][0].values for name in ("doc_id", "text")}
        )
        levels = np.frombuffer(
            b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.uint8
        )
        return pa.table(
            scorer.score(
                chunk, lambda keys: levels[np.unique(keys, return_inverse=True)[1]]
            )
        )

    packed = texts.mapInArrow(pack_chunks, "doc_id array<bigint>, text array<string>")
    packed = materialize(packed.withColumn("piece_no", monotonically_increasing_id()))
    requests = packed.mapInArrow(
        build_requests, "shard bigint, keys binary, piece_no bigint"
    )
    partitioned_df = requests.unionByName(
        model.shards, allowMissingColumns=True
    ).repartition("shard")
    responses = partitioned_df.sortWithinPartitions(
        "shard", asc_nulls_first("piece_no")
    ).mapInArrow(_lookup_shard_levels, "piece_no bigint, shard bigint, levels binary")
    return (
        packed.groupBy("piece_no")
        .cogroup(responses.groupBy("piece_no"))
        .applyInArrow(score_chunk, _PARTIAL_SCORES_SCHEMA)
    )


def _lookup_shard_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the filter levels for each request.

    Rows must be grouped by shard, with the shard's bit array (absent for an empty shard) before its requests.
    """
    loaded_shards: dict[int, LogFrequencyFilter] = {}
    for batch in batches:
        responses = []
        for row in batch.to_pylist():
            shard = row["shard"]
            if row["words"] is not None:
                bit_array = np.frombuffer(row["words"], np.uint64)
                loaded_shards = {
                    shard: LogFrequencyFilter(bit_array, np.array([0, len(bit_array)]))
                }
            else:
                keys = np.frombuffer(row["keys"], np.uint64)
                levels = (
                    loaded_shards[shard].levels(keys).tobytes()
                    if shard in loaded_shards
                    else bytes(len(keys))
                )
                responses.append(
                    {"piece_no": row["piece_no"], "shard": shard, "levels": levels}
                )
        if responses:
            yield pa.RecordBatch.from_pylist(responses)
