"""Train an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenised into ASCII-lowercased words followed by an end token, which also serves as
the context of the first word. In addition to the filter, the model stores a table of exact word counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from reviewmill.llm.bloom import build_shard, expected_counts, assign_shards
from reviewmill.llm.documents import select_texts
from reviewmill.llm.words import (
    extend_ngram_hashes,
    hash_strings,
    iter_chunks,
    positions_within_groups,
    split_words,
)
from reviewmill.scale.scratch import ScratchDir

ORDER = 2
# Target number of n-gram occurrences per shard. Limits the size of the task that builds each shard.
GRAMS_PER_SHARD = 2**20
PIECES_PER_COUNT = 4
# The interpolation weight for a context seen c times is CONTEXT_WEIGHT * c / (c + HALF_TRUST_COUNT).
CONTEXT_WEIGHT = 0.3
HALF_TRUST_COUNT = 10

# Words are never empty, so the end token cannot collide with a real word.
END = ""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds exact word counts; ``shards`` holds the filter's bit array per shard."""

    order: int
    tokens: int
    distinct_tokens: int
    vocabulary: DataFrame
    shard_count: int
    shards: DataFrame

    @property
    def add_one_total(self) -> int:
        """The denominator for add-one smoothing, including one out-of-vocabulary word."""
        return self.tokens + self.distinct_tokens + 1


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: ``codes`` are indices into the ``distinct`` strings."""

    distinct: pa.Array
    codes: np.ndarray
    # The index of the text each token belongs to, and the token count of each text.
    owner: np.ndarray
    sizes: np.ndarray

    def grams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last-token indices and hash keys of the n-grams for each length from 2 to ``order``."""
        hashes = hash_strings(self.distinct)
        token_hashes = hashes[self.codes]
        position = positions_within_groups(self.sizes)
        keys, ngrams = token_hashes, []
        for length in range(2, order + 1):
            keys = extend_ngram_hashes(np.append(hashes[-1], keys[:-1]), token_hashes)
            end_indices = np.flatnonzero(position >= length - 2)
            ngrams.append((end_indices, keys[end_indices]))
        return ngrams


def tokenise(texts: pa.Array) -> Tokens:
    """Tokenise and dictionary-encode the texts. The end token is the last dictionary entry."""
    words = split_words(pc.ascii_lower(texts))
    encoded = words.tokens.dictionary_encode()
    sizes = np.diff(words.bounds) + 1
    codes = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
    )
    distinct = pa.concat_arrays([encoded.dictionary, pa.array([END], texts.type)])
    return Tokens(distinct, codes, np.repeat(np.arange(len(texts)), sizes), sizes)


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model by counting every n-gram of up to ``order`` tokens, without pruning.

    A null or empty text counts as a single end token, and duplicate rows are counted each time. Empty input
    produces an empty model. Counts are pre-aggregated before the shuffle, so frequent n-grams do not cause skew.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    scratch = ScratchDir(docs.sparkSession)
    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = scratch.keep(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    token_count, vocabulary_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    shard_count = max(math.ceil(token_count * order / GRAMS_PER_SHARD), 1)

    def pack_unigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hash_strings(batch["word"])
            sort_indices = np.argsort(keys)
            yield pack_by_shard(
                shard_count,
                keys=keys[sort_indices],
                counts=batch["count"].to_numpy()[sort_indices],
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_arrays = (
            keys
            for chunk in iter_chunks(batches)
            for _, keys in tokenise(chunk["text"]).grams(order)
        )
        for key_batch in batched(key_arrays, PIECES_PER_COUNT):
            keys, counts = np.unique(np.concatenate(key_batch), return_counts=True)
            yield pack_by_shard(shard_count, keys=keys, counts=counts)

    schema = "shard bigint, keys binary, counts binary"
    ngrams = vocabulary.mapInArrow(pack_unigram_counts, schema).unionByName(
        texts.mapInArrow(count_ngrams, schema)
    )
    shards = scratch.keep(
        ngrams.groupBy("shard").applyInArrow(
            _build_shard_table, "shard bigint, words binary"
        )
    )
    return LanguageModel(
        order, token_count, vocabulary_size, vocabulary, shard_count, shards
    )


def pack_by_shard(shard_count: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard with its slice of each array serialised to bytes. ``keys`` must be sorted."""
    shards, starts = np.unique(
        assign_shards(columns["keys"], shard_count), return_index=True
    )
    parts = {
        name: [part.tobytes() for part in np.split(values, starts)[1:]]
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards}
        | {name: pa.array(part, pa.binary()) for name, part in parts.items()}
    )


def get_lookup_keys(tokens: Tokens, order: int) -> np.ndarray:
    """Return the filter keys that ``compute_log_probabilities`` needs, in lookup order."""
    return np.concatenate(
        [hash_strings(tokens.distinct), *(keys for _, keys in tokens.grams(order))]
    )


def compute_log_probabilities(
    tokens: Tokens,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    order: int,
    add_one_total: int,
) -> np.ndarray:
    """Compute each token's log10 probability by interpolating add-one unigrams with higher-order frequencies.

    An n-gram cannot be more frequent than its prefix or suffix, so its count is capped at theirs. This
    corrects many of the filter's overestimates.
    """
    raw_levels = lookup_levels(get_lookup_keys(tokens, order))
    position = positions_within_groups(tokens.sizes)
    unigram_levels, raw_levels = np.split(raw_levels, [len(tokens.distinct)])
    levels = unigram_levels[tokens.codes]
    probability = np.minimum((expected_counts(levels) + 1) / add_one_total, 1.0)
    for length in range(2, order + 1):
        has_context = position >= length - 2
        context_levels = np.append(unigram_levels[-1], levels[:-1]) * has_context
        ngram_levels = np.zeros_like(levels)
        ngram_levels[has_context], raw_levels = np.split(
            raw_levels, [has_context.sum()]
        )
        levels = np.minimum(ngram_levels, np.minimum(levels, context_levels))

        context_counts = expected_counts(context_levels)
        weight_per_count = CONTEXT_WEIGHT / (context_counts + HALF_TRUST_COUNT)
        probability = (
            weight_per_count * expected_counts(levels)
            + (1 - weight_per_count * context_counts) * probability
        )
    return np.log10(probability)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = tokenise(chunk["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _build_shard_table(parts: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(
        np.frombuffer(b"".join(parts["keys"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    counts = np.bincount(
        key_indices, np.frombuffer(b"".join(parts["counts"].to_pylist()), np.int64)
    )
    return pa.table(
        {"shard": parts["shard"][:1], "words": [build_shard(keys, counts).tobytes()]}
    )
