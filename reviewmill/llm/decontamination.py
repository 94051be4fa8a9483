"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend.

1. Use every item trigram as a seed. Frequent trigrams are kept, since they may come from widely copied items.
2. Extract the passages around seed hits in a single pass over the corpus.
3. Pair each distinct passage once with every item that shares a seed. Skewed seeds are salted.
4. Score each pair with Smith-Waterman alignment. A match applies to all documents containing that passage.

Words are compared after lowercasing and stripping punctuation. Only a Bloom filter of bounded size is
broadcast, so the benchmark can be any size, and only the passages are shuffled, not the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    md5,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewmill.llm.alignment import MATCH_SCORE, align
from reviewmill.llm.documents import select_keyed_texts, exclude_by_row_key
from reviewmill.llm.words import (
    extend_ngram_hashes,
    hash_strings,
    iter_chunks,
    split_words,
)
from reviewmill.scale.joins import auto_salted_join
from reviewmill.scale.scratch import ScratchDir, materialize

MIN_SIMILARITY = 0.5
SEED_WORDS = 3
# Minimum score in equivalent matching words; shorter items must match in full. Any such run contains a seed.
MIN_MATCH_WORDS = 8
# A score equivalent to this many matching words is accepted at any similarity, to catch partial leaks of long items.
SUFFICIENT_MATCH_WORDS = 13
# Similarity is normalized by item length, capped at this many words.
FULL_MATCH_WORDS = 100
# Tile size in words. A passage is a tile containing a seed, plus the preceding and following tiles.
TILE_WORDS = 128
# The Bloom filter has at most 2^22 64-bit words.
MAX_BLOOM_INDEX_BITS = 22

_BLOOM_SHIFTS = (0, 6, 12, 18)
_ITEM_SCHEMA = "item_key binary, item_id bigint, item binary, grams array<bigint>"
_PASSAGE_SCHEMA = pa.schema(
    {
        "row_key": pa.binary(),
        "first_word": pa.int64(),
        "passage": pa.binary(),
        "grams": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _HashedTexts(NamedTuple):
    """Word hashes for a batch of texts, delimited by ``bounds``, plus trigram hashes and their word offsets."""

    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return doc_id, contaminated, ``matches`` and the best match's item_id and similarity for each input row.

    ``benchmark_df`` has an integer ``item_id`` and a ``text``. ``matches`` lists each copied item once, as (item_id,
    similarity, start, end), with positions as word offsets. It is sorted by descending similarity, then item_id.
    Similarity is 1 for a full copy, 0.5 for half an item and about 0.6 with every fourth word replaced. A match is
    accepted if it reaches ``min_similarity`` or a score equivalent to ``SUFFICIENT_MATCH_WORDS`` matching words.
    A copy must retain three consecutive words: one with every third word replaced has no seed and is not detected.

    Null texts and texts under three words never match, in either input. Texts of any length are searched in
    full. Duplicate rows and null IDs are evaluated like any other row, and an empty benchmark flags nothing.
    """
    ranked_match = struct(
        (-col("similarity")).alias("rank"), "item_id", "similarity", "start", "end"
    )
    per_item_df = (
        _find_matches(docs_df, benchmark_df, min_similarity)
        .groupBy("row_key", "item_id")
        .agg(F.min(ranked_match).alias("match"))
    )
    sorted_matches = transform(
        sort_array(collect_list("match")), lambda match: match.dropFields("rank")
    )
    per_doc_df = per_item_df.groupBy("row_key").agg(sorted_matches.alias("matches"))
    joined_df = (
        select_keyed_texts(docs_df).drop("text").join(per_doc_df, "row_key", "left")
    )
    best_match = get("matches", 0)
    return joined_df.select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    return exclude_by_row_key(
        docs_df,
        materialize(
            _find_matches(docs_df, benchmark_df, min_similarity).select("row_key")
        ),
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, min_similarity: float
) -> DataFrame:
    scratch = ScratchDir(docs_df.sparkSession)
    texts_df = select_keyed_texts(docs_df)
    items_df = select_keyed_texts(
        benchmark_df.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    items_df = scratch.keep(items_df.mapInArrow(_hash_items, _ITEM_SCHEMA))
    seeds_df = items_df.select(
        "item_key", explode(array_distinct("grams")).alias("gram")
    )
    passages_df = scratch.keep(
        _extract_candidate_passages(texts_df, seeds_df).withColumn(
            "digest", unhex(md5("passage"))
        )
    )

    hits_df = scratch.keep(
        passages_df.select("digest", explode("grams").alias("gram")).distinct()
    )
    pairs_df = scratch.keep(
        auto_salted_join(hits_df, seeds_df, ["gram"], ["digest"])
        .drop("gram")
        .distinct()
    )
    distinct_passages_df = passages_df.select("digest", "passage").dropDuplicates(
        ["digest"]
    )
    candidates_df = auto_salted_join(
        pairs_df, items_df.drop("grams"), ["item_key"], ["digest"]
    ).join(distinct_passages_df, "digest")

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored_pairs = (
                _score_pair(pair, min_similarity) for pair in batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [match for match in scored_pairs if match], _MATCH_SCHEMA
            )

    pair_cols = ["digest", "passage", "item_id", "item"]
    aligned_df = candidates_df.select(pair_cols).mapInArrow(
        align_pairs, from_arrow_schema(_MATCH_SCHEMA)
    )
    occurrences_df = passages_df.select("digest", "row_key", "first_word")
    matches_df = auto_salted_join(
        occurrences_df, scratch.keep(aligned_df), ["digest"], ["row_key", "first_word"]
    )
    span_cols = (
        (col("first_word") + col(name)).alias(name) for name in ("start", "end")
    )
    return matches_df.select("row_key", "item_id", "similarity", *span_cols)


def _extract_candidate_passages(texts_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    bloom_filter = _broadcast_bloom_filter(seeds_df)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashed = _hash_texts(chunk["text"])
            hit_idx = _probe_bloom_filter(hashed.grams, bloom_filter.value)
            hit_starts = hashed.gram_starts[hit_idx]
            doc_indices = np.searchsorted(hashed.bounds, hit_starts, side="right") - 1
            tile_starts, first_hit_idx = np.unique(
                hit_starts - (hit_starts - hashed.bounds[doc_indices]) % TILE_WORDS,
                return_index=True,
            )
            passages = []
            for tile_start, doc_idx, ngrams in zip(
                tile_starts,
                doc_indices[first_hit_idx],
                np.split(hashed.grams[hit_idx], first_hit_idx[1:]),
            ):
                text_start, text_end = hashed.bounds[doc_idx : doc_idx + 2]
                start = max(tile_start - TILE_WORDS, text_start)
                end = min(tile_start + 2 * TILE_WORDS, text_end)
                passages.append(
                    {
                        "row_key": chunk["row_key"][doc_idx].as_py(),
                        "first_word": start - text_start,
                        "passage": hashed.words[start:end].tobytes(),
                        "grams": np.unique(ngrams).view(np.int64),
                    }
                )
            yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

    return texts_df.mapInArrow(extract_passages, from_arrow_schema(_PASSAGE_SCHEMA))


def _score_pair(pair: dict, min_similarity: float) -> dict | None:
    item = np.frombuffer(pair["item"], np.uint64)
    passage = np.frombuffer(pair["passage"], np.uint64)
    full_match_score = MATCH_SCORE * min(len(item), FULL_MATCH_WORDS)
    score_threshold = min(
        min_similarity * full_match_score, MATCH_SCORE * SUFFICIENT_MATCH_WORDS
    )
    alignment = align(
        item,
        passage,
        max(score_threshold, MATCH_SCORE * min(len(item), MIN_MATCH_WORDS)),
    )
    if alignment is None:
        return None
    return pair | {
        "similarity": min(alignment.points / full_match_score, 1.0),
        "start": alignment.start,
        "end": alignment.end,
    }


def _hash_texts(texts: pa.Array) -> _HashedTexts:
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    word_hashes = hash_strings(words.tokens)
    ngram_starts = words.run_starts(SEED_WORDS)
    ngrams = word_hashes
    for shift in range(1, SEED_WORDS):
        ngrams = extend_ngram_hashes(ngrams[:-1], word_hashes[shift:])
    return _HashedTexts(word_hashes, words.bounds, ngrams[ngram_starts], ngram_starts)


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashed = _hash_texts(chunk["text"])
        ngram_offsets = np.searchsorted(hashed.gram_starts, hashed.bounds)
        yield pa.record_batch(
            {
                "item_key": chunk["row_key"],
                "item_id": chunk["doc_id"],
                "item": [
                    words.tobytes()
                    for words in np.split(hashed.words, hashed.bounds[1:-1])
                ],
                "grams": pa.ListArray.from_arrays(
                    ngram_offsets, hashed.grams.view(np.int64)
                ),
            }
        )


def _broadcast_bloom_filter(ngrams_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter on ``gram``. The high bits select a word and the low bits select four bits in it."""
    index_bits = min(ngrams_df.count().bit_length() + 3, MAX_BLOOM_INDEX_BITS)
    mask = lit(0).cast("bigint")
    for shift in _BLOOM_SHIFTS:
        bit_idx = shiftright("gram", shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    nonzero_words = (
        ngrams_df.groupBy(shiftrightunsigned("gram", 64 - index_bits))
        .agg(bit_or(mask))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return ngrams_df.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _probe_bloom_filter(ngrams: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the trigrams that may be in the Bloom filter."""
    words = bloom_filter[(ngrams >> 65 - len(bloom_filter).bit_length()).view(np.int64)]
    candidate_idx = np.flatnonzero(words)
    for shift in _BLOOM_SHIFTS:
        candidate_idx = candidate_idx[
            words[candidate_idx] >> (ngrams[candidate_idx] >> shift & 63) & 1 == 1
        ]
    return candidate_idx
