"""Near-duplicate detection using SimHash and a grid join on per-segment bit counts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a grid point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the fingerprints' Hamming distance. Two points are within distance d if and only if their
neighbourhoods of radius ceil(d/2) and floor(d/2) share a cell. This turns the range join into an equi-join
on cells, followed by an exact Hamming distance check.

Fingerprints are deduplicated before the join, and each has a bounded number of possible neighbours, so a
large group of duplicates is never expanded into all its pairs.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_subtract,
    when,
)

from reviewmill.functions.barrier import pushdown_barrier
from reviewmill.llm.components import find_component_roots
from reviewmill.llm.documents import drop_marked_duplicates, select_keyed_texts
from reviewmill.llm.words import iter_chunks, split_words
from reviewmill.scale.joins import HotKeys, compute_hot_key_threshold
from reviewmill.scale.scratch import ScratchDir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Unrelated fingerprints collide on a grid point with probability 2e-14 (1e-9 with 4 bits, 2e-6 with 8 bits).
SEGMENT_BITS = 2
HASH_SEED = 42

_LONG_MAX = 2**63 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, component_size, kept and row_key for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest doc_id in the connected component (null only if all are null). That document and any duplicates
    of its row are marked ``kept``. Null and blank texts have fingerprint zero and are matched normally. Texts
    are never truncated, and empty input returns no rows.
    """
    scratch = ScratchDir(docs.sparkSession)
    fingerprints = scratch.keep(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    fingerprint_groups = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )

    roots = find_component_roots(
        find_near_duplicate_pairs(fingerprint_groups, max_distance, segment_bits).toDF(
            "node", "parent"
        )
    )
    with_roots = fingerprint_groups.join(
        roots, col("fingerprint") == col("node"), "left"
    )
    with_roots = scratch.keep(
        with_roots.select(
            *fingerprint_groups.columns, coalesce("root", "fingerprint").alias("root")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("first"),
        F.sum("size").alias("component_size"),
        F.count("*").alias("classes"),
    )

    hot_key_threshold = compute_hot_key_threshold(fingerprints)
    large_components = HotKeys(components, ["root"], col("classes"), hot_key_threshold)
    component_lookup = large_components.join(
        with_roots.select("fingerprint", "root"), components, ["fingerprint"]
    )
    members = HotKeys(
        fingerprint_groups, ["fingerprint"], col("size"), hot_key_threshold
    ).join(fingerprints, component_lookup, ["row_key"])
    return members.select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("row_key") == col("first.row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return drop_marked_duplicates(docs, groups.filter(col("component_size") > 1))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return doc_id, row_key and the 64-bit SimHash fingerprint of each text.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words (or the whole text, if shorter) is
    joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half the hashes.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            fingerprints = _majority_bits(
                *_hash_shingles(chunk["text"], shingle_words), len(chunk)
            )
            yield chunk.select(["doc_id", "row_key"]).append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, row_key binary, fingerprint bigint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each (upper, lower) pair within the Hamming distance once.

    Up to distance 2, each fingerprint explodes into about 50 cells; every two extra bits multiply that by about 25.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            "max_distance must not be negative, and segment_bits must be 2, 4, 8, 16 or 32"
        )
    upper_radius = (max_distance + 1) // 2
    lower_radius = max_distance // 2
    upper_cells = _explode_neighbour_cells(
        fingerprints, upper_radius, segment_bits
    ).toDF("upper", "cell")
    lower_cells = _explode_neighbour_cells(
        fingerprints, lower_radius, segment_bits
    ).toDF("lower", "cell")

    diff_bits = col("upper").bitwiseXOR(col("lower"))
    is_match = (col("upper") > col("lower")) & (bit_count(diff_bits) <= max_distance)
    # A pair can match in several cells. Deduplicate by keeping the cell reached by flipping its lowest differing bits.
    remaining_bits = diff_bits
    for _ in range(upper_radius):
        remaining_bits = remaining_bits.bitwiseAND(
            coalesce(try_subtract(remaining_bits, lit(1)), lit(_LONG_MAX))
        )
    canonical_cell = _grid_point(col("lower").bitwiseXOR(remaining_bits), segment_bits)
    # Force a sort-merge join: the optimizer ignores the explode's fan-out and would broadcast a small table's cells.
    candidate_pairs = upper_cells.hint("merge").join(lower_cells, "cell")
    return candidate_pairs.filter(when(is_match, col("cell") == canonical_cell)).select(
        "upper", "lower"
    )


def _grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """Pack the per-segment popcounts into one long, encoding a count of k as the segment's k lowest bits."""

    def encode_segment(shift: int) -> Column:
        count = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(
            call_function("shiftleft", _signed_long_literal(1), count) - 1, shift
        )

    parts = [encode_segment(shift) for shift in range(0, 64, segment_bits)]
    while len(parts) > 1:
        parts = [low.bitwiseOR(high) for low, high in zip(parts[::2], parts[1::2])]
    return parts[0]


def _explode_neighbour_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per grid cell within Manhattan distance ``radius`` of its own."""
    cell, flip = col("cell"), col("flip")
    segment_lsb_mask = sum(1 << shift for shift in range(0, 64, segment_bits))
    decremented = shiftrightunsigned(cell, 1).bitwiseAND(
        _signed_long_literal(~(segment_lsb_mask << segment_bits - 1))
    )
    incremented = shiftleft(cell, 1).bitwiseOR(_signed_long_literal(segment_lsb_mask))
    flip_masks = array(
        _signed_long_literal(0), *(_signed_long_literal(1 << bit) for bit in range(64))
    )

    cells = fingerprints.select(
        "fingerprint",
        pushdown_barrier(_grid_point(col("fingerprint"), segment_bits)).alias("cell"),
    )
    for step in range(radius):
        valid_flips = cells.withColumn("flip", explode(flip_masks)).filter(
            incremented.bitwiseXOR(decremented).bitwiseAND(flip) == flip
        )
        cells = valid_flips.select("fingerprint", cell.bitwiseXOR(flip).alias("cell"))
        cells = cells.distinct() if step else cells
    return cells


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of its source text."""
    words = split_words(pc.ascii_lower(texts))
    tokens = words.tokens.cast(pa.binary())
    word_counts = np.diff(words.bounds)
    starts = words.run_starts(shingle_words)
    short_text_indices = np.flatnonzero(
        (word_counts > 0) & (word_counts < shingle_words)
    )

    n_windows = max(len(tokens) - shingle_words + 1, 0)
    ngrams = pc.binary_join_element_wise(
        *(tokens[offset : offset + n_windows] for offset in range(shingle_words)), b" "
    )
    shingles = ngrams.to_numpy(zero_copy_only=False)[starts].tolist()
    shingles += [
        b" ".join(tokens[words.bounds[i] : words.bounds[i + 1]].to_pylist())
        for i in short_text_indices
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    return hashes, np.concatenate([words.owner[starts], short_text_indices])


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes. Votes are counted one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    votes = [
        np.bincount(text_indices * 256 + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = (
        2 * np.hstack(votes) > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(has_majority, axis=1, bitorder="little").view("<i8").ravel()
