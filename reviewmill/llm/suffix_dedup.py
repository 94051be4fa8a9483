"""Exact substring deduplication using a sparse, distributed suffix array.

A *window* is a substring of ``min_bytes`` bytes. Each window selects an *anchor* (its minimizer) among its first
positions: the one whose *k-gram*, the bytes starting there, has the smallest hash. Equal windows select the same
anchor, and adjacent windows usually share one, so only about one suffix in 130 has to be sorted. A *segment* is
the text covered by the windows of one anchor.

1. Extract the anchors, keyed by k-gram hash. Anchors with a unique key cannot belong to a duplicate window.
2. Extract the segments of the remaining anchors, and aggregate identical segments before shuffling by key.
3. In each task, sort the suffixes that start at the anchors and the reversed prefixes that end there. A window
   is a duplicate if the text around another anchor matches far enough in both directions.

A hot key, one with too many distinct segments for one task, is split without losing matches: its windows are
bucketed by distance to the anchor, and matching windows in the same bucket share a longer k-gram.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewmill.llm.documents import select_keyed_texts
from reviewmill.llm.expressions import let
from reviewmill.llm.suffix_sort import sort_suffixes
from reviewmill.llm.words import GOLDEN, iter_chunks
from reviewmill.scale.joins import (
    HotKeys,
    auto_salted_join,
    compute_hot_key_threshold,
    prefilter,
    split_by_keys,
)
from reviewmill.scale.scratch import ScratchDir, materialize

MIN_BYTES = 400
# Maximum number of distinct segments that one task sorts for a single key.
MAX_SEGMENTS_PER_KEY = 5_000
# Number of distance buckets that a hot key's windows are split into.
SPLIT_WAYS = 16
# Anchors are selected for this many windows at a time, so memory does not grow with text length.
BLOCK_WINDOWS = 2**15
# Approximate segment bytes per sort batch. The sort's arrays use about thirty times as much memory.
SORT_BYTES = 2**20

_ANCHORS = "row_key binary, key bigint, start bigint, length bigint, lead bigint, stretch bigint"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS,
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_segments_per_key: int = MAX_SEGMENTS_PER_KEY,
) -> DataFrame:
    """Return doc_id, n_bytes, the merged ``removed`` spans (start, end) and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs
    elsewhere, in the same or another document. All occurrences are removed, including overlapping ones. Span
    boundaries can fall inside a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Identical rows count as
    duplicates of each other, null ids are treated like any other id, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with ScratchDir(docs.sparkSession) as scratch:
        spans = _find_duplicate_spans(texts, scratch, min_bytes, max_segments_per_key)
        spans_by_row = materialize(
            spans.groupBy("row_key").agg(sort_array(collect_set("span")).alias("spans"))
        )

    candidates, unchanged = split_by_keys(texts, spans_by_row.select("row_key"))
    schema = from_arrow_schema(_RESULT)
    deduplicated = (
        candidates.join(spans_by_row, "row_key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_spans_in_batches, schema)
    )
    empty_spans = array().cast(schema["removed"].dataType)
    return deduplicated.union(
        unchanged.select("doc_id", length("text").cast("bigint"), empty_spans, "text")
    )


def _find_duplicate_spans(
    texts: DataFrame, scratch: ScratchDir, window: int, max_segments_per_key: int
) -> DataFrame:
    """Return row_key and a ``span`` for each segment with duplicate windows. Spans may overlap."""
    # Candidate anchor positions per window: the largest power of two up to two thirds of the window size.
    reach = 2 ** (max(2 * window // 3, 1).bit_length() - 1)
    anchors = scratch.keep(
        texts.mapInArrow(
            partial(_extract_anchors, window=window, reach=reach), _ANCHORS
        )
    )
    segments = scratch.keep(
        _with_segment_id(
            _extract_segments(texts, _filter_to_repeated_keys(anchors, scratch))
        )
    )
    limit = min(max_segments_per_key, compute_hot_key_threshold(segments))
    segments = _split_hot_keys(segments, scratch, window, reach, limit)

    distinct_segments = segments.groupBy("key", "segment_id", "lead", "data").agg(
        F.sum(_min_occurrence_count()).alias("copies")
    )
    covered_ranges = (
        distinct_segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_find_covered_ranges, window=window),
            "segment_id binary, first bigint, last bigint",
        )
    )
    matched_segments = auto_salted_join(
        segments.drop("data"), covered_ranges, ["segment_id"], ["row_key"]
    )
    start = col("start") + col("first")
    end = col("start") + col("last") + col("stretch")
    return matched_segments.select(
        "row_key", struct(start.alias("start"), end.alias("end")).alias("span")
    )


def _min_occurrence_count() -> Column:
    """Return a lower bound on occurrences: 2 if ``stretch`` marks a run of identical segments, otherwise 1."""
    return when(col("stretch") > 0, 2).otherwise(1)


def _filter_to_repeated_keys(anchors: DataFrame, scratch: ScratchDir) -> DataFrame:
    key_counts = anchors.groupBy("key").agg(
        F.sum(_min_occurrence_count()).alias("uses")
    )
    repeated_keys = scratch.keep(key_counts.where(col("uses") > 1))
    hot_keys = HotKeys(
        repeated_keys, ["key"], col("uses"), compute_hot_key_threshold(anchors)
    )
    return hot_keys.join(anchors, repeated_keys.select("key"), ["row_key"], "left_semi")


def _extract_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add each anchor's segment bytes as ``data``. A text is shuffled once, regardless of its anchor count."""
    fields = ["key", "start", "length", "lead", "stretch"]
    anchors_by_row = anchors.groupBy("row_key").agg(
        collect_set(struct(*fields)).alias("anchors")
    )

    def slice_segments(text: Column) -> Column:
        return transform(
            "anchors",
            lambda anchor: anchor.withField(
                "data", substring(text, anchor["start"] + 1, anchor["length"])
            ),
        )

    joined = prefilter(texts, anchors_by_row.select("row_key")).join(
        anchors_by_row, "row_key"
    )
    # Spark copies a binary column on every read, so read the text once for all its anchors.
    return joined.select("row_key", inline(let(col("text"), slice_segments))).drop(
        "length"
    )


def _with_segment_id(segments: DataFrame) -> DataFrame:
    prefix = concat_ws(":", "key", "lead", lit("")).cast("binary")
    return segments.withColumn("segment_id", unhex(sha2(concat(prefix, "data"), 256)))


def _split_hot_keys(
    segments: DataFrame, scratch: ScratchDir, window: int, reach: int, limit: int
) -> DataFrame:
    """Re-key windows until each key has at most ``limit`` distinct segments. At reach 1 a key has only one."""
    completed_parts = []
    while reach > 1:
        distinct_counts = segments.groupBy("key").agg(
            count_distinct("segment_id").alias("variants")
        )
        hot_keys = scratch.keep(
            distinct_counts.where(col("variants") > limit).select("key")
        )
        if hot_keys.isEmpty():
            break
        segments, cold_segments = split_by_keys(segments, hot_keys)
        completed_parts.append(cold_segments)
        reach = max(reach // SPLIT_WAYS, 1)
        segments = scratch.keep(_with_segment_id(_narrowed(segments, window, reach)))
    return reduce(DataFrame.unionByName, completed_parts, segments)


def _narrowed(segments: DataFrame, window: int, reach: int) -> DataFrame:
    """Split segments so that windows start under ``reach`` bytes before a new anchor, and re-key by its k-gram."""
    exploded = segments.withColumn(
        "shift", explode(sequence(lit(0), "lead", lit(reach)))
    )
    anchor = col("lead") - col("shift")
    lead = least(anchor, lit(reach - 1))
    subsegments = exploded.select(
        "row_key",
        xxhash64(
            "key", "shift", substring("data", anchor + 1, window - reach + 1)
        ).alias("key"),
        (col("start") + anchor - lead).alias("start"),
        lead.alias("lead"),
        "stretch",
        substring("data", anchor - lead + 1, lead + window).alias("data"),
    )
    return subsegments.where(length("data") >= window)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    powers = [
        np.cumprod(
            np.full(BLOCK_WINDOWS + window, pow(int(GOLDEN), sign, 2**64), np.uint64)
        )
        for sign in (1, -1)
    ]
    for chunk in iter_chunks(batches):
        row_indices, block_anchors = [], []
        for row_index, text in enumerate(chunk["text"].to_pylist()):
            for offset in range(0, len(text) - window + 1, BLOCK_WINDOWS):
                block = text[offset : offset + BLOCK_WINDOWS + window - 1]
                block_anchors.append(
                    _find_block_anchors(block, offset, window, reach, *powers)
                )
                row_indices += [row_index] * block_anchors[-1].shape[1]
        if block_anchors:
            names = ["row_key", "key", "start", "length", "lead", "stretch"]
            yield pa.record_batch(
                [chunk["row_key"].take(row_indices), *np.hstack(block_anchors)], names
            )


def _find_block_anchors(
    block: bytes,
    offset: int,
    window: int,
    reach: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> np.ndarray:
    """Return rows of key, segment start, segment length, lead (the anchor's offset in the segment) and stretch.

    Periodic text has an anchor in every period. A run of identical segments is emitted once, with ``stretch``
    holding the distance between the starts of its first and last segments.
    """
    kgram_length = window - reach + 1
    prefix_hashes = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(block, np.uint8) * powers[: len(block)], out=prefix_hashes[1:]
    )
    kgram_hashes = (
        (prefix_hashes[kgram_length:] - prefix_hashes[:-kgram_length])
        * inverse_powers[: len(block) - kgram_length + 1]
        * GOLDEN
    )

    # Pack the position into the low bits of each hash, so the sliding minimum also yields its position.
    minimizers = kgram_hashes >> 32 << 32 | np.arange(
        len(kgram_hashes), dtype=np.uint64
    )
    width = 1
    while width < reach:
        minimizers = np.minimum(minimizers[:-width], minimizers[width:])
        width = 2 * width
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    bounds = np.concatenate([[0], change_points, [len(minimizers)]])
    starts = bounds[:-1]
    ends = bounds[1:] + (window - 1)
    anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    keys = kgram_hashes[anchors].view(np.int64)

    is_run_start = np.ones(len(keys) + 1, bool)
    for i in np.flatnonzero(keys[1:] == keys[:-1]):
        is_run_start[i + 1] = (
            block[starts[i] : ends[i]] != block[starts[i + 1] : ends[i + 1]]
        )
    runs = np.array([keys, offset + starts, ends - starts, anchors - starts, -starts])[
        :, is_run_start[:-1]
    ]
    runs[-1] += starts[is_run_start[1:]]
    return runs


def _find_covered_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """For each segment with duplicate windows, yield the byte range [``first``, ``last``) that they cover."""
    for segments in _rebatch_by_key(batches):
        data = np.frombuffer(b"".join(segments["data"].to_pylist()), np.uint8)
        lengths = pc.binary_length(segments["data"]).to_numpy().astype(np.int64)
        anchor_offsets = segments["lead"].to_numpy()
        anchors = np.cumsum(lengths) - lengths + anchor_offsets
        group_sizes = np.unique(segments["key"].to_numpy(), return_counts=True)[1]
        suffixes = sort_suffixes(data, anchors, lengths - anchor_offsets, group_sizes)
        reversed_prefixes = sort_suffixes(
            data[::-1], len(data) - anchors, anchor_offsets, group_sizes
        )

        # Identical segments were aggregated before the sort, where they would have matched over their full length.
        has_copies = segments["copies"].to_numpy() > 1
        first = np.where(has_copies, 0, lengths)
        last = np.where(has_copies, lengths, 0)
        max_left_match = reversed_prefixes.longest_matches()
        max_right_match = suffixes.longest_matches()
        for distance in range(window - max_right_match.max(), max_left_match.max() + 1):
            candidates = np.flatnonzero(
                (max_left_match >= distance) & (max_right_match >= window - distance)
            )
            window_keys = (
                reversed_prefixes.classes(distance)[candidates]
                * (len(anchor_offsets) + 1)
                + suffixes.classes(window - distance)[candidates]
            )
            _, window_ids, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            duplicates = candidates[counts[window_ids] > 1]
            first[duplicates] = np.minimum(
                first[duplicates], anchor_offsets[duplicates] - distance
            )
            last[duplicates] = np.maximum(
                last[duplicates], anchor_offsets[duplicates] - distance + window
            )
        yield pa.record_batch(
            {"segment_id": segments["segment_id"], "first": first, "last": last}
        ).filter(first < last)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into batches of about ``SORT_BYTES``, never splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if pending else batch
        keys = pending["key"].to_numpy()
        lengths = pc.binary_length(pending["data"]).to_numpy()
        bytes_before_key = (np.cumsum(lengths, dtype=np.int64) - lengths)[
            np.searchsorted(keys, keys)
        ]
        split_points = [
            0,
            *(np.flatnonzero(np.diff(bytes_before_key // SORT_BYTES)) + 1).tolist(),
        ]
        for start, stop in pairwise(split_points):
            yield pending[start:stop]
        pending = pending[split_points[-1] :]
    if pending:
        yield pending


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.RecordBatch.from_pylist(
            [_remove_spans(**row) for row in chunk.to_pylist()], _RESULT
        )


def _remove_spans(doc_id: int | None, text: bytes, spans: list[dict] | None) -> dict:
    """Merge overlapping or adjacent spans and remove them from the text. ``spans`` must be sorted."""
    merged_spans: list[dict] = []
    for span in spans or ():
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)
    kept_ranges = zip(
        [0, *(merged["end"] for merged in merged_spans)],
        [*(merged["start"] for merged in merged_spans), len(text)],
    )
    kept_bytes = b"".join(text[start:end] for start, end in kept_ranges)
    return {
        "doc_id": doc_id,
        "n_bytes": len(text),
        "removed": merged_spans,
        "kept": kept_bytes,
    }
