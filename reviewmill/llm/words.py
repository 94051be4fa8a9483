"""Splitting and hashing many texts at once inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of about this size, which bounds a task's arrays. No text is ever cut.
PIECE_BYTES = 2**21
# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts, one text after the other."""

    tokens: pa.Array
    # The number of each word's text.
    owner: np.ndarray
    # Where each text's words begin, followed by the number of all words.
    bounds: np.ndarray

    def run_starts(self, length: int) -> np.ndarray:
        """Where ``length`` words in a row belong to one text."""
        last = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(last)] == last)


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    """Consecutive ranges of the texts with about ``PIECE_BYTES`` each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
        if stop > start
    ]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, divided by the size of their ``text`` column."""
    for batch in batches:
        for part in get_chunk_slices(batch["text"]):
            yield batch[part]


def split_words(texts: pa.Array) -> Words:
    """Split at spaces, tabs and line breaks."""
    lists = pc.ascii_split_whitespace(texts)
    tokens = lists.flatten()
    owner = pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(tokens), 0)
    owner = owner.filter(filled).to_numpy()
    return Words(
        tokens.filter(filled), owner, np.searchsorted(owner, np.arange(len(texts) + 1))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values in which each bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole string, computed eight bytes at a time straight from Arrow's buffer."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    padded = (data[offsets[0] : offsets[-1]].to_pybytes() if data else b"") + bytes(8)
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    lengths = np.diff(offsets)
    chunk_counts = np.maximum(lengths + 7, 8) // 8
    skipped = 8 * positions_within_groups(chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - skipped).view(np.uint64)
    chunks = eights[
        np.repeat(offsets[:-1] - offsets[0], chunk_counts) + skipped
    ] << 8 * (8 - np.minimum(remaining, 8))
    sums = np.cumsum(mix64(chunks + (remaining + 1) * GOLDEN))[
        np.cumsum(chunk_counts) - 1
    ]
    return np.diff(sums, prepend=np.uint64(0))


def extend_ngram_hashes(grams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """The hashes of n-grams that are one word longer."""
    return mix64(grams * GOLDEN + next_words)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
