"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantized to level 1 + floor(log2(c)), and the key is inserted once for each level up to that
one. A lookup probes levels 1, 2, ... until the first miss. It never underestimates the level, and overestimates
it for about 1% of keys. All bits for an insertion fall in one 64-bit word, so each probe needs a single
memory access. Keys are sharded by their high bits, and each shard is sized for its own contents.
"""

from typing import NamedTuple

import numpy as np

from reviewmill.llm.words import GOLDEN, mix64

BITS_PER_INSERTION = 12
NUM_HASHES = 5
MAX_LEVEL = 63


class LogFrequencyFilter(NamedTuple):
    """The concatenated 64-bit words of all shards, with each shard's start offset and a final end offset."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level by repeated membership probes. Level 0 means the key was never inserted."""
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        shard_offsets = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_idx, masks = _locate_bits(
                keys[active_idx], level, shard_sizes[active_idx]
            )
            active_idx = active_idx[
                self.words[shard_offsets[active_idx] + word_idx] & masks == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, as 64-bit words, from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(
            words, *_locate_bits(keys[levels >= level], level, np.uint64(len(words)))
        )
    return words


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID. The mapping is monotonic, so sorted keys are grouped by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric midpoint of its range."""
    lower_bounds = 2.0 ** np.arange(MAX_LEVEL)
    return np.append(0.0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def _locate_bits(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the shard and the bitmask for each key at the given level."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN) % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * NUM_HASHES, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), masks
