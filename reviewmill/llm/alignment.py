"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The score of the best local alignment and its word offsets in the passage, end exclusive."""

    points: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment, or None if it scores below ``min_score``, which must be positive."""
    if MATCH_SCORE * np.isin(item, passage, kind="sort").sum() < min_score:
        return None
    score, item_end, passage_end = _find_best_cell(item, passage)
    if score < min_score:
        return None
    # Find the start by aligning backwards from the best cell, which reaches the same score there.
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Compute the scoring matrix row by row and return (score, row, column) for its first maximum."""
    gap_costs = -GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
                row[1:] + GAP_SCORE,
            ),
            0,
        )
        # Horizontal gaps depend on the previous cell; adding the gap costs turns the recurrence into a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = (int(row[col_idx]), row_idx, col_idx)
    return best_cell
