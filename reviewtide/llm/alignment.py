"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment ``score`` and the half-open passage range that first achieves it."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of ``query`` and ``passage``, one matrix row at a time.

    Each cell packs its score into the upper 32 bits and its alignment start into the lower 32, so
    no traceback is needed. A cumulative maximum resolves all gaps in a row in one vectorized step.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(initial_row, row + (GAP << 32))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(np.argmax(row >> 32))
        score, start = divmod(int(row[end]), 1 << 32)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
