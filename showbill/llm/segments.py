"""Find all maximal scoring segments of a sequence and compute their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    # Index of the nearest earlier candidate with a lower starting prefix sum, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those on either side of it, ordered by position.

    Uses the linear-time algorithm of Ruzzo and Tompa (ISMB 1999), iterating over positive scores only.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for start, sum_before, sum_after in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        end, lower_idx = start + 1, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].before >= sum_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].after >= sum_after:
                break
            predecessor = candidates[lower_idx]
            del candidates[lower_idx:]
            start = predecessor.start
            sum_before = predecessor.before
            lower_idx = predecessor.lower
        candidates.append(_Candidate(start, end, sum_before, sum_after, lower_idx))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]


def surprise(score: float, length: int, drift: float) -> float:
    """Return the negative log E-value of a segment with this score in a sequence of this length.

    The E-value is the number of such segments expected by chance. For a random walk that decreases by `drift` per
    step, the maximum segment score follows a Gumbel distribution, whose scale is 1 if the scores are log-odds
    (Karlin and Altschul, PNAS 1990).
    """
    return score - math.log1p(length * drift)


def joint_surprise(surprises: Sequence[float]) -> float:
    """Combine the surprise of several significant segments using the sum statistic of Karlin and Altschul (1993)."""
    count, total = len(surprises), sum(surprises)
    return max(
        *surprises,
        total
        - (count - 1) * math.log(total)
        + math.lgamma(count + 1)
        + math.lgamma(count),
    )
