"""Maximal scoring segments of a sequence, and the statistical significance of their scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal segment, in order and in linear time.

    The maximal segments are the highest-scoring segment and, recursively, those on either side of
    it (Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences",
    ISMB 1999). Each candidate points to the nearest earlier one that starts at a lower prefix sum,
    and merges with it if the new candidate also ends higher. Only positive scores are visited.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0], np.cumsum(scores, dtype=float)])
    candidates = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
        strict=True,
    ):
        current = _Candidate(start, start + 1, low, high, len(candidates) - 1)
        while current.lower >= 0:
            previous = candidates[current.lower]
            if previous.low < current.low:
                if previous.high >= current.high:
                    break
                del candidates[current.lower :]
                current.start, current.low = previous.start, previous.low
            current.lower = previous.lower
        candidates.append(current)
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]


@dataclass(slots=True)
class _Candidate:
    start: int
    end: int
    low: float
    high: float
    lower: int


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for segment scores in random text.

    The expected number of segments scoring at least ``s`` in ``n`` tokens is
    ``rate * n * exp(-decay * s)``, so the maximum score follows a Gumbel distribution (Karlin and
    Altschul, PNAS 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_tokens: int, n_segments: int, total_score: float
    ) -> ExtremeValueDistribution:
        """Fit to random text by maximum likelihood, with a pseudocount to keep estimates finite."""
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each score, for a text of ``n_tokens`` tokens."""
        return self.decay * scores - np.log(self.rate * np.maximum(n_tokens, 1))
