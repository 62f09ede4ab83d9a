"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Stack index of the nearest earlier candidate with a lower ``total_before``, or -1 if there is none.
    lower: int


def maximal_segments(
    positions: Iterable[int], scores: Iterable[float], background_score: float
) -> list[Segment]:
    """Return the maximal scoring segments of a sequence with positive ``scores`` at ascending ``positions``.

    All other positions have the negative ``background_score``. A segment is maximal if it scores higher than each of
    its proper subsegments and is not contained in a longer segment with the same property.
    """
    stack: list[_Candidate] = []
    positive_total = 0.0
    for i, (position, score) in enumerate(zip(positions, scores, strict=True)):
        first = position
        total_before = positive_total + background_score * (position - i)
        total_after = total_before + score
        positive_total = positive_total + score
        lower_idx = len(stack) - 1
        while lower_idx >= 0:
            candidate = stack[lower_idx]
            if candidate.total_before < total_before:
                if candidate.total_after >= total_after:
                    break
                first = candidate.first
                total_before = candidate.total_before
                del stack[lower_idx:]
            lower_idx = candidate.lower
        stack.append(_Candidate(first, position, total_before, total_after, lower_idx))
    return [
        Segment(entry.first, entry.last, entry.total_after - entry.total_before)
        for entry in stack
    ]
