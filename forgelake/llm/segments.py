"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment, with the cumulative scores before (`low`) and after (`high`) it.

    `lower` is the index of the nearest preceding candidate with a smaller `low`, or -1 if there is none.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position.

    Ties are broken in favour of the shorter segment.
    """
    candidates: list[_Candidate] = []
    running_total = 0.0
    for position, score in enumerate(scores):
        first, low = position, running_total
        running_total += score
        if score <= 0:
            continue
        prev_index = len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= running_total:
                break
            to_merge = candidates[prev_index]
            del candidates[prev_index:]
            first = to_merge.first
            low = to_merge.low
            prev_index = to_merge.lower
        candidates.append(_Candidate(first, position, low, running_total, prev_index))
    return [
        Segment(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in candidates
    ]
