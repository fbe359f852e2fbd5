"""T-occurrence search over inverted lists, using DivideSkip and MergeSkip from Li, Lu and Lu (ICDE 2008).

Near duplicates have many shingles that occur in exactly the same documents. These identical inverted lists are
deduplicated, and each remaining list is weighted by the number of lists it represents.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tierhouse.llm.arrays import splitmix64, find_run_starts

# Cost of a binary search probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085
_LONG_LIST, _STRETCHES = 32, 8


class InvertedList(NamedTuple):
    members: list[int]
    weight: int


def divide_skip(
    lists: Sequence[InvertedList], threshold: int, end: int, start: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield `(member, count)` for each member in `[start, end)` whose weighted count is at least `threshold`.

    The longest lists, whose combined weight stays below the threshold, are excluded from the merge. The short lists are
    merged, and only candidates that occur often enough in them are looked up in the long lists.
    """
    short_lists = sorted(lists, key=lambda entry: len(entry.members))
    long_lists = []
    long_weight = 0
    max_length = len(short_lists[-1].members) if short_lists else 1
    max_long_weight = min(
        threshold - 1, threshold / (_PROBE_COST * math.log2(max_length) + 1)
    )
    while short_lists and long_weight + short_lists[-1].weight <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1].weight
    for member, count in _merge_skip(short_lists, threshold - long_weight, start, end):
        upper_bound = count + long_weight
        for members, weight in long_lists:
            pos = bisect_left(members, member)
            if pos == len(members) or members[pos] != member:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield member, upper_bound


def _merge_skip(
    lists: Sequence[InvertedList], threshold: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    heap = [
        (members[bisect_left(members, start)], weight, list_index)
        for list_index, (members, weight) in enumerate(lists)
        if members[-1] >= start
    ]
    heapq.heapify(heap)
    while heap and heap[0][0] < end:
        member, count, popped = heap[0][0], 0, []
        # Pop the lists at this member, then keep popping while the total weight stays below the threshold.
        # Those lists cannot reach it on their own, so they can skip ahead to the new top of the heap.
        while heap and (heap[0][0] == member or count + heap[0][1] < threshold):
            popped.append(heapq.heappop(heap))
            count += popped[-1][1]
        if count >= threshold:
            yield member, count
            target = member + 1
        else:
            target = heap[0][0] if heap else end
        for _, weight, list_index in popped:
            members = lists[list_index].members
            pos = bisect_left(members, target)
            if pos < len(members):
                heapq.heappush(heap, (members[pos], weight, list_index))


class ShingleIndex:
    """Inverted index over a bounded number of sets. `sizes` also counts elements known to be unique to a set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
            order
        ]
        starts = find_run_starts(shingles[order])
        ends = np.append(starts[1:], len(set_ids))
        signatures = np.add.reduceat(splitmix64(set_ids.view(np.uint64) + 1), starts)
        _, unique_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )

        # `_marks` holds each set's size after the complementing below. The symmetric difference of two sets is the
        # sum of their `_marks` minus twice the weight of the lists that contain both.
        self._sizes, self._marks = sizes, sizes.copy()
        self._listed = np.zeros_like(sizes)
        self._lists = [[] for _ in sets]
        for start, end, weight in zip(
            starts[unique_indices], ends[unique_indices], weights.tolist()
        ):
            members = set_ids[start:end]
            if len(members) > max(_LONG_LIST, len(sets) / 2):
                # With many near duplicates every list is long. Storing the complement preserves symmetric differences.
                self._marks[members] -= weight
                members = np.delete(np.arange(len(sets)), members)
                self._marks[members] += weight
            if len(members) > 1:
                self._listed[members] += weight
                entry = InvertedList(members.tolist(), weight)
                for member in entry.members:
                    self._lists[member].append(entry)

    def similar(
        self, query: int, eligible: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        """Return the indices of eligible sets whose Jaccard similarity with set `query` is at least `similarity`.

        `eligible` is a boolean mask over the first `len(eligible)` sets. The lists are searched in ranges, each using
        the minimum overlap required by any set in or after that range as its threshold. The result is correct for any
        order of sets, but the search skips the most when they are sorted by increasing required overlap.
        """
        end, (numerator, denominator) = len(eligible), similarity.as_integer_ratio()
        max_distance = (
            (self._sizes[query] + self._sizes[:end])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        min_overlap = (self._marks[query] + self._marks[:end] - max_distance + 1) // 2
        needs_search = (
            eligible
            & (min_overlap > 0)
            & (min_overlap <= np.minimum(self._listed[query], self._listed[:end]))
        )
        overlaps = np.zeros(end, np.int64)
        candidates = np.flatnonzero(needs_search)
        thresholds = np.minimum.accumulate(min_overlap[candidates][::-1])[::-1]
        range_starts = find_run_starts(
            thresholds * _STRETCHES // (self._listed[query] + 1)
        )
        ranges = pairwise(
            [*candidates[range_starts].tolist(), *(candidates[-1:] + 1).tolist()]
        )
        for threshold, (start, stop) in zip(thresholds[range_starts].tolist(), ranges):
            for member, count in divide_skip(
                self._lists[query], threshold, stop, start
            ):
                overlaps[member] = count
        return np.flatnonzero(eligible & (overlaps >= min_overlap))
