"""Byte-pair encoding (BPE) merges: repeatedly merge the best-ranked adjacent pair, breaking ties leftmost first.

Merges never cross the boundary of a segment, such as a word. Short segments are merged in vectorized batches, one
candidate per segment and step. Long segments use a heap to keep the cost near linear. Both paths give the same result.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tierhouse.llm.arrays import splitmix64

# A candidate packs its rank, position and merged symbol into one integer, so the minimum is the next merge to apply.
FIELD_BITS = 21
_FIELD_MASK = 2**FIELD_BITS - 1
_NO_CANDIDATE = 2**62

ABSORBED_SYMBOL = -1
INERT_SYMBOL = _FIELD_MASK

_GRID_WIDTHS = (*range(1, 13), 14, 16, 20, 32, 64, 256)
_GRID_CELLS = 2**17


class MergeRules:
    """BPE merge rules `(left, right, merged, rank)` over symbol ids. `INERT_SYMBOL` never appears in a rule."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left, right, merged, rank = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(_encode_pair(left, right))
        self._entries = np.append(rank << 2 * FIELD_BITS | merged, _NO_CANDIDATE)

    def apply(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        dropout: float = 0.0,
        keys: np.ndarray | None = None,
    ) -> np.ndarray:
        """Apply the merge rules within each segment delimited by `offsets`.

        A merged symbol is stored at its first position, and its remaining positions are set to `ABSORBED_SYMBOL`.

        `dropout` is the fraction of candidate merges to skip. They are selected deterministically by hashing the
        segment's key in `keys`, the candidate's position in the segment and the merged symbol.
        """
        symbols = symbols.astype(np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        keys = np.zeros(len(starts), np.uint64) if keys is None else keys
        dropout_cutoff = int(dropout * 2**64)
        for prev_width, width in pairwise(_GRID_WIDTHS):
            segments = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(segments), _GRID_CELLS // width):
                batch = segments[batch_start : batch_start + _GRID_CELLS // width]
                self._merge_side_by_side(
                    symbols, starts[batch], lengths[batch], keys[batch], dropout_cutoff
                )
        for segment in np.flatnonzero(lengths > _GRID_WIDTHS[-1]):
            self._merge_with_heap(
                symbols[offsets[segment] : offsets[segment + 1]],
                int(keys[segment]),
                dropout_cutoff,
            )
        return symbols

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._entries[self._pairs.get_indexer(_encode_pair(left, right))]
            | positions << FIELD_BITS
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout_cutoff: int,
    ) -> None:
        """Merge a batch of segments in place.

        Each segment is a grid column, treated as a doubly linked list and padded with `INERT_SYMBOL` at both ends.
        """
        n_segments = len(starts)
        row = np.arange(-1, lengths.max() + 1)[:, None]
        data_cells = np.flatnonzero((row >= 0) & (row < lengths))
        source_indices = (starts + row).ravel()[data_cells]
        cells = np.arange(len(row) * n_segments)
        grid = np.full(len(cells), INERT_SYMBOL)
        candidates = np.full(len(cells), _NO_CANDIDATE)
        grid[data_cells] = symbols[source_indices]
        prev_pos = cells - n_segments
        next_pos = cells + n_segments
        cell_keys = (keys + (row << FIELD_BITS).astype(np.uint64)).ravel()
        left_cells = slice(n_segments, -2 * n_segments)
        candidates[left_cells] = self._candidates(
            grid[left_cells], grid[2 * n_segments : -n_segments], cells[left_cells]
        )
        while True:
            best = candidates[left_cells].reshape(-1, n_segments).min(axis=0)
            best = best[best < _NO_CANDIDATE]
            if not len(best):
                break
            pos = best >> FIELD_BITS & _FIELD_MASK
            merged = best & _FIELD_MASK
            if dropout_cutoff:
                candidates[pos] = _NO_CANDIDATE
                should_merge = (
                    splitmix64(cell_keys[pos] + merged.view(np.uint64))
                    >= dropout_cutoff
                )
                pos = pos[should_merge]
                merged = merged[should_merge]
            before, right_pos = prev_pos[pos], next_pos[pos]
            after = next_pos[right_pos]
            grid[pos], grid[right_pos], candidates[right_pos] = (
                merged,
                ABSORBED_SYMBOL,
                _NO_CANDIDATE,
            )
            next_pos[pos], prev_pos[after] = after, pos
            left = np.concatenate([before, pos])
            right = np.concatenate([pos, after])
            candidates[left] = self._candidates(grid[left], grid[right], left)
        symbols[source_indices] = grid[data_cells]

    def _merge_with_heap(
        self, segment: np.ndarray, key: int, dropout_cutoff: int
    ) -> None:
        symbols = [*segment.tolist(), INERT_SYMBOL]
        prev_pos = list(range(-1, len(segment)))
        next_pos = list(range(1, len(segment) + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = _encode_pair(symbols[left], symbols[right])
            if pair in self._pairs:
                entry = int(self._entries[self._pairs.get_loc(pair)])
                heapq.heappush(
                    heap, (entry >> 2 * FIELD_BITS, left, entry & _FIELD_MASK, pair)
                )

        for i in range(len(segment) - 1):
            push_candidate(i, i + 1)
        while heap:
            _, pos, merged, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            is_stale = _encode_pair(symbols[pos], symbols[right_pos]) != pair
            if (
                is_stale
                or splitmix64(key + (pos << FIELD_BITS) + merged) < dropout_cutoff
            ):
                continue
            symbols[pos], symbols[right_pos] = merged, ABSORBED_SYMBOL
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos], pos)
            push_candidate(pos, next_pos[pos])
        segment[:] = symbols[:-1]


def _encode_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Encode a symbol pair as a unique integer.

    The odd multiplier exceeds every symbol id and spreads the pairs across hash table buckets.
    """
    return left * 2_654_435_761 + right
