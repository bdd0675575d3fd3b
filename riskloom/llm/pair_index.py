"""Apply byte-pair merges to a batch of pre-tokens, using an inverted index from each pair to its positions."""

import heapq
from collections.abc import Sequence

import numpy as np

from riskloom.llm.arrays import run_start_mask

# Sentinel that separates pre-tokens and marks positions consumed by a merge. It is never part of a pair.
_GAP = -1
_NO_RANK = -1
_POSITIONS_PER_PASS = 1 << 19


class MergeTable:
    """BPE merge rules as (left, right, merged) token ids, in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.left, self.right, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = self.left << 32 | self.right
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_RANK
        )


class _PairIndex:
    """A doubly linked list of symbols, with an index from each active merge rank to its pair's start positions.

    Uses lazy deletion: stale positions stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, table: MergeTable):
        self.symbols, self._table = symbols, table
        self._after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._rank_at = np.full(len(symbols), _NO_RANK, np.int32)
        self._positions: dict[int, bytearray] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols) - 1, _POSITIONS_PER_PASS):
            self._register(
                np.arange(start, min(start + _POSITIONS_PER_PASS, len(symbols) - 1))
            )

    def merge_all(self) -> None:
        while self._active:
            rank = heapq.heappop(self._active)
            candidates = np.frombuffer(self._positions.pop(rank), np.int32).astype(
                np.intp
            )
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(rank, valid_positions)

    def _register(self, positions: np.ndarray) -> None:
        """Index each position under the rank of the pair that currently starts there."""
        ranks = self._table.ranks(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        ranks = ranks[order]
        position_buffer = positions[order].astype(np.int32).data
        run_starts = run_start_mask(ranks).nonzero()[0]
        bounds = [*run_starts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[run_starts].tolist(), bounds, bounds[1:]):
            if rank in self._positions:
                self._positions[rank] += position_buffer[start:end]
            elif rank != _NO_RANK:
                self._positions[rank] = bytearray(position_buffer[start:end])
                heapq.heappush(self._active, rank)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        if self._table.left[rank] == self._table.right[rank]:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self._table.merged[rank],
            _GAP,
        )
        self._rank_at[right_positions] = _NO_RANK
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._register(np.concatenate([self._before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run of identical symbols, since the pairs overlap and merge left to right."""
        is_run_start = np.ones(len(positions), bool)
        indices = np.arange(len(positions))
        is_run_start[1:] = self._after[positions[:-1]] != positions[1:]
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each list of symbols until no merge rule applies, and return the tokens with their new offsets."""
    index = _PairIndex(
        np.insert(symbols.astype(np.int32, copy=False), offsets, _GAP), table
    )
    index.merge_all()
    token_positions = np.flatnonzero(index.symbols != _GAP)
    return index.symbols[token_positions], np.searchsorted(
        token_positions, offsets + np.arange(len(offsets))
    )
