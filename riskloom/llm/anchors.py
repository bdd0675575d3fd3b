"""Anchors (minimizers): shuffle keys that co-locate equal text windows far more cheaply than one key per window.

A window's anchor is the minimum hash of its n-grams, so equal windows have equal anchors (Roberts et
al., "Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows
usually share an anchor, forming a *run*. An anchor is *hot* if it has too many distinct runs for one
task. To reduce skew, its windows are re-keyed using longer n-grams, up to the full window length.
Hashes are used only for partitioning, never to decide that two texts are equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import GOLDEN_RATIO_64, run_start_mask, parent_indices_at

# Number of windows scanned per block, which also bounds the length of a run.
BLOCK_WINDOWS = 1 << 16


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. `variant` hashes a run's symbols; a `periodic` run may have duplicate windows."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    variant: np.ndarray
    periodic: np.ndarray


def gram_lengths(window_size: int) -> list[int]:
    """Return the n-gram length for each anchor level, from a third of the window up to the full window."""
    lengths = [max(window_size // 3, 1)]
    while lengths[-1] < window_size:
        lengths.append(window_size - (window_size - lengths[-1]) // 8)
    return lengths


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class AnchorScanner:
    """Splits texts into anchor runs. `hot_anchors` is a sorted array of the hot anchors from all levels."""

    def __init__(self, window_size: int, hot_anchors: np.ndarray):
        self._window = window_size
        self._crowded = hot_anchors
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._powers = np.cumprod(np.full(BLOCK_WINDOWS + window_size, GOLDEN_RATIO_64))
        self._inverse_powers = (
            np.cumprod(np.full(BLOCK_WINDOWS + window_size, inverse)) * GOLDEN_RATIO_64
        )

    def scan(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[AnchorRuns]:
        """Yield anchor runs that cover every window of every text exactly once."""
        last_starts = offsets[1:] - self._window
        boundaries = np.concatenate([offsets, last_starts + 1])
        for base in range(0, len(symbols) - self._window + 1, BLOCK_WINDOWS):
            block = symbols[base : base + BLOCK_WINDOWS + self._window - 1]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
            anchors, is_last_gram = self._anchors(prefix_sums)

            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[(boundaries >= base) & (boundaries < base + len(anchors))]
                - base
            ] = True
            starts = np.flatnonzero(is_run_start)
            n_windows = np.diff(starts, append=len(anchors))
            # A run can only contain duplicate windows if its anchor recurs as the last n-gram of a later window.
            periodic = np.logical_or.reduceat(is_last_gram & ~is_run_start, starts)
            variant = (
                prefix_sums[starts + n_windows + self._window - 1] - prefix_sums[starts]
            ) * self._inverse_powers[starts]
            row = parent_indices_at(offsets, base + starts)
            columns = (
                row,
                base + starts - offsets[row],
                n_windows,
                anchors[starts],
                variant.view(np.int64),
                periodic,
            )
            within_text = base + starts <= last_starts[row]
            yield AnchorRuns(*(column[within_text] for column in columns))

    def _anchors(self, prefix_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor of each window in a block, and whether it is the hash of the window's last n-gram."""
        min_length, *longer_lengths = gram_lengths(self._window)
        anchors, is_last_gram = self._level(prefix_sums, min_length)
        for gram_length in longer_lengths:
            starts = np.flatnonzero(run_start_mask(anchors))
            lower, upper = (
                np.searchsorted(self._crowded, anchors[starts], side)
                for side in ("left", "right")
            )
            if (lower == upper).all():
                break
            is_hot = np.repeat(lower < upper, np.diff(starts, append=len(anchors)))
            for coarse, fine in zip(
                (anchors, is_last_gram), self._level(prefix_sums, gram_length)
            ):
                np.copyto(coarse, fine, where=is_hot)
        return anchors, is_last_gram

    def _level(
        self, prefix_sums: np.ndarray, gram_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = (
            (prefix_sums[gram_length:] - prefix_sums[:-gram_length])
            * self._inverse_powers[: len(prefix_sums) - gram_length]
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, self._window - gram_length + 1)
        return anchors, hashes[self._window - gram_length :] == anchors
