"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

Suffixes are first bucketed by their leading q-gram, and each points at its bucket. A bucket whose
suffixes share `h` bytes is then sorted by the pointers of the suffixes `h` bytes later, and split.
Pointers are updated immediately, so that later refinements compare longer prefixes (Schürmann and
Stoye, "An incomplex algorithm for fast suffix array construction", 2007). In the final array,
suffixes that start with the same window are adjacent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_string_array,
    to_byte_buffer,
    run_start_mask,
    sliding_byte_windows,
    lengths_to_offsets,
    expand_ranges,
    slice_bytes,
)
from riskloom.llm.repeats import (
    SPANS_TYPE,
    ExcerptExtractor,
    merge_spans,
    remove_repeats,
)

WINDOW_BYTES = 400
# Each step refines whole buckets totalling about this many suffixes, after which their new pointers take effect.
SUFFIXES_PER_STEP = 1 << 14


class SuffixArray:
    """Suffix array of `data`. `order` holds the suffix positions, sorted by at least their first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        size = len(data)
        self._depth, self._q = depth, min(8, depth)
        self._grams = sliding_byte_windows(data, ">u8") >> np.uint64(64 - 8 * self._q)
        self.order = np.argsort(self._grams)
        # For each suffix, including the empty one: its bucket's first slot and known common prefix length.
        self._pointer = np.full(size + 1, -1, np.int32)
        self._shared = np.full(size + 1, self._q, np.int32)

        slots = self._split(np.arange(size), self._grams[self.order])
        while len(slots):
            step_starts = np.searchsorted(
                slots, np.unique(self._pointer[self.order[slots[::SUFFIXES_PER_STEP]]])
            )
            slots = np.concatenate(
                [self._refine(buckets) for buckets in np.split(slots, step_starts[1:])]
            )

    def _refine(self, slots: np.ndarray) -> np.ndarray:
        """Sort the buckets in `slots` by their successor suffixes' pointers and return the slots left to refine."""
        suffixes = self.order[slots]
        successors = np.minimum(suffixes + self._shared[suffixes], len(self.order))
        keys = self._pointer[suffixes].astype(np.int64) << 32 | (
            self._pointer[successors] + 1
        )
        self._shared[suffixes] = np.minimum(
            self._shared[suffixes] + self._shared[successors], self._depth
        )
        key_order = np.argsort(keys)
        self.order[slots] = suffixes[key_order]
        return self._split(slots, keys[key_order])

    def _split(self, slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots left to refine."""
        is_start = run_start_mask(sorted_keys)
        suffixes = self.order[slots]
        self._pointer[suffixes] = np.maximum.accumulate(slots * is_start)
        is_singleton = is_start & np.roll(is_start, -1)
        return slots[~is_singleton & (self._shared[suffixes] < self._depth)]

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Flag each position in `starts` whose `depth`-byte window also occurs at another position in `starts`."""
        is_selected, is_repeated = np.zeros((2, len(self.order)), bool)
        is_selected[starts] = True
        ranked = self.order[is_selected[self.order]]
        same_bucket = self._pointer[ranked[:-1]] == self._pointer[ranked[1:]]
        # Refinement may split on a byte beyond the window, so also compare adjacent suffixes in different buckets.
        candidates = np.flatnonzero(~same_bucket)
        for offset in (
            self._depth - self._q,
            *range(0, self._depth - self._q, self._q),
        ):
            candidates = candidates[
                self._grams[ranked[candidates] + offset]
                == self._grams[ranked[candidates + 1] + offset]
            ]
        pairs = np.concatenate([np.flatnonzero(same_bucket), candidates])
        is_repeated[ranked[pairs]] = is_repeated[ranked[pairs + 1]] = True
        return is_repeated[starts]


@dataclass(frozen=True)
class SuffixArraySearch:
    """Finds repeated windows of bytes. Implements `repeats.RepeatSearch`."""

    window: int
    shard_bytes: int = 1 << 18
    result_type = (
        f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
    )

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return to_byte_buffer(texts)

    def excerpter(self, texts: pa.Array) -> ExcerptExtractor:
        data, offsets = to_byte_buffer(texts)
        raw = data.tobytes()
        return lambda rows, starts, lengths: slice_bytes(
            raw, offsets[rows] + starts, offsets[rows] + starts + lengths
        )

    def repeated(self, excerpts: pa.Array, copy_counts: np.ndarray) -> np.ndarray:
        data, offsets = to_byte_buffer(excerpts)
        windows = np.diff(offsets) - self.window + 1
        return SuffixArray(data, self.window).repeated(
            expand_ranges(offsets[:-1], windows)
        ) | np.repeat(copy_counts > 1, windows)

    def cut(self, texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        data, offsets = to_byte_buffer(texts)
        merged, n_removed, keep_mask = merge_spans(spans, offsets)
        kept_bytes = to_string_array(
            data[keep_mask], offsets - lengths_to_offsets(n_removed), pa.binary()
        )
        names = ["kept_bytes", "n_bytes", "n_removed", "removed_spans"]
        return pa.StructArray.from_arrays(
            [kept_bytes, np.diff(offsets), n_removed, merged], names
        )


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window of `window_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or lie in one document, but never span
    two. Adds `kept_bytes`, `n_bytes`, `n_removed` and `removed_spans` (merged spans, as zero-based byte offsets).
    A span may split a multi-byte character; use `drop_partial_characters` to get valid text.

    Null or empty text has no bytes, and text shorter than a window is unchanged. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats. Long texts are not truncated. Other
    columns are preserved unless they share a name with an output column, and empty input returns no rows.
    """
    return remove_repeats(docs, SuffixArraySearch(window_bytes))


def drop_partial_characters() -> Column:
    """Return the `text` of a `remove_repeated_bytes` result without its fully or partially removed characters."""
    # Trim the remaining segments to UTF-8 character boundaries. A character has at most three continuation bytes.
    is_boundary = "substring(raw, at + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    next_boundary = f"filter(sequence(span.start + span.length, span.start + span.length + 3), at -> {is_boundary})[0]"
    prev_boundary = (
        f"filter(sequence(span.start, span.start - 3), at -> {is_boundary})[0]"
    )
    begins = f"array_prepend(transform(removed_spans, span -> {next_boundary}), 0L)"
    ends = f"array_append(transform(removed_spans, span -> {prev_boundary}), n_bytes)"
    segments = f"zip_with({begins}, {ends}, (begin, end) -> string(substring(raw, begin + 1, end - begin)))"
    return F.expr(
        f"IF(n_removed = 0, text, transform(array(binary(text)), raw -> array_join({segments}, ''))[0])"
    )
