"""Vectorised helpers for tasks. A batch of lists is held as flat values plus the offsets at which the lists begin."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Texts are worked on in slices of about this size, which keeps temporary arrays small.
SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the list that holds each of the flat `positions`."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges (start, length), one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value opens a run of equal values."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values and zero-based offsets of lists. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Cut bytes into strings or binary values without copying them."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and zero-based offsets of strings or binary values without nulls."""
    _, bounds, data = strings.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        bounds, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: bytes, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """For each position, the eight bytes from there on as one number, with zeros beyond the end."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than ASCII white space, and the offset of each text's first one."""
    return drop_empty_strings(
        *flatten_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))
    )


def drop_empty_strings(
    strings: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    filled = pc.binary_length(strings).to_numpy() > 0
    if filled.all():
        return strings, offsets
    return strings.filter(filled), offsets - np.searchsorted(
        np.flatnonzero(~filled), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    n_parts = (lengths + 7) >> 3
    starts = np.repeat(offsets[:-1], n_parts) + 8 * expand_ranges(0, n_parts)
    remaining = (np.repeat(offsets[1:], n_parts) - starts).astype(np.uint64)
    parts = sliding_byte_windows(data, "<u8")[starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    totals = np.zeros(len(parts) + 1, np.uint64)
    np.cumsum(mix64(parts + remaining * GOLDEN_RATIO_64), out=totals[1:])
    return np.diff(totals[lengths_to_offsets(n_parts)])


def iter_batch_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes."""
    _, offsets = to_byte_buffer(texts)
    cuts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist() or [0]
    return map(slice, cuts, [*cuts[1:], len(texts)])
