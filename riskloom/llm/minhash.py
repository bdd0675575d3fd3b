"""Word shingles and their circulant MinHash signatures.

Classic MinHash needs one permutation per hash value. This variant needs only two: the first randomises
the set's elements, and the second, circularly shifted by k, gives hash value k (Li and Li, "C-MinHash: Improving
Minwise Hashing with Circulant Permutation", 2022). Both permute the 32-bit integers arithmetically,
so no lookup table is stored or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    run_start_mask,
    hash_strings,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)

SIGNATURE_TYPE = "n_shingles long, digest binary, bands array<long>"

# Odd multipliers from published 32-bit mixing functions: MurmurHash3's finaliser, and Wellons' low-bias hash.
_SCATTER_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_CIRCULANT_MULTIPLIERS = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)


def permute(values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """Apply a permutation of the unsigned 32-bit integers. Each step is invertible."""
    values = values * multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values


def circulant_minhash(
    elements: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute signatures, one per column, for the non-empty sets of 32-bit `elements` that begin at `starts`."""
    permuted = permute(elements, _SCATTER_MULTIPLIERS)
    shifts = np.arange(1, n_hashes + 1, dtype=np.uint32)
    return np.array(
        [
            np.minimum.reduceat(
                permute(permuted - shift, _CIRCULANT_MULTIPLIERS), starts
            )
            for shift in shifts
        ]
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`.

    The number of bands, each with `band_rows` hash values, is chosen so that a pair exactly at the threshold
    shares no bucket with probability at most `miss_rate`. More similar pairs have a far lower false negative rate.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(pc.ascii_lower(texts))
        n_words = np.diff(offsets)
        # Zero-pad each text so that one with too few words still forms a single shingle.
        padded = np.insert(
            hash_strings(words), np.repeat(offsets[1:], self.shingle_words), 0
        )
        hashes = padded[: len(padded) - self.shingle_words + 1]
        for position in range(1, self.shingle_words):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded[position : position + len(hashes)]
            )
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        hashes = mix64(
            hashes[
                expand_ranges(
                    offsets[:-1] + self.shingle_words * np.arange(len(texts)), counts
                )
            ]
        )

        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct = run_start_mask(hashes)
        distinct[offsets[:-1][counts > 0]] = True
        return hashes[distinct], lengths_to_offsets(distinct)[offsets]

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's full shingle set as sorted 64-bit hashes."""
        hashes, offsets = self._shingles(texts)
        return to_list_array(hashes.view(np.int64), offsets)

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit digest and LSH band hashes. Empty sets have no band hashes."""
        hashes, offsets = self._shingles(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        min_hashes = circulant_minhash(
            hashes.astype(np.uint32),
            offsets[:-1][sizes > 0],
            self.bands * self.band_rows,
        )
        bands = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in range(self.band_rows):
            bands = mix64(bands * GOLDEN_RATIO_64 + min_hashes[row :: self.band_rows])
        bands = to_list_array(
            bands.T.ravel().view(np.int64), lengths_to_offsets(self.bands * (sizes > 0))
        )
        fields = [sizes, pa.array(digests, pa.binary()), bands]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "bands"])
