"""Document fingerprints from locally consistent parsing.

A text's bytes are parsed into phrases, the phrases into longer ones, and so on up to a single root.
Boundaries come from deterministic coin tossing (Cole and Vishkin, 1986), which depends only on a few
neighbours, so a substring parses identically at any position, except near its ends (Mehlhorn, Sundar
and Uhrig, "Maintaining dynamic sequences under equality tests in polylogarithmic time", 1997). A
phrase is identified by a hash of its children's hashes, so ids match across tasks without a shared dictionary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    run_start_mask,
    mix64,
    expand_ranges,
    iter_batch_slices,
)
from riskloom.llm.columns import TEXT, make_text_udf

SKETCH_BINS = 128
# Shorter phrases are excluded from the sketch because unrelated texts in the same language share them.
MIN_PHRASE_BYTES = 8

# Four rounds reduce 64-bit hashes to six labels, so a phrase has fewer than sixteen children.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("sketch", ">u2", SKETCH_BINS)])
_HASH_SENTINEL = np.iinfo(np.uint64).max


class PhraseLevel(NamedTuple):
    """The phrases at one parse tree level, in text order: row index, byte range, hash (`name`) and root flag."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray
    is_root: np.ndarray


def _phrase_starts(hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase. Adjacent `hashes` must differ; `is_first` marks the start of each text."""
    labels = hashes
    text_starts = np.flatnonzero(is_first)
    for _ in range(_COIN_TOSS_ROUNDS):
        # Replace each label with the index and value of the lowest bit that differs from its left neighbour.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return np.flatnonzero(
        is_first | is_peak & ~np.roll(is_first, 1) & ~np.roll(is_first, -1)
    )


def parse(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield the parse tree levels of all texts, bottom-up. A text is omitted from the levels above its root."""
    data, offsets = to_byte_buffer(texts)
    active_rows = np.flatnonzero(np.diff(offsets))
    hashes = _BYTE_HASHES[data]
    starts = np.arange(len(data), dtype=np.int32)
    is_first = np.zeros(len(data), bool)
    is_first[offsets[active_rows]] = True
    while len(hashes):
        # Coin tossing requires adjacent values to differ, so first collapse each run of equal hashes into one hash.
        run_starts = np.flatnonzero(run_start_mask(hashes) | is_first)
        hashes = (
            hashes[run_starts]
            + np.diff(run_starts, append=len(hashes)).view(np.uint64) * GOLDEN_RATIO_64
        )
        is_first = is_first[run_starts]
        phrase_starts = _phrase_starts(hashes, is_first)
        hashes *= _POSITION_MULTIPLIERS[
            expand_ranges(0, np.diff(phrase_starts, append=len(hashes)))
        ]
        hashes = mix64(np.add.reduceat(hashes, phrase_starts))
        starts = starts[run_starts[phrase_starts]]
        is_first = is_first[phrase_starts]

        row = active_rows[np.cumsum(is_first) - 1]
        is_last = np.roll(is_first, -1)
        lengths = np.where(is_last, offsets[row + 1], np.roll(starts, -1)) - starts
        is_root = is_first & is_last
        yield PhraseLevel(row, starts - offsets[row], lengths, hashes, is_root)
        if is_root.any():
            active_rows = row[is_first & ~is_last]
            hashes = hashes[~is_root]
            starts = starts[~is_root]
            is_first = is_first[~is_root]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    min_hashes = np.full(len(texts) * SKETCH_BINS, _HASH_SENTINEL)
    for level in parse(texts):
        fingerprints["root"][level.row[level.is_root]] = level.name[level.is_root]
        eligible = np.flatnonzero((level.length >= MIN_PHRASE_BYTES) | level.is_root)
        hashes = level.name[eligible]
        np.minimum.at(
            min_hashes,
            level.row[eligible] * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64),
            hashes,
        )
    fingerprints["sketch"] = np.where(
        min_hashes == _HASH_SENTINEL, 0, min_hashes // SKETCH_BINS % 0xFFFF + 1
    ).reshape(-1, SKETCH_BINS)
    hex_digits = fingerprints.tobytes().hex()
    width = 2 * _FINGERPRINT_DTYPE.itemsize
    return pa.array(
        [
            hex_digits[start : start + width]
            for start in range(0, len(hex_digits), width)
        ],
        pa.string(),
    )


def fingerprint(text: Column | str) -> Column:
    """Compute a text's hex fingerprint: its root hash, then two bytes of the minimum phrase hash in each of 128 bins."""
    return make_text_udf(_compute_fingerprints, "string")(F.coalesce(text, F.lit("")))


def estimate_similarity(left: str, right: str) -> str:
    """Build a SQL expression that estimates the Jaccard similarity of two texts' phrase sets from their fingerprints.

    It evaluates to 1 for equal texts, including empty ones, and to null if either fingerprint is null.
    """
    sketch_start = _FINGERPRINT_DTYPE.fields["sketch"][1] + 1
    left_bin, right_bin = (f"substring(pair[{side}], at, 2)" for side in (0, 1))
    bin_match = f"CASE WHEN {left_bin} != {right_bin} THEN 0 WHEN {left_bin} != X'0000' THEN 1 END"
    used_bins = f"array_compact(transform(sequence({sketch_start}, {_FINGERPRINT_DTYPE.itemsize}, 2), at -> {bin_match}))"
    match_flags = (
        f"transform(array(array(unhex({left}), unhex({right}))), pair -> {used_bins})"
    )
    similarity = f"transform({match_flags}, bins -> try_divide(size(array_remove(bins, 0)), size(bins)))[0]"
    return f"CASE WHEN {left} = {right} THEN 1D WHEN {left} != {right} THEN {similarity} END"


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column that depends only on the text, so equal texts and duplicate rows get the same value.

    Null or empty text gets an all-zero fingerprint, and long texts are not truncated. There is no shuffle, ids are
    ignored, and empty input produces no rows. Other columns are preserved; an existing `fingerprint` is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def phrase_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return the phrases of at least `min_bytes` as (doc_id, level, start, length, signature), with offsets in bytes.

    Documents that share a passage share the signatures within it, regardless of offset. Null or empty text produces no rows.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            for height, level in enumerate(parse(batch_slice["text"]), 1):
                row, start, length, signature, _ = (
                    column[level.length >= min_bytes] for column in level
                )
                columns = [
                    batch_slice["doc_id"].take(row),
                    np.full(len(row), height),
                    start,
                    length,
                    signature.view(np.int64),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "level", "start", "length", "signature"]
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return texts.mapInArrow(
        extract_phrases,
        "doc_id long, level long, start long, length long, signature long",
    )
