"""Text features for the quality classifier: character class, stop word and repetition ratios."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    run_start_mask,
    flatten_lists,
    hash_strings,
    parent_indices,
    drop_empty_strings,
    split_words,
)
from riskloom.llm.columns import TEXT, make_text_udf
from riskloom.llm.stop_words import STOP_WORDS

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>=^~_\\",
    "bars": "|",
    "brackets": "()[]{}",
}
_REPETITION_FEATURES = (
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)
_RATIO_FEATURES = (*_BYTE_CLASSES, "stop_words", *_REPETITION_FEATURES)
# The square root of each ratio is also a feature, which makes a linear model sensitive to small values.
FEATURES = (*_RATIO_FEATURES, *(f"root_{name}" for name in _RATIO_FEATURES))

# Added to the denominator of byte ratios, so a short text such as "No." does not get an inflated uppercase ratio.
_SMOOTHING_BYTES = 20

_BYTE_CLASS_IDS = {
    ord(char): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES.values())
    for char in chars
}
_BYTE_CLASS_LOOKUP = np.array(
    [_BYTE_CLASS_IDS.get(byte, len(_BYTE_CLASSES)) for byte in range(256)]
)


def _repetition_ratios(
    hashes: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's items that repeat any earlier item and that repeat its most frequent item."""
    keys = np.sort(row_ids << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_row_ids = keys[run_starts] >> 40
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_row_ids, repeats)
    totals = np.maximum(np.bincount(row_ids, minlength=n_texts), 1)
    return np.bincount(run_row_ids, repeats, n_texts) / totals, max_repeats / totals


def _features(texts: pa.Array) -> pa.ListArray:
    (data, offsets), n_texts, n_classes = (
        to_byte_buffer(texts),
        len(texts),
        len(_BYTE_CLASSES) + 1,
    )
    class_freqs = np.bincount(
        parent_indices(offsets) * n_classes + _BYTE_CLASS_LOOKUP[data],
        minlength=n_texts * n_classes,
    )
    class_freqs = (
        class_freqs.reshape(-1, n_classes)[:, :-1]
        / (np.diff(offsets) + _SMOOTHING_BYTES)[:, None]
    )

    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words)
    row_ids = parent_indices(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    is_stop_word = pc.is_in(words, pa.array(STOP_WORDS)).to_numpy(zero_copy_only=False)
    stop_word_ratios = np.bincount(row_ids, is_stop_word, n_texts) / n_words
    bigram_ends = np.flatnonzero(~run_start_mask(row_ids))
    doubled_words = (
        np.bincount(
            row_ids[bigram_ends],
            hashes[bigram_ends - 1] == hashes[bigram_ends],
            n_texts,
        )
        / n_words
    )
    repeated_bigrams, _ = _repetition_ratios(
        3 * hashes[bigram_ends - 1] + hashes[bigram_ends], row_ids[bigram_ends], n_texts
    )

    lines, offsets = drop_empty_strings(*flatten_lists(pc.split_pattern(texts, "\n")))
    repeated_lines, _ = _repetition_ratios(
        hash_strings(lines), parent_indices(offsets), n_texts
    )
    repetitions = [
        doubled_words,
        *_repetition_ratios(hashes, row_ids, n_texts),
        repeated_bigrams,
        repeated_lines,
    ]
    ratios = np.column_stack([class_freqs, stop_word_ratios, *repetitions]).astype(
        np.float32
    )
    return to_list_array(
        np.hstack([ratios, np.sqrt(ratios)]).ravel(),
        len(FEATURES) * np.arange(n_texts + 1),
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Add a `features` array in `FEATURES` order, based only on the full text. Null or empty texts get all zeros."""
    return docs.withColumn(
        "features", make_text_udf(_features, "array<float>")(F.expr(TEXT))
    )
