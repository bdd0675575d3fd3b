"""Byte-pair encoding and decoding with a given tokenizer file.

Each task deduplicates the pre-tokens in its partition and applies merges to all of them in rank order
(see `pair_index`). The cost therefore scales with the partition's vocabulary, not its size, and there is no shuffle.
"""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    iter_batch_slices,
)
from riskloom.llm.columns import TEXT, batch_by_size
from riskloom.llm.pair_index import MergeTable, apply_merges
from riskloom.llm.pretokens import (
    ADDED_TOKEN_MARKER,
    PreTokenizer,
    byte_alphabet,
    spelt_bytes,
)
from riskloom.session import broadcast

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Partitions with more text than this are encoded in several pools of batches to bound task memory.
POOL_BYTES = 16 << 20


class Encoding(NamedTuple):
    """Dictionary-encoded texts. `offsets` splits `segments` by text; each segment indexes a list in (`tokens`, `bounds`)."""

    tokens: np.ndarray
    bounds: np.ndarray
    segments: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(
            lengths_to_offsets(np.diff(self.bounds)[self.segments])[self.offsets]
        )

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the offset of each text's first token."""
        lengths = np.diff(self.bounds)[self.segments]
        return (
            self.tokens[expand_ranges(self.bounds[self.segments], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in config["added_tokens"])
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file. Truncation and padding settings are ignored.

    The file is read on the driver. It defaults to `DEFAULT_TOKENIZER` in the directory set by the
    TOKENIZER_DIR environment variable. The codec's size depends on its vocabulary, not on the corpus.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._pre_tokenizer = PreTokenizer(config)
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array([vocab[byte] for byte in byte_alphabet()], np.int32)
        self._final_ids = np.array(
            [vocab[byte + word_suffix] for byte in byte_alphabet()], np.int32
        )

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._added = pa.array(
            [ADDED_TOKEN_MARKER + content for content in added_tokens.values()],
            pa.binary(),
        )
        self._added_ids = np.array(list(added_tokens), np.int32)
        # If no decoder is configured, decoding joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (spelt_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocab.items()
        } | added_tokens
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def encode_pool(self, batches: Sequence[pa.Array]) -> Iterator[Encoding]:
        """Encode batches of non-null texts together, yielding one encoding per batch."""
        return self._encode_segments(list(map(self._distinct_segments, batches)))

    def encode_stream(self, batches: Iterable[pa.Array]) -> Iterator[Encoding]:
        """Encode a stream of text batches one pool at a time, yielding one encoding per slice in input order."""
        slices = (texts[rows] for texts in batches for rows in iter_batch_slices(texts))
        sized_segments = (
            (texts.nbytes, self._distinct_segments(texts)) for texts in slices
        )
        for pool in batch_by_size(sized_segments, lambda batch: batch[0], POOL_BYTES):
            yield from self._encode_segments([segments for _, segments in pool])

    def _distinct_segments(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        segments, offsets = self._pre_tokenizer.segments(texts)
        return segments.dictionary_encode(), offsets

    def _encode_segments(
        self, batches: list[tuple[pa.DictionaryArray, np.ndarray]]
    ) -> Iterator[Encoding]:
        pooled = pa.concat_arrays(
            [segments.dictionary for segments, _ in batches]
        ).dictionary_encode()
        pre_tokens = self._pre_tokenizer.split(pooled.dictionary)
        # Arrow's memory pool retains freed memory, which would add to peak usage during the merges.
        pa.default_memory_pool().release_unused()
        tokens, bounds = self._encode_pre_tokens(*pre_tokens).ids()
        segment_ids = pooled.indices.to_numpy()
        for segments, offsets in batches:
            yield Encoding(
                tokens, bounds, segment_ids[segments.indices.to_numpy()], offsets
            )
            segment_ids = segment_ids[len(segments.dictionary) :]

    def _encode_pre_tokens(self, pre_tokens: pa.Array, offsets: np.ndarray) -> Encoding:
        # The added tokens come first in the dictionary, and are one symbol each.
        n_added = len(self._added)
        distinct = pa.concat_arrays([self._added, pre_tokens]).dictionary_encode()
        data, starts = to_byte_buffer(distinct.dictionary[n_added:])
        symbols = self._inner_ids[data]
        symbols[starts[1:] - 1] = self._final_ids[data[starts[1:] - 1]]
        symbols = np.append(self._added_ids, symbols)
        starts = np.append(np.arange(n_added), n_added + starts)
        return Encoding(
            *apply_merges(symbols, starts, self._merges),
            distinct.indices[n_added:].to_numpy(),
            offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(token_ids)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        token_bytes = self._spellings.take(pc.if_else(in_range, ids, None))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        joined = pc.binary_join(to_list_array(token_bytes, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids`, matching the `tokenizers` library's encoding of each full text without adding special tokens.

    Null or empty text produces an empty list. Special tokens that appear in the text map to their ids.
    Each input row produces one output row, regardless of document ids or duplicates, so empty input
    produces no rows. Other columns are preserved; an existing `token_ids` column is overwritten.
    """
    broadcast_codec = broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_list_array(*encoding.ids())
            for encoding in broadcast_codec.value.encode_stream(texts)
        )

    return docs.withColumn("token_ids", encode(F.expr(TEXT)))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_codec = broadcast(codec)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return encoded.withColumn("decoded_text", decode("token_ids"))
