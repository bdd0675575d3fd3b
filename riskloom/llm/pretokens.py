"""Split texts into pre-tokens, the units within which byte-pair merges are applied.

The tokenizer file's normaliser and splitter define the result, but they are slow. The common
configuration that lowercases and removes whitespace has a fast path: texts are first split into words,
which can be deduplicated, and words containing only plain characters are split with vectorised operations.
"""

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    to_list_array,
    to_string_array,
    to_byte_buffer,
    run_start_mask,
    flatten_lists,
    split_words,
)

# Added tokens, such as an end-of-text marker, become pre-tokens prefixed with this byte, which never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# The configuration that enables the fast path, as it appears in a tokenizer file.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that never compose, expand or begin a contraction, and that behave the same in all Unicode versions:
# ASCII and Latin, Cyrillic, dashes and quotes, unified ideographs, Hangul syllables.
PLAIN_RANGES = (
    (0x21, 0x26),
    (0x28, 0x7E),
    (0xA1, 0x12F),
    (0x131, 0x24F),
    (0x400, 0x482),
    (0x2010, 0x2027),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_NOT_PLAIN = (
    "[^" + "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in PLAIN_RANGES) + "]"
)
_LETTER, _NUMBER, _OTHER = range(3)


def byte_alphabet() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary.

    Printable bytes other than space map to themselves; the rest map to consecutive code points from 256.
    """
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


_TO_BYTES = {ord(character): byte for byte, character in enumerate(byte_alphabet())}


def spelt_bytes(token: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return token.translate(_TO_BYTES).encode("latin-1")


class PreTokenizer:
    """Applies the normalisation and pre-tokenisation steps of a tokenizer file."""

    def __init__(self, config: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._steps = Tokenizer.from_str(json.dumps(config | empty_model))
        self._added = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        pipeline = (config["normalizer"] or {}).get("normalizers"), config[
            "pre_tokenizer"
        ].get("pretokenizers")
        self._by_words = pipeline == (_WORD_NORMALISERS, _WORD_SPLITTERS)
        categories = (
            unicodedata.category(chr(code_point))[0]
            for code_point in range(PLAIN_RANGES[-1][1] + 1)
        )
        self._kinds = np.array(
            [
                {"L": _LETTER, "N": _NUMBER}.get(category, _OTHER)
                for category in categories
            ],
            np.int8,
        )

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return segments that can be encoded independently, and the offset of each text's first segment."""
        return (
            split_words(texts) if self._by_words else (texts, np.arange(len(texts) + 1))
        )

    def split(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the bytes of all pre-tokens, and the offset of each segment's first pre-token."""
        if not self._by_words:
            return flatten_lists(self._split_any(segments))
        fallback = pc.match_substring_regex(segments, _NOT_PLAIN)
        for token in self._added:
            fallback = pc.or_(fallback, pc.match_substring(segments, token))
        fallback = fallback.to_numpy(zero_copy_only=False)
        combined = pa.concat_arrays(
            [
                self._split_plain(segments.filter(~fallback)),
                self._split_any(segments.filter(fallback)),
            ]
        )
        return flatten_lists(
            combined.take(
                np.where(
                    fallback,
                    (~fallback).sum() + np.cumsum(fallback),
                    np.cumsum(~fallback),
                )
                - 1
            )
        )

    def _split_plain(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pc.utf8_lower(words))
        char_classes = self._kinds[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = run_start_mask(char_classes) | (
            char_classes == _NUMBER
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return to_list_array(
            to_string_array(data, starts, pa.binary()), np.searchsorted(starts, offsets)
        )

    def _split_any(self, segments: pa.Array) -> pa.ListArray:
        normaliser = self._steps.normalizer
        splitter = self._steps.pre_tokenizer

        def split_segment(segment: str) -> list[bytes]:
            pre_tokens = []
            for i, part in enumerate(self._added_pattern.split(segment)):
                if i % 2:
                    pre_tokens.append(ADDED_TOKEN_MARKER + part.encode())
                elif part:
                    normalised = normaliser.normalize_str(part) if normaliser else part
                    pre_tokens += (
                        spelt_bytes(token)
                        for token, _ in splitter.pre_tokenize_str(normalised)
                    )
            return pre_tokens

        return pa.array(
            list(map(split_segment, segments.to_pylist())), pa.list_(pa.binary())
        )
