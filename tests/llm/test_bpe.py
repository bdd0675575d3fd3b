"""Tests for BPE encoding and decoding against the `tokenizers` package and a naive pair-by-pair merge loop."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import bpe
from riskloom.llm.arrays import to_list_array
from riskloom.llm.pair_index import MergeTable, apply_merges
from riskloom.llm.pretokens import PLAIN_RANGES
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXT_STRATEGY,
    edge_case_rows,
    hypothesis_settings,
    make_documents_df,
    make_prose,
    token_ids,
)


def encode_batches(codec, *batches: list[str]) -> list[list[int]]:
    encodings = codec.encode_stream(pa.array(texts, pa.string()) for texts in batches)
    return [
        ids
        for encoding in encodings
        for ids in to_list_array(*encoding.ids()).to_pylist()
    ]


def test_encode_and_decode_match_reference_on_edge_cases(spark, codec_and_tokenizer):
    codec, tokenizer = codec_and_tokenizer
    rows = edge_case_rows()
    docs_df = make_documents_df(spark, rows).withColumns(
        {"token_ids": F.lit("replaced"), "decoded_text": F.lit(0)}
    )
    expected = [
        (*row, ids := token_ids(tokenizer, row[1]), tokenizer.decode(ids, False))
        for row in rows
    ]
    assert_same_rows(
        bpe.decode_documents(bpe.encode_documents(docs_df, codec), codec), expected
    )


def test_handles_empty_input(spark, codec):
    result_df = bpe.decode_documents(
        bpe.encode_documents(make_documents_df(spark, []), codec), codec
    )
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "text",
        "token_ids",
        "decoded_text",
    ]


@hypothesis_settings
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), min_size=1, max_size=4
    )
)
def test_encode_matches_reference_on_arbitrary_text(codec_and_tokenizer, texts):
    codec, tokenizer = codec_and_tokenizer
    assert encode_batches(codec, texts) == [
        token_ids(tokenizer, text) for text in texts
    ]


def test_encode_matches_reference_on_all_plain_characters(codec, tokenizer):
    texts = [
        f"a{chr(codepoint)}.{chr(codepoint) * 2}"
        for low, high in PLAIN_RANGES
        for codepoint in range(low, high + 1)
    ]
    assert encode_batches(codec, texts) == [
        token_ids(tokenizer, text) for text in texts
    ]


def test_encoding_is_independent_of_pool_size(codec, monkeypatch):
    batches = [[make_prose(seed, 50), ""] for seed in range(6)]
    expected = encode_batches(codec, *batches)
    monkeypatch.setattr(bpe, "POOL_BYTES", 500)
    assert encode_batches(codec, *batches) == expected


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=30), max_size=5))
def test_apply_merges_matches_naive_implementation(words):
    merges = [
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (3, 3, 5),
        (1, 2, 6),
        (4, 0, 7),
        (1, 1, 8),
        (5, 3, 9),
    ]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def naive_merge(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, i = min(candidates)
            word = [*word[:i], merges[rank][2], *word[i + 2 :]]
        return word

    result = apply_merges(
        np.array(sum(words, []), np.int32),
        np.cumsum([0, *map(len, words)]),
        MergeTable(merges),
    )
    assert to_list_array(*result).to_pylist() == list(map(naive_merge, words))


def test_decode_skips_unknown_ids_and_handles_invalid_utf8(codec_and_tokenizer):
    codec, tokenizer = codec_and_tokenizer
    decoded = codec.decode(
        pa.array([None, [], [500, None, -1, 99_999, 501], [127]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        "",
        "",
        tokenizer.decode([500, 501]),
        tokenizer.decode([127]),
    ]


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(str(tmp_path / "dropout.json"))
