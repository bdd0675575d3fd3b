"""Tests for incremental token counts against a full re-encode of each edited text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.token_counts import SumTree, apply_edits, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    edge_case_rows,
    hypothesis_settings,
    make_documents_df,
    make_prose,
    token_ids,
)

_EDIT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "edit_no", "start", "n_deleted"], pa.int64())
    | {"inserted": pa.string()}
)


def make_edits_df(spark, edits: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_EDIT_SCHEMA.names, edit)) for edit in edits], _EDIT_SCHEMA
        )
    )


def test_token_counts_match_tokenizer_on_edge_cases(spark, codec_and_tokenizer):
    codec, tokenizer = codec_and_tokenizer
    rows = edge_case_rows()
    counts_df = count_tokens(
        make_documents_df(spark, rows).withColumn("n_tokens", F.lit("replaced")), codec
    )
    expected = [(*row, len(token_ids(tokenizer, row[1]))) for row in rows]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_token_counts_are_exact_after_two_batches_of_random_edits(
    spark, codec_and_tokenizer
):
    codec, tokenizer = codec_and_tokenizer
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 80])))
        for n in range(400)
    }
    counts_df = count_tokens(
        make_documents_df(spark, texts.items()), codec, leaf_bytes=6
    )
    for _ in range(2):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=1_200)):
            text, inserted = texts[doc_id], "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 25]))
            )
            start = rng.randint(0, len(text))
            n_deleted = rng.choice([0, 1, 2, 30, 900])
            texts[doc_id] = text[:start] + inserted + text[start + n_deleted :]
            edits.append((doc_id, edit_no, start, n_deleted, inserted))
        counts_df = apply_edits(
            counts_df, make_edits_df(spark, edits), codec, leaf_bytes=6
        )
    expected = [
        (doc_id, text, len(token_ids(tokenizer, text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_edit_to_long_document_reencodes_only_nearby_text(spark, codec, tokenizer):
    counts_df = count_tokens(
        make_documents_df(spark, [(1, make_prose(1, 30_000)), (2, make_prose(2, 100))]),
        codec,
    )
    edited_row, unchanged_row = sorted(
        apply_edits(
            counts_df, make_edits_df(spark, [(1, 0, 90_000, 9, "x")]), codec
        ).collect()
    )
    assert 0 < edited_row.reencoded_chars < 600 and unchanged_row.reencoded_chars == 0
    assert edited_row.n_tokens == len(token_ids(tokenizer, edited_row.text))


@pytest.mark.parametrize("edits_per_pass", [1, 100])
def test_apply_edits_handles_edge_cases(spark, codec, monkeypatch, edits_per_pass):
    monkeypatch.setattr("riskloom.llm.token_counts.EDITS_PER_PASS", edits_per_pass)
    rows = [
        (1, "a b"),
        (1, "c d"),
        (2, None),
        (3, "a b c"),
        (4, "a b"),
        (5, "a b c d"),
        (None, "a"),
    ]
    counts_df = count_tokens(make_documents_df(spark, rows), codec).withColumn(
        "char_tree", F.expr("IF(doc_id = 5, NULL, char_tree)")
    )
    edits = [
        *[(1, 0, None, None, " e")] * 2,
        (2, 0, 7, 7, "a"),
        (3, 1, -5, 2, None),
        (3, None, 4, 99, "d e"),
        (4, 0, 1, 0, " y"),
        (4, 0, 0, -1, "x "),
        (None, 0, 0, 9, ""),
        (77, 0, 0, 0, "lost"),
    ]
    expected = [
        (1, "a b e", 3),
        (1, "c d e", 3),
        (2, "a", 1),
        (3, "b d e", 3),
        (4, "x y a b", 4),
        (5, "a b c d", 4),
    ]
    edited_df = apply_edits(
        counts_df.withColumn("start", F.lit("mine")), make_edits_df(spark, edits), codec
    )
    assert_same_rows(
        edited_df.filter("start = 'mine'").select("doc_id", "text", "n_tokens"),
        [*expected, (None, "a", 1)],
    )


def test_preserves_input_columns_that_collide_with_temporary_columns(spark, codec):
    docs_df = make_documents_df(spark, [(1, "a b")]).selectExpr(
        "*", "'mine' AS _edits", "7 AS _earlier"
    )
    edited_df = apply_edits(
        count_tokens(docs_df, codec),
        make_edits_df(spark, [(1, 0, None, 0, " c")]),
        codec,
    )
    assert_same_rows(
        edited_df.select("text", "n_tokens", "_edits", "_earlier"),
        [("a b c", 3, "mine", 7)],
    )


def test_empty_tables(spark, codec):
    assert (
        apply_edits(
            count_tokens(make_documents_df(spark, []), codec),
            make_edits_df(spark, []),
            codec,
        ).collect()
        == []
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=20),
    st.integers(0, 19),
    st.integers(1, 5),
)
def test_sum_tree_is_consistent_after_leaf_update(leaves, leaf_index, value):
    tree = SumTree.over(leaves)
    leaf_index = leaf_index % len(leaves)
    tree[leaf_index] = leaves[leaf_index] = value
    assert tree.nodes == SumTree.over(leaves).nodes
    assert [tree.sum_before(n) for n in range(len(leaves))] == [
        sum(leaves[:n]) for n in range(len(leaves))
    ]
    assert [tree.leaf_at(offset) for offset in range(sum(leaves))] == [
        n for n, size in enumerate(leaves) for _ in range(size)
    ]
