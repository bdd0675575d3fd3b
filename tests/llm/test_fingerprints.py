"""Tests for locally consistent parsing and the fingerprints derived from it."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import fingerprints
from tests.llm.corpora import (
    edge_case_rows,
    hypothesis_settings,
    make_documents_df,
    make_prose,
)


def phrases_by_level(
    texts: list[str], row: int = 0
) -> list[list[tuple[int, int, int]]]:
    """Return the phrases of `texts[row]` at each parse level as (start, length, signature) tuples."""
    levels = fingerprints.parse(pa.array(texts, pa.string()))
    row_levels = [
        list(zip(*(column[level.row == row].tolist() for column in level[1:4])))
        for level in levels
    ]
    return [level for level in row_levels if level]


def names(text: str, min_bytes: int) -> set[int]:
    return {
        signature
        for level in phrases_by_level([text])
        for _, length, signature in level
        if length >= min_bytes
    }


@hypothesis_settings
@given(
    st.lists(
        st.text("abé", max_size=60) | st.text(max_size=200), min_size=1, max_size=4
    )
)
def test_levels_partition_text_and_at_least_halve_regardless_of_batch(texts):
    for row, text in enumerate(texts):
        levels = phrases_by_level(texts, row)
        size = len(text.encode())
        assert levels == phrases_by_level([text])
        for level, previous_count in zip(levels, [size, *map(len, levels)]):
            assert np.cumsum([0, *(length for _, length, _ in level)]).tolist() == [
                *(start for start, _, _ in level),
                size,
            ]
            assert len(level) <= max(previous_count // 2, 1)
        assert not text or len(levels[-1]) == 1


def test_parsing_is_shift_invariant_except_at_passage_boundaries():
    passage = make_prose(1, 3_000)
    baseline_levels = phrases_by_level([passage])
    for shift in range(1, 12):
        shifted_levels = phrases_by_level(
            [make_prose(2, 20)[:shift] + passage + make_prose(3, shift)]
        )
        for baseline, shifted in zip(baseline_levels, shifted_levels):
            assert {signature for _, _, signature in baseline[5:-3]} <= {
                signature for _, _, signature in shifted
            }


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), (1, "a" * 3_000), (2, "ab"), (3, "ba")]
    ).withColumn("fingerprint", F.lit(0))
    rows = fingerprints.with_fingerprints(docs_df).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == docs_df.count() and len(pairs) == len(dict(pairs)) == len(
        {fingerprint for _, fingerprint in pairs}
    )
    assert set(dict(pairs)[""]) == {"0"}
    assert fingerprints.with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_estimated_similarity_approximates_phrase_jaccard(spark):
    text = make_prose(1, 2_000)
    other = make_prose(2, 2_000).upper()
    pairs = [
        (text, other[:offset] + text[offset:]) for offset in (10, 3_000, 7_000, 11_000)
    ] + [(text, other)]
    jaccard = [
        len(names(a, 8) & names(b, 8)) / len(names(a, 8) | names(b, 8))
        for a, b in pairs
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (text, text), ("", None), ("", text), ("a", "b")], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        *(fingerprints.fingerprint(name).alias(name) for name in "ab")
    )
    estimates = [
        row[0]
        for row in fingerprints_df.selectExpr(
            fingerprints.estimate_similarity("a", "b")
        ).collect()
    ]
    assert estimates[:5] == pytest.approx(jaccard, abs=0.12) and estimates[5:] == [
        1,
        1,
        0,
        0,
    ]
    assert jaccard[0] > 0.95 and jaccard[-1] < 0.01


def test_phrase_signatures_locate_shared_passage(spark):
    texts = {
        1: f"{make_prose(2, 31)} {make_prose(1, 300)}",
        2: f"{make_prose(1, 300)} {make_prose(3, 50)}",
        3: make_prose(4, 300),
        4: None,
    }
    phrases_by_signature = {}
    for row in fingerprints.phrase_signatures(
        make_documents_df(spark, texts.items())
    ).collect():
        phrases_by_signature.setdefault(row.signature, {})[row.doc_id] = texts[
            row.doc_id
        ].encode()[row.start : row.start + row.length]
    shared = [by_doc for by_doc in phrases_by_signature.values() if len(by_doc) > 1]
    assert len(shared) > 10 and all(
        by_doc.keys() == {1, 2} and by_doc[1] == by_doc[2] for by_doc in shared
    )
