"""Tests for sequence packing: token ids round-trip exactly and the cutting-stock solver matches known optima."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.errors import SizeLimitError
from riskloom.llm import packing
from riskloom.llm.cutting_stock import solve_knapsacks, plan_cuts, solve_relaxation
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_gapless,
    edge_case_rows,
    hypothesis_settings,
    make_documents_df,
    token_ids,
)


@pytest.mark.parametrize("sequence_length", [100, 1_000, 2_048])
def test_packs_each_token_exactly_once_on_edge_cases(
    spark, codec, tokenizer, large_scale, sequence_length
):
    rows = [
        *edge_case_rows(),
        (5_000, "a " * (sequence_length - 1)),
        (5_001, "a " * sequence_length),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("start", "size", "offset", "ids")}
    )
    packed = packing.pack_documents(
        docs_df, codec, 1, sequence_length, max_padding=1
    ).toArrow()
    expected = []
    for doc_id, text in rows:
        ids = np.array([*token_ids(tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), sequence_length):
            chunk = ids[start : start + sequence_length]
            expected.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    assert_same_rows(
        packed.select(["doc_id", "start", "length", "doc_tokens", "ids"]), expected
    )
    assert_gapless(packed, sequence_length)


def test_splits_remainders_just_over_half_a_sequence_to_avoid_padding(
    spark, codec, tokenizer
):
    text = " ".join("abcdefg"[n % 7] for n in range(2_048 + 1_099))
    packed = packing.pack_documents(
        make_documents_df(spark, [(n, text) for n in range(60)]), codec, 1
    ).toArrow()
    ids = np.array([*token_ids(tokenizer, text), 1], "<u4")
    chunk_bounds = [(0, 2_048), (2_048, 3_072), (3_072, 3_148)]
    expected = [
        (n, start, ids[start:end].tobytes())
        for n in range(60)
        for start, end in chunk_bounds
    ]
    assert_same_rows(packed.select(["doc_id", "start", "ids"]), expected)
    assert assert_gapless(packed, 2_048) < 0.01


def test_sequences_are_assembled_with_padding(spark, codec, tokenizer):
    packed_df = packing.pack_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        codec,
        end_id=1,
        sequence_length=6,
    )
    (sequence,) = packing.assemble_sequences(
        packed_df, pad_id=300, sequence_length=6
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids(tokenizer, "a b"),
        1,
        1,
        300,
        300,
    ]
    assert sequence.n_tokens == 4 and list(map(tuple, sequence.pieces)) == [
        (0, 1, 0, 3),
        (3, 2, 0, 1),
    ]


@pytest.mark.parametrize("common", [600, 700])
def test_sequence_count_is_near_lower_bound_with_skewed_lengths(
    spark, large_scale, common
):
    length_expr = f"IF(id % 3 = 0, {common}, pmod(xxhash64(id), 1500) + 1) AS length"
    packed = (
        packing.PackingLayout(
            spark.range(9_000).selectExpr("id AS doc_id", "0 AS start", length_expr)
        )
        .placed()
        .toArrow()
    )
    assert sorted(packed["doc_id"].to_pylist()) == list(range(9_000))
    assert_gapless(packed, 2_048)
    # A sequence fits at most two chunks longer than a third of it, or only one if that chunk exceeds two thirds.
    lengths = packed["length"].to_numpy()
    lower_bound = max(
        lengths.sum() / 2_048, ((lengths > 682).sum() + (lengths > 1_365).sum()) / 2
    )
    assert len(packed["sequence_id"].unique()) < 1.01 * lower_bound


def test_handles_empty_input_and_rejects_oversized_chunk(spark, codec):
    assert (
        packing.pack_documents(make_documents_df(spark, []), codec, 1).collect() == []
    )
    with pytest.raises(SizeLimitError):
        packing.PackingLayout(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 2049 AS length")
        )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins. The optimum is 6,000 of 51 + 26 + 23 and 3,000 of 27 + 27 + 23 + 23.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert sum(cut.times for cut in plan_cuts(demand)) == 9_000


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=40))
def test_cuts_meet_demand_exactly_and_stay_near_lp_relaxation(counts):
    demand = np.array([0, *counts])
    cuts = plan_cuts(demand)
    assert (sum(cut.pattern * cut.times for cut in cuts) == demand).all()
    assert all(cut.pattern @ np.arange(len(demand)) <= len(counts) for cut in cuts)
    if demand.any():
        assert sum(cut.times for cut in cuts) <= solve_relaxation(demand)[
            1
        ].sum() + len(counts)


@hypothesis_settings
@given(st.lists(st.floats(-1, 1), min_size=5, max_size=5))
def test_knapsack_finds_max_value_pattern(prices):
    prices = np.array([0, *prices])
    sizes = np.arange(6)
    all_patterns = np.array(
        [
            (0, *counts)
            for counts in product(*(range(5 // size + 1) for size in sizes[1:]))
        ]
    )
    for capacity, pattern in enumerate(solve_knapsacks(prices)):
        assert pattern @ sizes <= capacity
        assert pattern @ prices == pytest.approx(
            (all_patterns[all_patterns @ sizes <= capacity] @ prices).max()
        )
