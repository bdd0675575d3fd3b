"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from riskloom.llm import repeats, suffix_array_dedup
from riskloom.llm.anchors import AnchorScanner
from riskloom.llm.substring_dedup import (
    build_subtree,
    partition_by_prefix,
    remove_repeated_passages,
)
from riskloom.llm.suffix_array_dedup import (
    SuffixArray,
    remove_repeated_bytes,
    drop_partial_characters,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    edge_case_rows,
    hypothesis_settings,
    make_documents_df,
    make_prose,
)


def brute_force_remove_repeats(
    sequences: list, window: int
) -> list[tuple[list, int, int, list]]:
    """Return (retained units, total count, removed count, removed spans) for each sequence."""
    counts = Counter(
        units[start : start + window]
        for units in sequences
        for start in range(len(units) - window + 1)
    )
    results = []
    for units in sequences:
        removed_mask = [False] * len(units)
        for start in range(len(units) - window + 1):
            if counts[units[start : start + window]] > 1:
                removed_mask[start : start + window] = [True] * window
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(units)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            unit for unit, is_removed in zip(units, removed_mask) if not is_removed
        ]
        results.append(
            (
                retained,
                len(units),
                sum(removed_mask),
                [{"start": span[0], "length": len(span)} for span in spans],
            )
        )
    return results


def expected_passages(rows: list[tuple], window: int) -> list[tuple]:
    results = brute_force_remove_repeats(
        [tuple((text or "").encode().split()) for _, text in rows], window
    )
    return [
        (*row, b" ".join(retained).decode(), *rest)
        for row, (retained, *rest) in zip(rows, results)
    ]


def expected_bytes(rows: list[tuple], window: int) -> list[tuple]:
    results = brute_force_remove_repeats(
        [(text or "").encode() for _, text in rows], window
    )
    return [
        (*row, bytes(retained), *rest) for row, (retained, *rest) in zip(rows, results)
    ]


parametrize_removers = pytest.mark.parametrize(
    ("remove", "expected", "window"),
    [
        (remove_repeated_passages, expected_passages, 35),
        (remove_repeated_bytes, expected_bytes, 400),
    ],
    ids=["words", "bytes"],
)


@parametrize_removers
def test_matches_reference_on_edge_cases(spark, large_scale, remove, expected, window):
    rows = edge_case_rows()
    assert_same_rows(remove(make_documents_df(spark, rows)), expected(rows, window))


@parametrize_removers
def test_matches_reference_with_short_windows_and_small_alphabet(
    spark, remove, expected, window
):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    short_window = 11 if remove is remove_repeated_passages else 22
    assert_same_rows(
        remove(make_documents_df(spark, rows), short_window),
        expected(rows, short_window),
    )


@parametrize_removers
def test_finds_repeats_when_skewed_anchors_are_split(
    spark, monkeypatch, remove, expected, window
):
    rows = [
        (
            n,
            f"{make_prose(n + 100, 25)} {make_prose(1, 70)} {make_prose(-n - 9_000, 25)}",
        )
        for n in range(1_500)
    ]
    rows += [
        (n, f"{make_prose(n, 5)} {'to and fro ' * (40 + n % 30)}{make_prose(9 * n, 5)}")
        for n in range(2_000, 3_200)
    ]
    recorded_results = []
    find_skewed_anchors = repeats.crowded_anchors
    monkeypatch.setattr(
        repeats,
        "crowded_anchors",
        lambda *args: recorded_results.append(find_skewed_anchors(*args))
        or recorded_results[0],
    )
    assert_same_rows(remove(make_documents_df(spark, rows)), expected(rows, window))
    assert len(recorded_results[0]) >= 2


@parametrize_removers
def test_handles_empty_tables_and_column_collisions(spark, remove, expected, window):
    assert remove(make_documents_df(spark, [])).collect() == []
    colliding_columns = {
        name: F.lit("mine")
        for name in ("start", "anchor", "content", "n_removed", "_spans", "_id")
    }
    (row,) = remove(
        make_documents_df(spark, [(1, "ha " * 200)]).withColumns(colliding_columns)
    ).collect()
    assert (row.start, row.anchor, row.content) == ("mine",) * 3 and row.n_removed in (
        200,
        600,
    )


def test_keeps_repeats_shorter_than_window(spark):
    rows = [(1, "x a b c y"), (2, "z a b c w"), (3, "p q r s"), (4, "o p\tq  r\ns")]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), 4
    ).select("doc_id", "kept_text")
    assert_same_rows(
        deduplicated_df, [(1, "x a b c y"), (2, "z a b c w"), (3, ""), (4, "o")]
    )


def test_drops_partial_utf8_characters(spark):
    # In UTF-8, "é" and "©" share their last byte, and "ä" and "ö" share their first.
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, [(1, "1é-shared-ä2"), (2, "3©-shared-ö4")]), 8
    )
    assert_same_rows(
        deduplicated_df.select("n_removed", drop_partial_characters()),
        [(10, "12"), (10, "34")],
    )


def test_documents_are_shuffled_once(spark, data_dir):
    deduplicated_df = remove_repeated_bytes(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), min_size=40, max_size=300),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_bucket_refinement_sorts_suffixes(values, n_repeats, depth):
    data = bytes(values[: len(values) // n_repeats] * n_repeats)
    starts = np.arange(len(data) - depth + 1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array_dedup, "SUFFIXES_PER_STEP", 4)
        suffix_array = SuffixArray(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array.order
    ]
    assert prefixes == sorted(prefixes) and sorted(suffix_array.order) == list(
        range(len(data))
    )
    counts = Counter(data[start : start + depth] for start in starts)
    assert suffix_array.repeated(starts).tolist() == [
        counts[data[start : start + depth]] > 1 for start in starts
    ]


def test_partition_by_prefix_limits_group_size_on_skewed_input():
    words = np.random.default_rng(0).choice(4, 5_000, p=[0.7, 0.1, 0.1, 0.1])
    windows = sliding_window_view(words, 35)
    groups = list(partition_by_prefix(windows, np.arange(len(windows)), 64))
    assert max(map(len, groups)) <= 64
    assert sorted(np.concatenate(groups)) == list(range(len(windows)))


@hypothesis_settings
@given(st.lists(st.integers(0, 2), min_size=8, max_size=80))
def test_leaf_parent_depth_equals_longest_common_prefix_length(words):
    windows = sliding_window_view(np.array(words), 6)
    tree = build_subtree(windows, np.ones(len(windows)))
    lcp_lengths = np.cumprod(windows[:, None] == windows[None, :], axis=2).sum(axis=2)
    np.fill_diagonal(lcp_lengths, 0)
    assert (
        tree.node_depth[tree.leaf_parent].tolist() == lcp_lengths.max(axis=1).tolist()
    )


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=90), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_equal_windows_get_equal_anchors_at_every_level(texts, window):
    symbols = np.array(sum(texts, []), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    skewed_anchors = np.empty(0, np.int64)
    for _ in range(3):
        anchors = [
            ((row, offset), anchor)
            for batch in AnchorScanner(window, skewed_anchors).scan(symbols, offsets)
            for row, start, n_windows, anchor in zip(*batch[:4])
            for offset in range(start, start + n_windows)
        ]
        expected_positions = [
            (row, offset)
            for row, text in enumerate(texts)
            for offset in range(len(text) - window + 1)
        ]
        assert [position for position, _ in anchors] == expected_positions
        window_anchor_pairs = {
            (tuple(texts[row][offset : offset + window]), anchor)
            for (row, offset), anchor in anchors
        }
        assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))
        skewed_anchors = np.union1d(
            skewed_anchors, np.array([anchor for _, anchor in anchors[::7]], np.int64)
        )
