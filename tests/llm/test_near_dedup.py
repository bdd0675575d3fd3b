"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import near_dedup, reach
from riskloom.llm.minhash import MinHash, circulant_minhash
from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_rows, make_documents_df, make_prose


def expected_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    """Return each row's id, shingle count, smallest id in its connected component, and whether the two ids match."""
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def mutate_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_on_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(60)]
    at_threshold = [
        (2_001, " ".join(words[:24])),
        (2_002, " ".join(words[:21]).upper()),
    ]
    below_threshold = [(2_003, " ".join(words[30:54])), (2_004, " ".join(words[30:50]))]
    short_docs = [
        (2_005, "ONE"),
        (2_006, "É b"),
        (2_007, "é b"),
        (None, make_prose(8, 200)),
    ]
    rows = [*edge_case_rows(), *at_threshold, *below_threshold, *short_docs]
    expected = expected_duplicate_groups(rows, 85)
    assert (2_002, 17, 2_001, False) in expected and (
        2_004,
        16,
        2_004,
        True,
    ) in expected
    assert_same_rows(
        near_dedup.near_duplicate_groups(make_documents_df(spark, rows), MinHash(85)),
        expected,
    )


def test_groups_clusters_chains_and_templates_without_pair_explosion(
    spark, large_scale, monkeypatch
):
    rng = random.Random(0)
    chain = [make_prose(1, 120)]
    while len(chain) < 40:
        chain.append(mutate_text(chain[-1], 2, rng))
    cluster = [
        mutate_text(make_prose(2, 150), rng.choice([0, 1, 1, 2, 3, 5]), rng)
        for _ in range(500)
    ]
    templated = [
        f"{make_prose(3, 80)} {make_prose(seed, rng.randint(6, 40))}"
        for seed in range(100, 500)
    ]
    rows = list(zip(rng.sample(range(10_000), 940), chain + cluster + templated))

    candidate_counts = []
    original_confirmed_links = near_dedup.confirmed_links

    def confirmed_links_spy(candidates_df, threshold_pct):
        candidate_counts.append(candidates_df.count())
        return original_confirmed_links(candidates_df, threshold_pct)

    monkeypatch.setattr(near_dedup, "confirmed_links", confirmed_links_spy)
    assert_same_rows(
        near_dedup.near_duplicate_groups(make_documents_df(spark, rows)),
        expected_duplicate_groups(rows, 80),
    )
    assert sum(candidate_counts) < 20 * len(rows)


def test_pivot_shingle_limit_does_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MAX_PIVOT_SHINGLES", 700)
    rng = random.Random(1)
    rows = [
        (n, mutate_text(make_prose(2, 150), rng.choice([1, 2, 2, 3, 3]), rng))
        for n in range(24)
    ]
    assert_same_rows(
        near_dedup.near_duplicate_groups(make_documents_df(spark, rows)),
        expected_duplicate_groups(rows, 80),
    )


def test_overlap_bounds_never_undercount_shingles_shared_across_components(
    spark, monkeypatch
):
    monkeypatch.setattr(reach, "USES_PER_SHARD", (50, 100))
    rng = random.Random(0)
    rows = [
        (node, node // 10, rng.sample(range(1_000, 1_900), 12) + [-1 - node // 10])
        for node in range(60)
    ]
    external_shingles = [
        {
            shingle
            for _, other, shingles in rows
            if other != component
            for shingle in shingles
        }
        for component in range(6)
    ]
    expected = {
        node: len(external_shingles[component].intersection(shingles))
        for node, component, shingles in rows
    }
    nodes_df = spark.createDataFrame(
        rows, "node long, component long, shingles array<long>"
    )
    assert (
        dict(reach.compute_overlap_bounds(nodes_df.repartition(5, "node")).collect())
        == expected
    )
    # In a single batch, the shingle shared by a component's ten nodes is frequent enough to be counted as external.
    assert dict(reach.compute_overlap_bounds(nodes_df.coalesce(1)).collect()) == {
        node: count + 1 for node, count in expected.items()
    }


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, make_prose(1, 99)),
        (3, make_prose(1, 99)),
        (4, make_prose(1, 100)),
        (4, make_prose(2, 50)),
    ]
    rows += [(5, None), (6, ""), (None, "a")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(name) for name in ("kept", "node", "first")}
    )
    expected = [rows[0], *rows[3:]]
    assert_same_rows(
        near_dedup.drop_near_duplicates(docs_df),
        [(*row, "kept", "node", "first") for row in expected],
    )


def test_handles_empty_input(spark):
    assert (
        near_dedup.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("shared", [20, 60, 85])
def test_circulant_minhash_collision_rate_matches_independent_hashes(shared):
    unions = np.random.default_rng(shared).integers(0, 2**32, (400, 100), np.uint32)
    size = (100 + shared) // 2
    left = unions[:, :size]
    right = unions[:, size - shared :]
    signatures = [
        circulant_minhash(sets.ravel(), np.arange(0, sets.size, sets.shape[1]), 120)
        for sets in (left, right)
    ]
    matches = signatures[0] == signatures[1]
    band_matches = matches.reshape(24, 5, -1).all(axis=1).sum(axis=0)
    band_prob = (shared / 100) ** 5
    assert matches.mean() == pytest.approx(shared / 100, abs=0.01)
    assert (band_matches.mean(), band_matches.var()) == pytest.approx(
        (24 * band_prob, 24 * band_prob * (1 - band_prob)), rel=0.2, abs=0.02
    )


def test_band_count_is_derived_from_threshold():
    assert [MinHash(threshold_pct).bands for threshold_pct in (80, 85, 100)] == [
        35,
        24,
        1,
    ]
