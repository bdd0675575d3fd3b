"""Tests for distributed primitives: results must be exact, and no single task may receive all rows of a hot key."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from riskloom.errors import SchemaError, SizeLimitError
from riskloom.functions.numbers import money_sum
from riskloom.functions.sql import literal
from riskloom.operators import joins, ordering
from riskloom.operators.distributions import exact_quantiles
from riskloom.operators.frames import collect_at_most
from riskloom.operators.sampling import with_stratified_split, stratified_sample
from riskloom.plans.fraud_analysis import fraud_rate_by_amount_band
from tests.builders import HUB_ACCOUNT, make_dataframe
from tests.comparison import assert_same_rows


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def skewed(spark):
    return spark.range(0, 24_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5000) AS key"
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, large_scale):
    lookup_df = spark.range(-1, 4000).selectExpr("nullif(id, -1) AS key", "id AS found")
    joined_df = joins.lookup_join(
        skewed(spark), lookup_df, ["key"], "left", null_safe=True
    )
    rows = joined_df.selectExpr(
        "key", "found", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == 24_000
    assert all(
        row.found == (-1 if row.key is None else row.key if row.key < 4000 else None)
        for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 8000
    assert len({row.task for row in rows if row.key is None}) >= 4
    assert "Broadcast" not in physical_plan(joined_df)


def test_lookup_join_broadcasts_small_lookup_without_shuffle(spark):
    joined_df = joins.lookup_join(
        skewed(spark), spark.range(10).selectExpr("id AS key"), ["key"], "left_anti"
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "hashpartitioning" not in physical_plan(joined_df)


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(SchemaError, match="same types"):
        joins.lookup_join(
            skewed(spark), spark.range(10).selectExpr("int(id) AS key"), ["key"]
        )


@pytest.mark.parametrize("values", [3, joins.MAX_IN_LIST_VALUES + 5])
def test_filter_by_matching_values_below_and_above_in_list_limit(spark, values):
    keys_df = spark.range(-1, values).selectExpr("nullif(id, -1) AS key")
    expected = sum(
        row_id % 3 != 0 and row_id % 5000 < values for row_id in range(24_000)
    )
    assert (
        joins.filter_by_matching_values(skewed(spark), keys_df, "key").count()
        == expected
    )


def test_running_totals_accumulate_across_blocks(spark, large_scale):
    counts_df = spark.range(5000).selectExpr(
        "id % 2 AS model", "0.5D + id / 1e12 AS score", "id % 7 AS n"
    )
    totals_df = (
        ordering.running_totals(counts_df, ["model"], "score", ["n"])
        .filter("model = 1")
        .orderBy("score", ascending=False)
    )
    expected = list(accumulate(row_id % 7 for row_id in range(4999, 0, -2)))
    assert [(row.running_n, row.total_n) for row in totals_df.collect()] == [
        (total, expected[-1]) for total in expected
    ]


def test_block_sizes_are_balanced_for_skewed_values(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id % 10 = 0, double(id), 1 + id / 1e12) AS value"
    )
    block_sizes = (
        ordering.with_block(df, "value", ordering.block_edges(df, "value"))
        .groupBy(ordering.BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in block_sizes) < 3 * 100_000 / ordering.block_count(
        spark
    )


def test_quantiles_are_exact_with_heavy_ties(spark, large_scale):
    rng = random.Random(0)
    groups = {
        "ties": [rng.choice([0.0, -0.0, rng.gauss(0, 1)]) for _ in range(3000)],
        "one": [5.0],
        "two": [1.0, 2.0],
    }
    df = make_dataframe(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in [None, *groups[name]]],
    )
    percentiles = (0, 10, 50, 99, 100)
    expected = [
        (name, *np.percentile(values, percentiles).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["name"], percentiles), expected)


def test_rows_are_numbered_without_gaps_across_partitions(spark, large_scale):
    df = spark.range(3000).selectExpr("string(id % 3) AS file", "xxhash64(id) AS line")
    numbered_rows = sorted(
        ordering.with_row_numbers(
            ordering.range_partition_and_sort(df, "file", "line"), "number"
        ).collect()
    )
    assert [row.number for row in numbered_rows] == list(range(1, 3001))


def test_stratified_split_is_balanced_and_independent_of_row_order(spark):
    df = spark.range(2003).selectExpr(
        "id",
        "CASE WHEN id < 2 THEN 'rare' WHEN id < 103 THEN 'few' ELSE 'many' END AS label",
    )
    folds = dict.fromkeys(range(5), 1)
    split_rows = with_stratified_split(df, "label", ["id"], folds, 42, "fold").collect()
    fold_sizes = Counter((row.label, row.fold) for row in split_rows)
    for label in ("rare", "few", "many"):
        assert np.ptp([fold_sizes[label, fold] for fold in folds]) <= 1
    assert (
        abs(
            np.corrcoef(
                [row.id for row in split_rows], [row.fold for row in split_rows]
            )[0, 1]
        )
        < 0.08
    )
    assert_same_rows(
        with_stratified_split(
            df.repartition(3).sortWithinPartitions("label"),
            "label",
            ["id"],
            folds,
            42,
            "fold",
        ),
        split_rows,
    )


def test_stratified_sample_has_exact_sizes_and_no_id_bias(spark):
    df = spark.range(10_000).selectExpr("id", "int(id < 40) AS label")
    sampled_rows = stratified_sample(
        df, "label", ["id"], {1: 300, 0: 700}, 42
    ).collect()
    assert Counter(row.label for row in sampled_rows) == {1: 40, 0: 700}
    assert np.mean([row.id for row in sampled_rows if not row.label]) == pytest.approx(
        5020, abs=400
    )
    assert_same_rows(
        stratified_sample(df.repartition(3), "label", ["id"], {1: 300, 0: 700}, 42),
        sampled_rows,
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError, match="at most 3 models"):
        collect_at_most(spark.range(4), 3, "models")


def test_money_sum_preserves_cent_precision(spark):
    amounts_df = spark.range(0, 100_001, 1, 1).selectExpr(
        "IF(id = 0, 5e13, 0.01D) AS amount"
    )
    assert amounts_df.selectExpr(money_sum("amount")).first()[0] == 5e13 + 1000


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        HUB_ACCOUNT,
        "${env:HOME}",
        "\\u0041 \\' \n %_",
        "𐀀",
        -1.5e-300,
        float("inf"),
        -(2**63),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    fraud_rate_by_amount_band(spark, data_dir).explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "In(type, [CASH_OUT,TRANSFER])" in pushed_filters
        and "GreaterThan(amount,0.0)" in pushed_filters
    )
