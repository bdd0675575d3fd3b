"""Tests for fraud rings and fund tracing on graphs that need many iterations, and for sketch error bounds."""

import random

import numpy as np
import pytest

from riskloom.operators import graph, joins, sketches
from riskloom.sources.scratch import bucketed
from tests.builders import make_dataframe, make_payment
from tests.comparison import assert_same_rows
from tests.settings import NO_BROADCASTS, changed_settings


def test_connected_components_on_path_star_and_cycle_graphs(spark, large_scale):
    rng = random.Random(0)
    path, spokes, cycle = (
        [f"{prefix}{number}" for number in rng.sample(range(10**6), 400)]
        for prefix in "psc"
    )
    edges = [
        *zip(path, path[1:]),
        *(("s~hub", spoke) for spoke in spokes * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("x", "x"),
    ]
    expected = [
        (node, min(component))
        for component in (path, [*spokes, "s~hub"], cycle)
        for node in component
        if node != min(component)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        assert_same_rows(
            graph.connected_components(
                make_dataframe(spark, "a string, b string", edges)
            ),
            expected,
        )


def test_finds_many_fraud_rings_without_broadcast_joins(spark, monkeypatch):
    fraud_df = spark.range(36_000, numPartitions=4).selectExpr(
        "md5(concat(id % 12000, ' ', id div 12000)) AS name_orig",
        "md5(concat(id % 12000, ' ', id div 12000 + 1)) AS name_dest",
        "1 AS is_fraud",
        "2.5D AS amount",
    )
    join_plans = []
    original_join = type(fraud_df).join

    def join_and_record_plan(*args):
        joined_df = original_join(*args)
        join_plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    monkeypatch.setattr(type(fraud_df), "join", join_and_record_plan)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ring_summary_df = (
            graph.fraud_rings(fraud_df)
            .groupBy("ring_accounts", "ring_frauds", "ring_amount")
            .count()
        )
        assert_same_rows(ring_summary_df, [(4, 3, 7.5, 48_000)])
    assert len(join_plans) > 2 and not any("Broadcast" in plan for plan in join_plans)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["small frontiers", "large frontiers"]
)
def test_fund_tracing_respects_time_order_and_has_no_hop_limit(spark, settings):
    def make_transfer(sender: str, recipient: str, step: int, **overrides) -> dict:
        return make_payment(
            name_orig=sender, name_dest=recipient, step=step, **overrides
        )

    rows = [
        make_transfer("victim", "a0", 10, is_fraud=1),
        *(make_transfer(f"a{hop}", f"a{hop + 1}", 10 + hop // 2) for hop in range(9)),
    ]
    rows += [
        make_transfer("a0", "a9", 500),
        make_transfer("a9", "only by the long way", 20),
        make_transfer("a9", "a0", 600),
    ]
    rows += [
        make_transfer("a0", "too early", 9),
        make_transfer("a0", "not a transfer", 11, type="CASH_OUT"),
    ]
    expected = [
        ("a0", 1, 10),
        *((f"a{hop + 1}", hop + 2, 10 + hop // 2) for hop in range(8)),
    ]
    expected += [("a9", 2, 14), ("only by the long way", 11, 20)]
    with changed_settings(spark, settings):
        assert_same_rows(
            graph.trace_fraud_funds(make_dataframe(spark, "ledger_rows", rows)),
            expected,
        )


def test_salted_join_does_not_shuffle_bucketed_edges(spark, large_scale):
    edges_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id) AS account", "id AS step"
    )
    with bucketed(
        joins.with_salt(edges_df, "account = 0"), ["account", joins.SALT_COLUMN], "step"
    ) as bucketed_df:
        joined_df = joins.salted_join(
            bucketed_df, spark.range(3).toDF("account"), ["account"], "account = 0"
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert joined_df.count() == 302


def many_transactions(spark):
    """Build two days of 150,000 transactions each, skewed so a third go to one recipient and 5% to twenty others."""
    return spark.range(300_000).selectExpr(
        "int(1 + 24 * (id % 2)) AS step",
        "IF(id = 0, '', concat('C', id % 100001)) AS name_orig",
        "'C' || IF(id < 100000, 'hub', IF(id < 115000, 'shop' || id % 20, string(id - 50000))) AS name_dest",
        "'TRANSFER' AS type",
        "int(id < 7) AS is_fraud",
        "double(IF(id % 3 = 0, 500, pmod(xxhash64(id), 1000000))) AS amount",
    )


def test_distinct_account_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    transactions_df = many_transactions(spark)
    transactions_pdf = transactions_df.toArrow().to_pandas()
    estimates = sketches.distinct_accounts(transactions_df).collect()
    assert sorted(row.day for row in estimates) == [0, 1, 2]
    for row in estimates:
        day_pdf = transactions_pdf[
            (transactions_pdf.step // 24 + 1 == row.day) | (row.day == 0)
        ]
        senders = set(day_pdf.name_orig)
        recipients = set(day_pdf.name_dest)
        assert row.transactions == len(day_pdf)
        assert np.allclose(
            row[2:],
            [len(senders), len(recipients), len(senders | recipients)],
            rtol=0.03,
        )
    estimates_with_duplicates_df = sketches.distinct_accounts(
        transactions_df.unionByName(transactions_df).repartition(5)
    )
    assert_same_rows(
        estimates_with_duplicates_df.drop("transactions"),
        [(row.day, *row[2:]) for row in estimates],
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    transactions_df = many_transactions(spark)
    transactions_pdf = transactions_df.toArrow().to_pandas()
    estimates = sketches.amount_quantiles(transactions_df).collect()
    assert len(estimates) == 10
    for row in estimates:
        amounts = transactions_pdf.amount[transactions_pdf.is_fraud == row.is_fraud]
        quantile = row.percentile / 100
        assert row.transactions == len(amounts) and (amounts == row.amount).any()
        assert (amounts < row.amount).sum() <= (quantile + 0.001) * len(amounts) + 1
        assert (amounts <= row.amount).sum() >= (quantile - 0.001) * len(amounts) - 1


def test_finds_all_heavy_hitter_recipients_in_long_tailed_data(spark):
    expected = [
        ("Chub", 100_000, 300_000),
        *((f"Cshop{number}", 750, 300_000) for number in range(20)),
    ]
    assert_same_rows(
        sketches.heavy_hitter_recipients(many_transactions(spark).repartition(7)),
        expected,
    )
