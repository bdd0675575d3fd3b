"""Tests for features, attributions (against brute-force Shapley values) and explanation text."""

import json
import math
import pickle
import re
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from riskloom.functions.wording import SCORE_CAVEAT
from riskloom.jobs.fraud import load_model
from riskloom.operators.model_table import build_model_table
from riskloom.operators.scoring import alerts, score_payments
from riskloom.plans import fraud_scoring
from tests import brute_force
from tests.builders import make_dataframe, make_payment
from tests.comparison import STATEMENTS, run_sql


def test_features_for_drained_overdrawn_and_zero_balance_accounts(spark):
    zero_balances = dict.fromkeys(
        ("old_balance_orig", "old_balance_dest", "new_balance_dest"), 0.0
    )
    rows = [
        make_payment(1),
        make_payment(2, type="CASH_OUT", amount=500.0),
        make_payment(3, **zero_balances),
        make_payment(4, type="PAYMENT"),
    ]
    drained_row, overdrawn_row, zero_balance_row = sorted(
        build_model_table(make_dataframe(spark, "ledger_rows", rows)).collect()
    )
    assert (
        drained_row.orig_fully_drained,
        drained_row.orig_balance_error,
        drained_row.dest_balance_error,
    ) == (1, 0, 0)
    assert (overdrawn_row.amount_exceeds_orig_balance, overdrawn_row.is_transfer) == (
        1,
        0,
    )
    assert overdrawn_row.orig_balance_error == pytest.approx(-math.log(401))
    assert (
        zero_balance_row.orig_zero_before,
        zero_balance_row.orig_fully_drained,
        zero_balance_row.dest_zero_before_and_after,
    ) == (1, 0, 1)


def test_provided_model_attributions_match_brute_force_shapley_values(spark, data_dir):
    (bundle,) = run_sql(
        "SELECT * FROM fraud_bundles WHERE len(nodes) > 0", data_dir
    ).to_pylist()
    attributions_by_id = {
        row.transaction_id: row
        for row in fraud_scoring.tree_attributions(spark, data_dir).collect()
    }
    for row in (
        run_sql(STATEMENTS["fraud_features"], data_dir)
        .sort_by("is_fraud")
        .to_pylist()[::-1000]
    ):
        assert attributions_by_id[row["transaction_id"]][3:] == pytest.approx(
            list(brute_force.shapley_values(bundle, row).values()), abs=1e-10
        )
