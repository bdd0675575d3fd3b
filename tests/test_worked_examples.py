"""Tests of plans against hand-computed results on small synthetic inputs, covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pytest

from riskloom.operators import evaluation
from riskloom.plans import fraud_evaluation, fraud_scoring, investigation, profiling
from riskloom.plans.inputs import read_labelled_scores
from tests.builders import START_TIME, make_request_body, append_to_table, make_payment
from tests.comparison import assert_same_rows


def test_prior_activity_orders_by_step_then_id_and_excludes_current_row(
    spark, tmp_path
):
    rows = [
        make_payment(9, step=1, amount=0.1),
        make_payment(2, step=5, amount=0.2, name_orig="c1"),
        make_payment(3, step=5, amount=4.0),
        make_payment(1, step=8, name_dest="C1"),
        make_payment(4, step=2, amount=math.nan),
    ]
    result_df = investigation.prior_account_activity(
        spark, append_to_table(tmp_path, "ledger_rows", rows)
    )
    expected = [
        (9, 0, 0.0, 0, 0.0, None),
        (2, 0, 0.0, 1, 0.1, 4),
        (3, 1, 0.1, 2, 0.3, 0),
        (1, 2, 4.1, 0, 0.0, None),
    ]
    assert_same_rows(result_df, expected)


def test_chains_require_same_step_and_exact_amount_match(spark, tmp_path):
    transfers = [
        make_payment(1, is_fraud=1),
        make_payment(5, is_fraud=1, name_dest="C7"),
        make_payment(7),
    ]
    cashouts = [
        make_payment(2, is_fraud=1, name_orig="C2"),
        make_payment(4, is_fraud=1, name_orig="C2"),
        make_payment(6, name_orig="C7"),
        make_payment(8, is_fraud=1, step=2),
        make_payment(9, is_fraud=1, amount=100.001),
        make_payment(10, is_fraud=1, name_dest=None),
    ]
    input_dir = append_to_table(
        tmp_path,
        "ledger_rows",
        transfers + [row | {"type": "CASH_OUT"} for row in cashouts],
    )
    expected_chains = [(1, 1, 4, 2), (1, 0, 2, 2), (0, 1, 2, 1), (0, 0, 1, 1)]
    assert_same_rows(
        investigation.transfer_to_cashout_chains(spark, input_dir), expected_chains
    )
    assert_same_rows(investigation.chain_linkage(spark, input_dir), [(4, 2, 1)])


def test_duplicate_detection_treats_null_and_non_finite_amounts_as_equal(
    spark, tmp_path
):
    rows = [
        make_payment(5),
        make_payment(2),
        make_payment(7, is_fraud=1),
        make_payment(8, name_orig="C1 "),
    ]
    rows += [
        make_payment(11, amount=None, old_balance_dest=math.inf),
        make_payment(12, amount=math.nan, old_balance_dest=None),
    ]
    result_df = profiling.duplicate_transactions(
        spark, append_to_table(tmp_path, "ledger_rows", rows)
    )
    assert_same_rows(result_df, [(5, 2, 3, True), (7, 2, 3, False), (12, 11, 2, True)])


def test_transaction_lookup_normalizes_display_ids(spark, tmp_path):
    append_to_table(
        tmp_path,
        "ledger_rows",
        [make_payment(42, is_fraud=1), make_payment(43, amount=0.0)],
    )
    raw_ids = [
        " tx-42 ",
        "4TX-2",
        "TX-0000043",
        str(2**63 - 1),
        str(2**63),
        "-42",
        "",
        42,
        None,
    ]
    requests = [
        (n, START_TIME, make_request_body(raw_id, amount=-1))
        for n, raw_id in enumerate(raw_ids)
    ]
    input_dir = append_to_table(tmp_path, "scoring_requests", requests * 2)
    expected = [(n, "found", 42, "TX-0000042", 1, "TRANSFER", 100.0, 1) for n in (0, 1)]
    expected += [(2, "not_found", 43, "TX-0000043", *[None] * 4)]
    expected += [(3, "not_found", 2**63 - 1, "TX-9223372036854775807", *[None] * 4)]
    expected += [(n, "bad_id", *[None] * 6) for n in (4, 5, 6)]
    assert_same_rows(fraud_scoring.lookup_transactions(spark, input_dir), expected)


@pytest.fixture(scope="module")
def scored_dir(spark, tmp_path_factory) -> str:
    """Model 'a' has exactly 90% precision at threshold 0.6 and 100% at 0.8. Model 'b' ranks a legitimate row first."""
    input_dir = tmp_path_factory.mktemp("scored")
    validation = [(n, 1, 0.8) for n in range(1, 9)] + [
        (9, 1, 0.6),
        (10, 0, 0.7),
        (11, 0, 0.1),
        (12, 0, 0.1),
    ]
    test = [
        (21, 1, 0.8),
        (22, 0, 0.9),
        (23, 1, 1.0),
        (24, 1, 0.59),
        (25, None, 0.9),
        (26, 1, 1.5),
        (27, 1, None),
    ]
    overrides = {
        21: {"is_flagged_fraud": 1},
        22: {"amount": math.nan, "is_flagged_fraud": None},
        23: {"amount": 99.0},
    }
    rows = [
        make_payment(n, is_fraud=label, **overrides.get(n, {}))
        for n, label, _ in validation + test
    ]
    append_to_table(input_dir, "ledger_rows", rows)
    score_log = [
        (n, "a", "full", "validation" if n < 20 else "test", score, START_TIME)
        for n, _, score in validation + test
    ]
    score_log += [
        (n, "b", "full", "validation", score, START_TIME)
        for n, score in ((1, 0.2), (11, 0.9), (12, 0.9))
    ]
    return append_to_table(
        input_dir,
        "fraud_score_log",
        [*score_log, score_log[9], (22, "b", "full", "test", 0.5, None)],
    )


def test_risk_levels_have_inclusive_lower_bounds_and_include_empty_levels(
    spark, scored_dir
):
    expected = [
        ("a", "HIGH", 3, 2, 66.667, 66.67),
        ("a", "MEDIUM", 0, 0, None, 0.0),
        ("a", "LOW", 1, 1, 100.0, 33.33),
    ]
    assert_same_rows(fraud_evaluation.risk_level_table(spark, scored_dir), expected)
    expected_boundaries = [("a", 0.6, 0.8, True), ("b", None, None, False)]
    assert_same_rows(
        fraud_evaluation.risk_boundaries(spark, scored_dir), expected_boundaries
    )


def test_system_comparison_does_not_alert_on_nulls_and_omits_models_without_boundaries(
    spark, scored_dir
):
    expected = [
        ("a", "existing_rule_flag", 1, 0, 2, 1, 1, 1.0, 1 / 3, 0.5, 0.0, 2 / 3),
        ("a", "balance_drain_rule", 2, 0, 1, 1, 2, 1.0, 2 / 3, 0.8, 0.0, 1 / 3),
        *(
            ("a", name, 2, 1, 1, 0, 3, 2 / 3, 2 / 3, 2 / 3, 1.0, 1 / 3)
            for name in ("model_at_medium", "model_at_high")
        ),
        *(
            ("b", name, 0, 0, 0, 1, 0, *[0.0] * 5)
            for name in ("existing_rule_flag", "balance_drain_rule")
        ),
    ]
    assert_same_rows(fraud_evaluation.system_comparison(spark, scored_dir), expected)


def test_alert_set_metrics_are_zero_when_empty_and_null_without_boundaries(
    spark, scored_dir
):
    metrics = {
        row[:3]: row[3:]
        for row in evaluation.alert_sets(
            read_labelled_scores(spark, scored_dir)
        ).collect()
    }
    assert metrics["a", "thresholds_validation", "0.7"] == (
        9,
        8,
        8 / 9,
        8 / 9,
        0.7,
        0.8,
    )
    assert metrics["a", "risk_levels_validation", "MEDIUM"] == (
        2,
        1,
        0.5,
        1 / 9,
        0.6,
        0.7,
    )
    assert metrics["a", "risk_levels_test", "MEDIUM"] == (0, 0, 0, 0, None, None)
    assert metrics["b", "systems_test", "existing_rule_flag"] == (
        0,
        0,
        0,
        0,
        None,
        None,
    )
    assert (
        metrics["b", "risk_levels_test", "LOW"]
        == metrics["b", "systems_test", "model_at_high"]
        == (None,) * 6
    )


def test_case_picks_break_ties_by_id_and_may_select_same_row_twice(spark, scored_dir):
    expected = [
        ("a", "caught_fraud", 4, 0.8),
        ("a", "missed_fraud", 9, 0.6),
        ("a", "false_alarm", 10, 0.7),
    ]
    expected += [
        ("b", "caught_fraud", 1, 0.2),
        ("b", "missed_fraud", 1, 0.2),
        ("b", "false_alarm", 12, 0.9),
    ]
    assert_same_rows(fraud_evaluation.case_picks(spark, scored_dir), expected)


def test_score_drift_exactly_at_threshold_is_not_flagged(spark, tmp_path):
    scores_by_day = {0: [0.0] * 10, 1: [0.09] * 9 + [0.1], 5: [0.0, 1.0, 1.1, None]}
    timestamped_scores = [
        (score, START_TIME + timedelta(days=day, hours=23))
        for day, scores in scores_by_day.items()
        for score in scores
    ]
    score_log = [
        (n, "a", "full", "test", *row)
        for n, row in enumerate([*timestamped_scores, (0.5, None)])
    ]
    result_df = fraud_evaluation.score_drift(
        spark, append_to_table(tmp_path, "fraud_score_log", score_log + score_log[:3])
    )
    expected = [(1, 10, 0, None, False), (2, 10, 10, 0.1, False), (6, 2, 20, 0.5, True)]
    assert_same_rows(
        result_df, [("a", date(2025, 3, day), *metrics) for day, *metrics in expected]
    )


@pytest.fixture(scope="module")
def predicted_dir(spark, tmp_path_factory) -> str:
    """Write three training and four valid test prompts. Both source tables use ID 1, and two predictions are ties."""
    input_dir = tmp_path_factory.mktemp("predicted")
    injections = [
        (1, 0, "test", (0.5, 0.5, 0.0)),
        (2, 1, "test", (0.25, 0.75, 0.0)),
        (3, 1, "test", (0.0, 0.5, 0.5)),
        (4, 7, "test", (0.0, 1.0, 0.0)),
        (5, 1, "test", (None, 1.0, 0.0)),
        (6, 1, "train", (0.25, 0.75, 0.0)),
        (7, 0, "train", (0.375, 0.625, 0.0)),
        (8, 1, "train", (0.5, 0.25, 0.25)),
    ]
    append_to_table(
        input_dir,
        "injection_prompts",
        [(n, "same text", label, split) for n, label, split, _ in injections],
    )
    append_to_table(
        input_dir, "jailbreak_prompts", [(1, "same text", "benign", "test")]
    )
    score_log = [
        (n, "injection_prompts", "m", *probabilities)
        for n, _, _, probabilities in injections
    ]
    return append_to_table(
        input_dir,
        "prompt_score_log",
        [*score_log, score_log[0], (1, "jailbreak_prompts", "m", 1.0, 0.0, 0.0)],
    )
