"""Evaluate a store's finalised fraud model using its logged held-out scores."""

import json

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.jobs import fraud
from riskloom.operators import evaluation
from riskloom.session import concurrently
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store

SUMMARY_PATH = "evaluation/summary.json"
REPORTS = {
    "evaluation/thresholds_validation.json": evaluation.threshold_table,
    "evaluation/risk_levels_test.json": evaluation.risk_level_table,
    "evaluation/systems_test.json": evaluation.system_comparison,
    "evaluation/calibration_validation.json": evaluation.calibration_table,
    "evaluation/case_picks.json": evaluation.case_picks,
    SUMMARY_PATH: evaluation.alert_sets,
}


def assess_model(store: Store, ledger_df: DataFrame) -> DataFrame:
    """Join the logged scores to the labels in `ledger_df`, write all `REPORTS`, and return the summary."""
    scores_df = Staged(
        evaluation.labelled_scores(fraud.read_score_log(store), ledger_df)
    ).rows
    report_dfs = concurrently(
        store.spark, lambda name: store.write(name, REPORTS[name](scores_df)), REPORTS
    )
    model_name = json.loads(store.read_document(fraud.OUTCOME))["model"]
    return dict(zip(REPORTS, report_dfs))[SUMMARY_PATH].selectExpr(
        "report",
        "item",
        f"string({literal(model_name)}) AS model",
        "* EXCEPT (model_version, report, item)",
    )
