"""Hyperparameter tuning for the fraud models, without using the validation or test splits."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from riskloom.functions.features import FEATURE_NAMES
from riskloom.models.fraud_training import (
    DEFAULT_KINDS,
    Boosted,
    Forest,
    Logistic,
    ModelKind,
)
from riskloom.models.training_rows import TrainingRows
from riskloom.operators import metrics, scoring
from riskloom.operators.frames import empty_dataframe
from riskloom.operators.sampling import with_stratified_split
from riskloom.session import concurrently
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store

# Differs from the train/validation/test seed so that the two splits are independent.
TUNING_SEED = 7
TUNING_SPLIT_PERCENTAGES = {"tune": 20, "fit": 80}

TUNING_REPORT = "tuning.json"

# The deployed hyperparameters, plus one variant per model with stronger or weaker regularisation.
DEFAULT_GRID = (
    *DEFAULT_KINDS,
    Logistic(c=0.01),
    Forest(min_leaf_rows=5),
    Boosted(max_depth=3),
)
_RESULT_SCHEMA = "model string, settings string, roc_auc double, pr_auc double, f1 double, chosen boolean"


def tune(
    splits: DataFrame,
    store: Store,
    grid: Sequence[ModelKind] = DEFAULT_GRID,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Run a grid search, fitting each candidate on 80% of the train split and evaluating it on the rest.

    The candidate with the best average precision for each model kind is marked as `chosen`. The
    `settings` JSON holds the constructor arguments of that kind's class.
    """
    train = Staged(splits.filter("split = 'train'")).rows
    tuning_splits = with_stratified_split(
        train,
        "is_fraud",
        ["transaction_id"],
        TUNING_SPLIT_PERCENTAGES,
        TUNING_SEED,
        "part",
    )
    training_rows = TrainingRows(tuning_splits.filter("part = 'fit'"), max_class_rows)
    if not training_rows.has_both_classes:
        return store.write(TUNING_REPORT, empty_dataframe(store.spark, _RESULT_SCHEMA))

    keys = ["model", "settings"]
    models = concurrently(
        store.spark, lambda kind: kind.fit(training_rows, FEATURE_NAMES), grid
    )
    trials = {
        (kind.name, json.dumps(asdict(kind))): model
        for kind, model in zip(grid, models)
    }
    trial_metrics = metrics.ranking_metrics(
        scoring.scores_by_system(tuning_splits.filter("part = 'tune'"), keys, trials),
        keys,
    )
    is_best = "row_number() OVER (PARTITION BY model ORDER BY pr_auc DESC, f1 DESC, settings) = 1"
    ranked = trial_metrics.selectExpr(
        *keys, "roc_auc", "pr_auc", "f1", f"pr_auc IS NOT NULL AND {is_best} AS chosen"
    )
    return store.write(TUNING_REPORT, ranked)


def load_tuned_kinds(store: Store) -> list[ModelKind]:
    """Return each model kind with its tuned hyperparameters, or with its defaults if none were chosen."""
    store.require(TUNING_REPORT, "tune_fraud_model")
    best_params = {
        row.model: json.loads(row.settings)
        for row in store.read(TUNING_REPORT, _RESULT_SCHEMA).filter("chosen").collect()
    }
    return [replace(kind, **best_params.get(kind.name, {})) for kind in DEFAULT_KINDS]
