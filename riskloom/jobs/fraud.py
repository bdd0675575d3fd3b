"""Five-stage pipeline that trains and evaluates a fraud model from CSV deliveries.

Each stage reads only what an upstream stage saved to the store, so it can run independently. It
writes its report last, so the report serves as a completion marker.
"""

import json
import logging
import time
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame

from riskloom.errors import SchemaError
from riskloom.functions.features import FEATURE_SETS
from riskloom.functions.ledger import IN_MODEL_SCOPE
from riskloom.functions.sql import case_when, literal
from riskloom.jobs import ledger
from riskloom.models.fraud_bundle import FraudBundle
from riskloom.models.fraud_training import DEFAULT_KINDS, ModelKind
from riskloom.models.training_rows import TrainingRows
from riskloom.operators import evaluation, metrics, model_table, scoring
from riskloom.operators.frames import empty_dataframe
from riskloom.session import concurrently
from riskloom.sources.deliveries import read_deliveries
from riskloom.sources.schemas import LEDGER_SCHEMA, TABLE_SCHEMAS
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store

logger = logging.getLogger(__name__)

SPLITS = "splits"
SPLIT_SUMMARY = "split_summary.json"
RULE_FLAGS = "flagged_by_rule"
COMPARISON = "model_comparison.json"
SCORES = "final_scores"
OUTCOME = "final_outcome.json"
BUNDLE = "fraud_bundle"
BUNDLE_METADATA = "fraud_bundle_metadata.json"
SCORE_LOG = "fraud_score_log"

# Rule-based baselines that a model must outperform, each using its binary prediction as the score.
RULE_SCORES = {
    ("existing_rule_flag", "rule"): "coalesce(is_flagged_fraud, 0)",
    ("balance_drain_rule", "rule"): "orig_fully_drained",
}
METRICS = (
    *metrics.CONFUSION_COUNT_COLUMNS,
    *metrics.RATE_EXPRESSIONS,
    "roc_auc",
    "pr_auc",
)
_COMPARISON_SCHEMA = (
    "model string, feature_set string, train_seconds double, "
    + ", ".join(
        f"{name} {'bigint' if name in metrics.CONFUSION_COUNT_COLUMNS else 'double'}"
        for name in METRICS
    )
)
_FINAL_SCHEMA = """
    transaction_id bigint, is_fraud int, split string, model string, score double,
    medium_boundary double, high_boundary double, risk_level string"""


def build_splits(transactions_df: DataFrame, store: Store) -> DataFrame:
    """Write the model table as train, validation and test partitions, then validate and return the saved data."""
    ids_df = Staged(
        transactions_df.filter(IN_MODEL_SCOPE).select(
            "transaction_id", "is_fraud", "is_flagged_fraud"
        )
    ).rows
    features_df = model_table.build_model_table(
        transactions_df, f"{model_table.build_split_expression(ids_df)} AS split"
    )
    splits_df = store.write(SPLITS, features_df, partition_by=["split"])
    # The existing rule is a baseline. Store its flag separately so it cannot leak into the features.
    store.write(RULE_FLAGS, ids_df.filter("is_flagged_fraud = 1").drop("is_fraud"))

    failed_checks = {
        name: count
        for name, count in model_table.split_checks(ids_df, splits_df)
        .first()
        .asDict()
        .items()
        if count
    }
    if failed_checks:
        raise SchemaError(f"The saved splits are unusable: {failed_checks}")
    store.write(SPLIT_SUMMARY, model_table.split_summary(splits_df))
    return splits_df


def load_splits(store: Store) -> DataFrame:
    """Load the model table, including its `split` column."""
    store.require(SPLIT_SUMMARY, "split", since=SPLITS)
    empty_df = model_table.build_model_table(
        empty_dataframe(store.spark, LEDGER_SCHEMA), "string(NULL) AS split"
    )
    return store.read(SPLITS, empty_df.schema)


def load_split(store: Store, split: str, feature_set: str = "full") -> DataFrame:
    """Load the ids, selected features and label for one split. Other splits' partitions are pruned."""
    if split not in model_table.SPLIT_SHARES:
        raise KeyError(
            f"There is no split '{split}'. Choose from: {', '.join(model_table.SPLIT_SHARES)}"
        )
    split_df = load_splits(store).filter(f"split = {literal(split)}")
    return split_df.select("transaction_id", *FEATURE_SETS[feature_set], "is_fraud")


def _split_sizes(store: Store) -> dict[str, tuple[int, int]]:
    """Return the row count and fraud count of each split."""
    store.require(SPLIT_SUMMARY, "split", since=SPLITS)
    summary = store.read(
        SPLIT_SUMMARY, "split string, transactions bigint, fraud bigint"
    ).collect()
    return dict.fromkeys(model_table.SPLIT_SHARES, (0, 0)) | {
        split: (row_count, fraud_count) for split, row_count, fraud_count in summary
    }


def _model_path(kind: str, feature_set: str) -> str:
    return f"models/{kind}-{feature_set}"


def load_model(store: Store, name: str = BUNDLE) -> FraudBundle:
    """Load a fraud model from the store. Defaults to the finalised model."""
    return FraudBundle.from_table(store.read(name, TABLE_SCHEMAS["fraud_bundles"]))


def _fit_and_save(
    kind: ModelKind, feature_set: str, training_data: TrainingRows, store: Store
) -> float:
    """Fit and save a model, and return the training time in seconds."""
    start_time = time.monotonic()
    model = kind.fit(training_data, FEATURE_SETS[feature_set])
    elapsed_seconds = round(time.monotonic() - start_time, 1)
    store.write(_model_path(kind.name, feature_set), model.to_table(store.spark))
    logger.info(
        "Fitted %s on the '%s' features in %s s.",
        kind.name,
        feature_set,
        elapsed_seconds,
    )
    return elapsed_seconds


def fit_and_score(
    transactions_df: DataFrame,
    kind: ModelKind,
    store: Store,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Fit one model on the train split, save it, and score all splits with the saved model.

    Scores are null if the train split is missing a class. For `max_class_rows`, see `TrainingRows`.
    """
    splits_df = model_table.with_split(
        Staged(model_table.build_model_table(transactions_df)).rows
    )
    training_data = TrainingRows(splits_df.filter("split = 'train'"), max_class_rows)
    if training_data.has_both_classes:
        _fit_and_save(kind, "full", training_data, store)
        scored_df = scoring.with_score(
            splits_df, load_model(store, _model_path(kind.name, "full"))
        )
    else:
        scored_df = splits_df.selectExpr("*", "double(NULL) AS score")
    return scored_df.select("transaction_id", "is_fraud", "split", "score")


def compare_models(
    store: Store,
    kinds: Sequence[ModelKind] = DEFAULT_KINDS,
    feature_sets: Sequence[str] = tuple(FEATURE_SETS),
    reuse: bool = False,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Fit each model kind on each feature set and compare them with both rule baselines on the validation split.

    With `reuse`, a model already saved for the current splits is not refitted and has null
    `train_seconds`. The result is empty if any split is missing a class.
    """
    if not all(
        0 < fraud_count < row_count
        for row_count, fraud_count in _split_sizes(store).values()
    ):
        return store.write(COMPARISON, empty_dataframe(store.spark, _COMPARISON_SCHEMA))

    candidates = {
        (kind.name, feature_set): kind
        for kind, feature_set in product(kinds, feature_sets)
    }
    keys_to_fit = [
        key
        for key in candidates
        if not (reuse and store.is_current(_model_path(*key), since=SPLITS))
    ]
    training_data = (
        TrainingRows(load_split(store, "train"), max_class_rows)
        if keys_to_fit
        else None
    )
    durations = concurrently(
        store.spark,
        lambda key: _fit_and_save(candidates[key], key[1], training_data, store),
        keys_to_fit,
    )
    models = concurrently(
        store.spark, lambda key: load_model(store, _model_path(*key)), candidates
    )

    flags_df = store.read(RULE_FLAGS, "transaction_id bigint, is_flagged_fraud int")
    validation_df = load_split(store, "validation").join(
        flags_df, "transaction_id", "left"
    )
    group_keys = ["model", "feature_set"]
    scores_df = scoring.scores_by_system(
        validation_df, group_keys, RULE_SCORES | dict(zip(candidates, models))
    )
    timings = {
        " ".join(key): literal(duration)
        for key, duration in zip(keys_to_fit, durations)
    }
    train_seconds = case_when("concat_ws(' ', model, feature_set)", timings)
    metrics_df = metrics.ranking_metrics(scores_df, group_keys)
    return store.write(
        COMPARISON,
        metrics_df.selectExpr(
            *group_keys, f"double({train_seconds}) AS train_seconds", *METRICS
        ),
    )


def _save_bundle(
    store: Store,
    bundle: FraudBundle,
    held_out_df: DataFrame,
    auc_by_split: dict,
    provenance: dict,
) -> None:
    """Evaluate the model at its thresholds and save the bundle with its metrics and metadata."""
    thresholds = {"medium": bundle.medium_boundary, "high": bundle.high_boundary}
    threshold_metrics = {}
    for row in metrics.confusion_at_thresholds(
        held_out_df, ["split"], thresholds, "boundary"
    ).collect():
        counts_and_rates = {
            name: row[name]
            for name in (
                *metrics.CONFUSION_COUNT_COLUMNS,
                "alerts",
                *metrics.RATE_EXPRESSIONS,
            )
        }
        threshold_metrics[f"{row.split}_at_{row.boundary}"] = (
            counts_and_rates | auc_by_split[row.split]
        )
    metadata = json.dumps(
        {
            "model_version": bundle.model_version,
            **provenance,
            "features": [feature.name for feature in bundle.features],
            "scope": bundle.scope,
            "boundaries": thresholds,
            "metrics": threshold_metrics,
        }
    )
    store.write(BUNDLE, replace(bundle, metadata=metadata).to_table(store.spark))
    store.write_document(BUNDLE_METADATA, metadata)


def _log_scores(
    store: Store,
    scores_df: DataFrame,
    version: str,
    feature_set: str,
    scored_at: datetime,
) -> None:
    log_df = scores_df.filter("split != 'train'").selectExpr(
        "transaction_id",
        f"{literal(version)} AS model_version",
        f"{literal(feature_set)} AS feature_set",
        "split",
        "score",
        f"TIMESTAMP_NTZ '{scored_at:%Y-%m-%d %H:%M:%S}' AS scored_at",
    )
    store.write(SCORE_LOG, log_df)


def read_score_log(store: Store) -> DataFrame:
    """Read the finalised model's held-out scores in the schema the evaluation and calibration operators expect."""
    store.require(OUTCOME, "finalise", since=COMPARISON)
    return store.read(SCORE_LOG, TABLE_SCHEMAS[SCORE_LOG])


def load_selected_model(store: Store) -> FraudBundle | None:
    """Load the model selected by the last finalise run, even if no thresholds met the targets."""
    store.require(OUTCOME, "finalise", since=COMPARISON)
    outcome = json.loads(store.read_document(OUTCOME))
    if outcome["model"] is None:
        return None
    candidate_path = _model_path(outcome["model"], outcome["feature_set"])
    return load_model(store, BUNDLE if outcome["bundle_saved"] else candidate_path)


def finalise_model(
    store: Store,
    feature_set: str = "full",
    targets: metrics.ThresholdTargets = metrics.FRAUD_TARGETS,
) -> DataFrame:
    """Select the model to deploy, tune its thresholds on validation, evaluate it once on test and save the bundle.

    Its validation and test scores overwrite the store's score log. Returns every row of the splits
    with its score and risk level. If a target cannot be met, the thresholds and risk levels are null
    and no bundle is saved.
    """
    store.require(COMPARISON, "compare", since=SPLITS)
    candidates_df = store.read(COMPARISON, _COMPARISON_SCHEMA).filter(
        f"feature_set = {literal(feature_set)}"
    )
    selected = evaluation.select_model(candidates_df, "model").first()
    if selected is None:
        store.write(SCORE_LOG, empty_dataframe(store.spark, TABLE_SCHEMAS[SCORE_LOG]))
        store.write_document(
            OUTCOME,
            json.dumps({"model": None, "test_pr_auc": None, "bundle_saved": False}),
        )
        return empty_dataframe(store.spark, _FINAL_SCHEMA)

    model = load_model(store, _model_path(selected.model, feature_set))
    predictions_df = scoring.with_score(load_splits(store), model).select(
        "transaction_id", "is_fraud", "score", "split"
    )
    scores_df = store.write(SCORES, predictions_df, partition_by=["split"])
    held_out_df = scores_df.filter("split != 'train'").selectExpr(
        "split", "score", "is_fraud AS label"
    )
    _, medium_threshold, high_threshold, targets_met = metrics.find_score_boundaries(
        held_out_df.filter(evaluation.VALIDATION), ["split"], targets
    ).first()
    metric_rows = metrics.ranking_metrics(held_out_df, ["split"]).collect()
    auc_by_split = {
        row.split: {"roc_auc": row.roc_auc, "pr_auc": row.pr_auc} for row in metric_rows
    }

    now = datetime.now(UTC)
    version = f"fraud-{selected.model}-{feature_set}-{now:%Y%m%d}"
    bundle = replace(
        model,
        model_version=version,
        medium_boundary=medium_threshold,
        high_boundary=high_threshold,
    )
    if targets_met:
        provenance = {
            "model": selected.model,
            "feature_set": feature_set,
            "targets": asdict(targets),
        }
        _save_bundle(
            store,
            bundle,
            held_out_df,
            auc_by_split,
            provenance | {"trained_at": now.isoformat(timespec="seconds")},
        )
    else:
        logger.warning(
            "%s cannot reach %s on validation, so no bundle was saved.",
            selected.model,
            targets,
        )
    _log_scores(store, scores_df, version, feature_set, now)
    outcome = {
        "model": selected.model,
        "test_pr_auc": auc_by_split["test"]["pr_auc"],
        "bundle_saved": targets_met,
    }
    store.write_document(OUTCOME, json.dumps(outcome | {"feature_set": feature_set}))

    return scores_df.selectExpr(
        "transaction_id",
        "is_fraud",
        "split",
        f"{literal(selected.model)} AS model",
        "score",
        f"double({literal(medium_threshold)}) AS medium_boundary",
        f"double({literal(high_threshold)}) AS high_boundary",
        f"{scoring.risk_level('score', bundle) if targets_met else 'string(NULL)'} AS risk_level",
    )


def publish_clean_ledger(store: Store) -> DataFrame:
    """Publish the cleaned rows written by the ingest stage."""
    store.require(ledger.CLEANING_REPORT, "ingest", since=ledger.CLEAN)
    return ledger.publish(store.read(ledger.CLEAN), store)


# Stages in execution order, each mapped to the report that marks its completion.
STAGES = {
    "ingest": ledger.CLEANING_REPORT,
    "publish": ledger.PUBLISH_REPORT,
    "split": SPLIT_SUMMARY,
    "compare": COMPARISON,
    "finalise": OUTCOME,
}


def run_stage(
    stage: str,
    deliveries_path: str,
    store: Store,
    kinds: Sequence[ModelKind] = DEFAULT_KINDS,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Run one of the `STAGES` on the saved outputs of its upstream stages."""
    stage_runners = {
        "ingest": lambda: ledger.ingest_deliveries(
            read_deliveries(store.spark, deliveries_path), store
        ),
        "publish": lambda: publish_clean_ledger(store),
        "split": lambda: build_splits(ledger.open_transactions(store), store),
        "compare": lambda: compare_models(
            store, kinds, reuse=True, max_class_rows=max_class_rows
        ),
        "finalise": lambda: finalise_model(store),
    }
    logger.info("Running the '%s' stage.", stage)
    return stage_runners[stage]()


def rebuild(
    deliveries_path: str,
    store: Store,
    kinds: Sequence[ModelKind] = DEFAULT_KINDS,
    resume: bool = True,
    max_class_rows: int | None = None,
) -> DataFrame:
    """Run each stage that is incomplete or older than its upstream stage, and return a one-row run summary.

    Pass `resume=False` to force a full rebuild, for example after new deliveries arrive.
    """
    previous_report = None
    for stage, report in STAGES.items():
        if not (resume and store.is_current(report, since=previous_report)):
            run_stage(stage, deliveries_path, store, kinds, max_class_rows)
        previous_report = report

    cleaning_report, publish_report = (
        json.loads(store.read_document(STAGES[stage]))
        for stage in ("ingest", "publish")
    )
    split_sizes = _split_sizes(store)
    counts = {
        "loaded_rows": cleaning_report["input_rows"],
        "cleaned_rows": cleaning_report["output_rows"],
        "published_rows": publish_report["published_rows"],
        "model_rows": sum(row_count for row_count, _ in split_sizes.values()),
        "model_fraud": sum(fraud_count for _, fraud_count in split_sizes.values()),
        **{
            f"{split}_rows": split_sizes[split][0]
            for split in ("train", "validation", "test")
        },
    }
    return store.read(OUTCOME, "model string, test_pr_auc double").selectExpr(
        *(f"bigint({count}) AS {name}" for name, count in counts.items()),
        "model",
        "test_pr_auc",
    )
