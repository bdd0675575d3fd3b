"""Evaluate fraud models on held-out scores. Validation is used for selection and test only for measurement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.decisions import (
    RISK_LEVELS,
    SCORE_BAND_EDGES,
    grade_score,
    score_band,
)
from riskloom.functions.ledger import FULLY_DRAINED, IS_LABELLED
from riskloom.functions.numbers import percent, safe_divide
from riskloom.functions.sql import inline_structs, literal, literal_list, named_struct
from riskloom.operators.frames import aggregate, top_per_group
from riskloom.operators.joins import lookup_join
from riskloom.operators.metrics import (
    find_score_boundaries,
    confusion_at_thresholds,
    confusion_by_rule,
)
from riskloom.operators.ordering import range_partition_and_sort, with_row_numbers
from riskloom.operators.sampling import stratified_sample
from riskloom.sources.scratch import materialise

MODEL_KEY = ["model_version"]
VALIDATION = "split = 'validation'"
TEST = "split = 'test'"
THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
# Smaller differences in average precision are within noise.
PR_AUC_TIE_TOLERANCE = 0.001
RULE_BASELINES = {
    "existing_rule_flag": "is_flagged_fraud = 1",
    "balance_drain_rule": FULLY_DRAINED,
}
MODEL_ALERTS = {
    "model_at_medium": "score >= medium_boundary",
    "model_at_high": "score >= high_boundary",
}


def labelled_scores(score_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate valid logged scores and join each to its transaction's `label` and rule baseline predictions."""
    valid_scores = score_log.filter("score BETWEEN 0 AND 1").select(
        "transaction_id", *MODEL_KEY, "feature_set", "split", "score"
    )
    labels = ledger.filter(IS_LABELLED).selectExpr(
        "transaction_id",
        "is_fraud AS label",
        *(f"{rule} AS {name}" for name, rule in RULE_BASELINES.items()),
    )
    return valid_scores.distinct().join(labels, "transaction_id")


def threshold_table(
    scores: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute each model's confusion matrix at each threshold on the validation split."""
    threshold_map = {float(threshold): threshold for threshold in thresholds}
    return confusion_at_thresholds(
        scores.filter(VALIDATION), MODEL_KEY, threshold_map, "threshold"
    )


def _test_rows_with_boundaries(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    scores = materialise(scores)
    boundaries = materialise(
        find_score_boundaries(scores.filter(VALIDATION), MODEL_KEY).filter("achievable")
    )
    return lookup_join(scores.filter(TEST), boundaries, MODEL_KEY, "left"), boundaries


def risk_level_table(scores: DataFrame) -> DataFrame:
    """Summarise each model's test transactions and fraud by risk level, including empty levels."""
    test_scores, boundaries = _test_rows_with_boundaries(
        scores.select(*MODEL_KEY, "split", "score", "label")
    )
    level_expr = grade_score("score", "medium_boundary", "high_boundary", RISK_LEVELS)
    level_counts = aggregate(
        test_scores,
        [*MODEL_KEY, f"{level_expr} AS risk_level"],
        "count(*) AS transactions",
        "count_if(label = 1) AS fraud",
    )
    all_levels = boundaries.selectExpr(
        *MODEL_KEY, f"explode(array({literal_list(RISK_LEVELS)})) AS risk_level"
    )
    total_fraud = "sum(fraud) OVER (PARTITION BY model_version)"
    return (
        all_levels.join(level_counts, [*MODEL_KEY, "risk_level"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"{percent('fraud', 'transactions', 3)} AS fraud_rate_pct",
            f"coalesce({percent('fraud', total_fraud, 2)}, 0) AS share_of_all_fraud_pct",
        )
    )


def system_comparison(scores: DataFrame) -> DataFrame:
    """Compare the rule baselines with each model at its medium and high boundaries, if any, on its test rows."""
    test_scores, _ = _test_rows_with_boundaries(
        scores.select(*MODEL_KEY, "split", "score", "label", *RULE_BASELINES)
    )
    rules = {name: name for name in RULE_BASELINES} | MODEL_ALERTS
    system_metrics = confusion_by_rule(
        test_scores, [*MODEL_KEY, "achievable"], rules, "system"
    )
    return system_metrics.filter(
        f"achievable OR system IN ({literal_list(RULE_BASELINES)})"
    ).drop("achievable")


def alert_sets(scores: DataFrame) -> DataFrame:
    """Compute the size, precision, recall and score range of each model's alert sets.

    An alert set, keyed by `report` and `item`, holds the rows of one split that match a threshold, a risk level
    or a system's alert rule. Sets that depend on score boundaries have null metrics for models without them.
    """
    level_expr = grade_score("score", "medium_boundary", "high_boundary", RISK_LEVELS)
    level_predicates = {
        name: f"IF(achievable, {level_expr} = {literal(name)}, NULL)"
        for name in RISK_LEVELS
    }
    system_predicates = {
        name: f"{name} IS TRUE" for name in RULE_BASELINES
    } | MODEL_ALERTS
    reports = {
        "thresholds_validation": {
            str(threshold): f"score >= {literal(threshold)}" for threshold in THRESHOLDS
        },
        "risk_levels_validation": level_predicates,
        "risk_levels_test": level_predicates,
        "systems_test": system_predicates,
    }
    memberships = inline_structs(
        named_struct(report=literal(report), item=literal(item), member=predicate)
        for report, predicates in reports.items()
        for item, predicate in predicates.items()
    )
    joined = lookup_join(
        scores,
        find_score_boundaries(scores.filter(VALIDATION), MODEL_KEY),
        MODEL_KEY,
        "left",
    )
    stats = aggregate(
        joined.selectExpr(*MODEL_KEY, "split", "score", "label", memberships).filter(
            "endswith(report, split)"
        ),
        [*MODEL_KEY, "report", "item"],
        "sum(int(member)) AS transactions",
        "sum(int(member) * label) AS fraud",
        "sum(label) AS all_fraud",
        "min(IF(member, score, NULL)) AS min_score",
        "max(IF(member, score, NULL)) AS max_score",
    )
    rates = {
        "precision": safe_divide("fraud", "transactions"),
        "recall": safe_divide("fraud", "all_fraud"),
    }
    rate_exprs = (
        f"IF(fraud IS NULL, NULL, {rate}) AS {name}" for name, rate in rates.items()
    )
    return stats.selectExpr(
        *MODEL_KEY,
        "report",
        "item",
        "transactions",
        "fraud",
        *rate_exprs,
        "min_score",
        "max_score",
    )


def calibration_table(
    scores: DataFrame, edges: Sequence[float] = SCORE_BAND_EDGES
) -> DataFrame:
    """Compare mean score with observed fraud rate per score band on validation. Class weighting makes them diverge."""
    bands = aggregate(
        scores.filter(f"{VALIDATION} AND score >= {literal(edges[0])}"),
        [*MODEL_KEY, f"{score_band('score', edges)} AS bin"],
        "count(*) AS transactions",
        "avg(score) AS mean_score",
        "avg(label) AS observed_fraud_rate",
    )
    return bands.selectExpr(
        *MODEL_KEY,
        "bin",
        f"array({literal_list(edges)})[bin - 1] AS lower_edge",
        *bands.columns[2:],
    )


def select_model(
    candidates: DataFrame, name_column: str = "model_version"
) -> DataFrame:
    """Select the best candidate per feature set by `pr_auc`, breaking near ties by `f1` and then by name."""
    window = "OVER (PARTITION BY feature_set)"
    tied_candidates = (
        candidates.selectExpr(
            "feature_set", name_column, "pr_auc", "f1", f"max(pr_auc) {window} AS best"
        )
        .filter(f"pr_auc >= best - {literal(PR_AUC_TIE_TOLERANCE)}")
        .selectExpr("* EXCEPT (best)", f"count(*) {window} AS tied_models")
    )
    return top_per_group(
        tied_candidates, ["feature_set"], f"f1 DESC, {name_column}", 1
    ).drop("position")


def case_picks(scores: DataFrame) -> DataFrame:
    """Select three validation cases per model by score: the median fraud, lowest fraud and highest legitimate row."""
    validation_scores = materialise(
        scores.filter(VALIDATION).select(*MODEL_KEY, "score", "transaction_id", "label")
    )
    frauds = with_row_numbers(
        range_partition_and_sort(
            validation_scores.filter("label = 1"), *MODEL_KEY, "score", "transaction_id"
        ),
        "place",
    )
    lowest = named_struct(pick="'missed_fraud'", place="min(place)")
    median = named_struct(pick="'caught_fraud'", place="min(place) + count(*) div 2")
    fraud_cases = frauds.join(
        aggregate(frauds, MODEL_KEY, inline_structs([lowest, median])),
        [*MODEL_KEY, "place"],
    )

    highest = aggregate(
        validation_scores.filter("label = 0"),
        MODEL_KEY,
        "max(struct(score, transaction_id)) AS alarm",
    )
    false_alarms = highest.selectExpr(
        *MODEL_KEY, "'false_alarm' AS pick", "alarm.transaction_id", "alarm.score"
    )
    return fraud_cases.select(*false_alarms.columns).unionByName(false_alarms)


def review_sample(
    transactions: DataFrame,
    score_log: DataFrame,
    num_frauds: int = 300,
    num_legitimate: int = 700,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible stratified sample of the transactions in any model's test split, oversampling fraud."""
    test_ids = score_log.filter(TEST).select("transaction_id").distinct()
    population = transactions.join(test_ids, "transaction_id", "left_semi")
    return stratified_sample(
        population,
        "is_fraud",
        ["transaction_id"],
        {1: num_frauds, 0: num_legitimate},
        seed,
    )
