"""Exact classification metrics for imbalanced data, computed for multiple models at once.

The input is always a DataFrame with a `score` and a 0/1 `label`, with `keys` identifying the model.
Accuracy is deliberately omitted: predicting every row as legitimate would maximise it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.numbers import safe_divide
from riskloom.functions.sql import (
    inline_structs,
    literal,
    alias_expressions,
    named_struct,
)
from riskloom.operators.frames import aggregate
from riskloom.operators.ordering import running_totals

DEFAULT_THRESHOLD = 0.5
CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")
RATE_EXPRESSIONS = {
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "fpr": safe_divide("fp", "fp + tn"),
    "fnr": safe_divide("fn", "fn + tp"),
}
_CONFUSION_EXPRESSIONS = (
    *CONFUSION_COUNT_COLUMNS,
    "tp + fp AS alerts",
    *alias_expressions(RATE_EXPRESSIONS),
)


@dataclass(frozen=True)
class ThresholdTargets:
    """Business targets for the two score thresholds. The medium threshold targets precision or recall, not both."""

    high_precision: float
    medium_precision: float | None = None
    medium_recall: float | None = None

    def __post_init__(self):
        if (self.medium_precision, self.medium_recall).count(None) != 1:
            raise ValueError("Give either medium_precision or medium_recall.")


# Funds may be held at HIGH, and most alerts in the analyst review queue should be true positives.
FRAUD_TARGETS = ThresholdTargets(high_precision=0.99, medium_precision=0.90)
# Reviewing a prompt is cheap, so REVIEW targets high recall.
PROMPT_TARGETS = ThresholdTargets(high_precision=0.95, medium_recall=0.95)


def score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score. Partial aggregation combines ties before the shuffle."""
    return aggregate(
        scores,
        [*keys, "score"],
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
    )


def score_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return tp, fp, precision and recall using each distinct score as an inclusive threshold."""
    totals = running_totals(
        score_counts(scores, keys), keys, "score", ["positives", "negatives"]
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    ).selectExpr(
        "*", "tp / (tp + fp) AS precision", "try_divide(tp, total_positives) AS recall"
    )


def ranking_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix metrics at `threshold`, ROC AUC, and average precision (as `pr_auc`).

    Both AUCs are exact, and null unless both classes are present. Spark's built-in evaluator bins the
    scores and interpolates precision, which overestimates performance on imbalanced data.
    """
    is_alert = f"score >= {literal(threshold)}"
    negatives_outranked = "total_negatives - fp + negatives / 2"
    totals = aggregate(
        score_curve(scores, keys),
        keys,
        f"try_divide(sum(positives * ({negatives_outranked})), double(sum(positives)) * sum(negatives)) AS roc_auc",
        "IF(sum(negatives) > 0, try_divide(sum(positives * precision), sum(positives)), NULL) AS pr_auc",
        f"sum(IF({is_alert}, positives, 0)) AS tp",
        f"sum(IF({is_alert}, negatives, 0)) AS fp",
        f"sum(IF({is_alert}, 0, positives)) AS fn",
        f"sum(IF({is_alert}, 0, negatives)) AS tn",
    )
    return totals.selectExpr(*keys, *_CONFUSION_EXPRESSIONS, "roc_auc", "pr_auc")


def confusion_by_rule(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str | float, str],
    rule_column: str,
) -> DataFrame:
    """Compute confusion matrix metrics in one pass, with one row per rule. A null condition counts as no alert."""

    def build_counts_struct(rule: str | float, condition: str) -> str:
        tp, fp = (f"count_if(label = {label} AND ({condition}))" for label in (1, 0))
        counts = {
            "tp": tp,
            "fp": fp,
            "fn": f"count_if(label = 1) - {tp}",
            "tn": f"count_if(label = 0) - {fp}",
        }
        return named_struct(**{rule_column: literal(rule)}, **counts)

    return aggregate(
        df, keys, inline_structs(build_counts_struct(*rule) for rule in rules.items())
    ).selectExpr(*keys, rule_column, *_CONFUSION_EXPRESSIONS)


def confusion_at_thresholds(
    scores: DataFrame, keys: Sequence[str], thresholds: Mapping, rule_column: str
) -> DataFrame:
    """Compute confusion matrix metrics at each named threshold using `confusion_by_rule`."""
    rules = {
        rule: f"score >= {literal(threshold)}" for rule, threshold in thresholds.items()
    }
    return confusion_by_rule(scores, keys, rules, rule_column)


def find_score_boundaries(
    scores: DataFrame, keys: Sequence[str], targets: ThresholdTargets = FRAUD_TARGETS
) -> DataFrame:
    """Find the `medium_boundary` and `high_boundary` that meet the targets; null unless both are `achievable`.

    A precision target uses the lowest qualifying score, which maximises recall. A recall target
    uses the highest, which minimises alerts. The medium boundary is capped at the high boundary.
    """

    def build_precision_threshold(target: float) -> str:
        return f"min(IF(precision >= {literal(target)}, score, NULL))"

    if targets.medium_recall is None:
        medium_expr = build_precision_threshold(targets.medium_precision)
    else:
        medium_expr = (
            f"max(IF(recall >= {literal(targets.medium_recall)}, score, NULL))"
        )
    boundaries = aggregate(
        score_curve(scores, keys),
        keys,
        f"{medium_expr} AS medium",
        f"{build_precision_threshold(targets.high_precision)} AS high",
    )
    is_achievable = "medium IS NOT NULL AND high IS NOT NULL"
    return boundaries.selectExpr(
        *keys,
        f"IF({is_achievable}, least(medium, high), NULL) AS medium_boundary",
        f"IF({is_achievable}, high, NULL) AS high_boundary",
        f"{is_achievable} AS achievable",
    )
