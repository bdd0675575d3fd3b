"""Monitor logged scores over time. No labels are needed, so issues surface long before fraud is confirmed."""

from pyspark.sql import DataFrame

from riskloom.functions.decisions import SCORE_BAND_EDGES, score_band
from riskloom.functions.sql import array, literal
from riskloom.operators.frames import aggregate
from riskloom.operators.metrics import DEFAULT_THRESHOLD
from riskloom.operators.ordering import PRECEDING_FRAME

_BANDS = range(len(SCORE_BAND_EDGES))


def dated_scores(score_log: DataFrame) -> DataFrame:
    """Return valid scores with their scoring date. Redelivered records are not deduplicated."""
    valid_scores = score_log.filter("score BETWEEN 0 AND 1 AND scored_at IS NOT NULL")
    return valid_scores.selectExpr(
        "model_version", "transaction_id", "score", "date(scored_at) AS day"
    )


def daily_score_stats(scores: DataFrame) -> DataFrame:
    """Compute count, alert rate, mean and histogram per model and day from deduplicated scores. Supports streaming."""
    alert_count = f"count_if(score >= {literal(DEFAULT_THRESHOLD)})"
    return aggregate(
        scores.selectExpr("*", f"{score_band('score')} - 1 AS band"),
        ["model_version", "day"],
        "count(*) AS scores",
        f"{alert_count} AS alerts",
        f"{alert_count} / count(*) AS alert_rate",
        "avg(score) AS mean_score",
        f"{array(f'count_if(band = {band})' for band in _BANDS)} AS histogram",
    )


def score_drift(daily_stats: DataFrame, drift_threshold: float = 0.1) -> DataFrame:
    """Compute the total variation distance between each day's histogram and that of all the model's prior days."""
    prior_days_window = (
        f"OVER (PARTITION BY model_version ORDER BY day {PRECEDING_FRAME})"
    )
    with_baseline = daily_stats.selectExpr(
        "*",
        f"sum(scores) {prior_days_window} AS earlier_scores",
        f"{array(f'sum(histogram[{band}]) {prior_days_window}' for band in _BANDS)} AS baseline",
    )
    l1_distance = " + ".join(
        f"abs(histogram[{band}] / scores - baseline[{band}] / earlier_scores)"
        for band in _BANDS
    )
    return with_baseline.selectExpr(
        "model_version",
        "day",
        "scores",
        "coalesce(earlier_scores, 0) AS baseline_scores",
        f"round(({l1_distance}) / 2, 6) AS drift",
        f"coalesce(drift > {literal(drift_threshold)}, false) AS drifted",
    )
