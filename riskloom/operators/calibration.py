"""Calibrate class-weighted scores to probabilities for all models at once, fitting on validation and applying to test."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.functions.numbers import INFINITY, sigmoid
from riskloom.functions.sql import literal, literal_list
from riskloom.models.search import NewtonSolver
from riskloom.operators.evaluation import MODEL_KEY, TEST, VALIDATION
from riskloom.operators.frames import aggregate, collect_at_most
from riskloom.operators.joins import lookup_join
from riskloom.operators.metrics import score_counts
from riskloom.operators.ordering import BLOCK_COLUMN, block_edges, with_block
from riskloom.sources.scratch import materialise

MAX_MODELS = 10_000
MAX_NEWTON_PASSES = 200
NEWTON_TOLERANCE = 1e-5

_POOL_SCHEMA = "model_version string, low double, high double, frauds bigint, n bigint"


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge one model's adjacent score ranges until their fraud rates are strictly increasing."""
    order = np.argsort(pools["low"].to_numpy())
    low, high, frauds, n = (
        pools[column].to_numpy()[order] for column in ("low", "high", "frauds", "n")
    )
    while True:
        rate = frauds / n
        starts = np.flatnonzero(np.r_[True, rate[1:] > rate[:-1]])
        if len(starts) == len(rate):
            model_version = pools["model_version"].iat[0]
            return pd.DataFrame(
                {
                    "model_version": model_version,
                    "low": low,
                    "high": high,
                    "frauds": frauds,
                    "n": n,
                }
            )
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        frauds = np.add.reduceat(frauds, starts)
        n = np.add.reduceat(n, starts)


def isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Map test scores to a `probability` by isotonic regression, interpolating linearly between validation scores.

    Adjacent violators can be pooled in any order, so each score block is pooled in its own task.
    Only a model's few remaining ranges, one per distinct rate, are shuffled for the final pooling.
    """
    scores = materialise(
        scores.select(*MODEL_KEY, "transaction_id", "split", "score", "label")
    )
    edges = block_edges(scores, "score")
    points = with_block(
        score_counts(scores.where(VALIDATION), MODEL_KEY), "score", edges
    ).selectExpr(
        *MODEL_KEY,
        BLOCK_COLUMN,
        "score AS low",
        "score AS high",
        "positives AS frauds",
        "positives + negatives AS n",
    )
    pools = points.groupBy(*MODEL_KEY, BLOCK_COLUMN).applyInPandas(
        _pool_adjacent_violators, _POOL_SCHEMA
    )
    pools = pools.groupBy(*MODEL_KEY).applyInPandas(
        _pool_adjacent_violators, _POOL_SCHEMA
    )

    window = "OVER (PARTITION BY model_version ORDER BY low)"
    segments = pools.selectExpr(
        *MODEL_KEY,
        f"IF(lag(low) {window} IS NULL, -{INFINITY}, low) AS begins",
        f"lead(low, 1, {INFINITY}) {window} AS ends",
        "high AS flat_until",
        "frauds / n AS rate",
        f"coalesce(lead(frauds / n) {window}, frauds / n) AS next_rate",
    )
    spans = with_block(
        with_block(segments, "begins", edges, "first_block"),
        "ends",
        edges,
        "last_block",
    )
    by_block = spans.selectExpr(
        *segments.columns,
        f"explode(sequence(first_block, last_block)) AS {BLOCK_COLUMN}",
    )
    interpolation_weight = "greatest(score - flat_until, 0) / (ends - flat_until)"
    probability = (
        f"least(rate + (next_rate - rate) * ({interpolation_weight}), next_rate)"
    )
    return (
        lookup_join(
            with_block(scores.where(TEST), "score", edges),
            by_block,
            [*MODEL_KEY, BLOCK_COLUMN],
        )
        .where("score >= begins AND score < ends")
        .selectExpr(
            *MODEL_KEY, "transaction_id", "score", f"{probability} AS probability"
        )
    )


class _SigmoidFit(NamedTuple):
    """Fit state for one model's log-odds, slope * (score - centre) + bias. The solver estimates slope and bias."""

    centre: float
    search: NewtonSolver


def _with_log_odds(df: DataFrame, fits: Mapping[str, _SigmoidFit]) -> DataFrame:
    """Add `x` (the centred score), `slope`, `intercept` and `log_odds`. All are null for models not in `fits`."""
    entries = (
        f"{literal(model)}, array({literal_list([centre, *solver.trial])})"
        for model, (centre, solver) in fits.items()
    )
    params_by_model = f"CAST(map({', '.join(entries)}) AS map<string, array<double>>)"
    return df.selectExpr("*", f"{params_by_model}[model_version] AS line").selectExpr(
        "* EXCEPT (line)",
        "score - line[0] AS x",
        "line[1] AS slope",
        "line[2] - slope * line[0] AS intercept",
        "slope * x + line[2] AS log_odds",
    )


def _find_class_overlaps(counts: DataFrame) -> DataFrame:
    """Return the overlap `centre` for models whose class score ranges overlap. Other models have no finite optimum."""
    ranges = aggregate(
        counts,
        MODEL_KEY,
        "min(score) FILTER (WHERE positives > 0) AS fraud_from",
        "max(score) FILTER (WHERE positives > 0) AS fraud_to",
        "min(score) FILTER (WHERE negatives > 0) AS legitimate_from",
        "max(score) FILTER (WHERE negatives > 0) AS legitimate_to",
    )
    centre = "(greatest(fraud_from, legitimate_from) + least(fraud_to, legitimate_to)) / 2 AS centre"
    return ranges.where(
        "fraud_from < legitimate_to AND legitimate_from < fraud_to"
    ).selectExpr(*MODEL_KEY, centre)


def _log_losses(counts: DataFrame, fits: Mapping[str, _SigmoidFit]) -> DataFrame:
    """Compute each model's log loss, with its `gradient` and Hessian (`curvature`) with respect to slope and bias."""
    p, q = sigmoid("log_odds"), sigmoid("-log_odds")
    misclassification_loss = "IF(log_odds > 0, negatives, positives) * abs(log_odds)"
    terms = _with_log_odds(counts, fits).selectExpr(
        *MODEL_KEY,
        "x",
        f"(positives + negatives) * log1p(exp(-abs(log_odds))) + {misclassification_loss} AS loss",
        f"negatives * {p} - positives * {q} AS g",
        f"(positives + negatives) * {p} * {q} AS h",
    )
    return aggregate(
        terms.where("x IS NOT NULL"),
        MODEL_KEY,
        "sum(loss) AS loss",
        "array(sum(g * x), sum(g)) AS gradient",
        "array(array(sum(h * x * x), sum(h * x)), array(sum(h * x), sum(h))) AS curvature",
    )


def _fit_sigmoids(counts: DataFrame) -> dict[str, _SigmoidFit]:
    overlaps = collect_at_most(_find_class_overlaps(counts), MAX_MODELS, "models")
    fits = {
        model: _SigmoidFit(centre, NewtonSolver(2, NEWTON_TOLERANCE))
        for model, centre in overlaps
    }
    for _ in range(MAX_NEWTON_PASSES):
        unconverged = {
            model: fit for model, fit in fits.items() if not fit.search.finished
        }
        if not unconverged:
            return fits
        for model, *loss_and_derivatives in _log_losses(counts, unconverged).collect():
            fits[model].search.advance(*loss_and_derivatives)
    raise ArithmeticError(f"The calibration of {sorted(unconverged)} did not converge.")


def sigmoid_calibration(scores: DataFrame) -> DataFrame:
    """Return each model's logistic calibration coefficients and its test Brier score before and after calibration.

    Each Newton step is one aggregation over the distinct validation scores of all unconverged models.
    """
    counts = materialise(score_counts(scores, [*MODEL_KEY, "split"]))
    fitted = _with_log_odds(counts, _fit_sigmoids(counts.where(VALIDATION)))

    def build_brier_expr(probability: str) -> str:
        squared_error = (
            f"positives * pow(1 - {probability}, 2) + negatives * pow({probability}, 2)"
        )
        return f"sum({squared_error}) FILTER (WHERE {TEST}) / sum(positives + negatives) FILTER (WHERE {TEST})"

    model_metrics = aggregate(
        fitted,
        [*MODEL_KEY, "slope", "intercept"],
        f"{build_brier_expr('score')} AS brier_before",
        f"{build_brier_expr(sigmoid('log_odds'))} AS brier_after",
        f"any({VALIDATION}) AS validated",
    )
    return model_metrics.where("validated").drop("validated")
