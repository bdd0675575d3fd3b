"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *raw score* is linear in its text features. The probability that one document is preferred
to another is the logistic function of their raw score difference, so training is a logistic
regression on feature differences. Preferences determine only a ranking, so the decision threshold
is chosen afterwards, as a quantile of the raw scores of the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.columns import ProtectedColumns
from riskloom.llm.quality_features import FEATURES, with_features
from riskloom.operators.frames import aggregate, collect_at_most
from riskloom.session import task_count, task_count_for_workload
from riskloom.sources.scratch import Staged

# Limits the sample used to fit the ranking. All other steps use every document.
MAX_PAIRS = 1_000_000
SAMPLING_ROUNDS = 8
# Just enough to keep the weights finite when the classes are perfectly separable.
REGULARISATION = 1e-5
# The number of candidate quantiles for the threshold, and of raw score histogram bins used to compute them.
QUANTILE_STEPS = 2_000
RAW_SCORE_BINS = 200_000
PAIRS_PER_TASK = (50_000, 500_000)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the raw score threshold below which a document is rejected."""

    weights: tuple[float, ...]
    threshold: float


def _raw_score_expr(weights: Sequence[float]) -> str:
    return " + ".join(
        f"{literal(weight)} * features[{i}]" for i, weight in enumerate(weights)
    )


def _consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, is_good) row per document whose valid (0 or 1) labels all agree."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    label_ranges = aggregate(
        valid_labels, ["doc_id"], "min(quality) AS worst", "max(quality) AS best"
    )
    return label_ranges.filter("worst = best").selectExpr(
        "doc_id", "best = 1 AS is_good"
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to `max_pairs` (winner_id, loser_id) pairs of a good and a bad document from (doc_id, is_good).

    Documents are hashed into buckets over several rounds, and each bucket yields at most one pair.
    The pair count therefore scales with the minority class, not with the product of the class sizes.
    """
    n_good, n_bad = labels.selectExpr(
        "count_if(is_good)", "count_if(NOT is_good)"
    ).first()
    n_rounds = min(SAMPLING_ROUNDS, max_pairs)
    n_buckets = max(min(2 * min(n_good, n_bad), max_pairs // n_rounds), 1)
    replicated = labels.selectExpr("*", f"explode(sequence(1, {n_rounds})) AS draw")
    replicated = replicated.selectExpr("*", "xxhash64(doc_id, draw) AS lot")
    pairs = aggregate(
        replicated,
        ["draw", f"pmod(lot, {n_buckets}) AS match"],
        "min_by(doc_id, lot) FILTER (WHERE is_good) AS winner_id",
        "min_by(doc_id, lot) FILTER (WHERE NOT is_good) AS loser_id",
    )
    return pairs.select("winner_id", "loser_id").dropna()


def fit_ranking(features_df: DataFrame, pairs: DataFrame) -> tuple[float, ...]:
    """Fit feature weights to (winner_id, loser_id) pairs of documents in `features_df`, or zeros if there are none."""
    spark = features_df.sparkSession
    doc_features = aggregate(features_df, ["doc_id"], "min(features) AS features")
    joined = pairs.join(doc_features.toDF("winner_id", "winner"), "winner_id").join(
        doc_features.toDF("loser_id", "loser"), "loser_id"
    )
    diff_expr = "zip_with(winner, loser, (won, lost) -> won - lost) AS lead"
    with Staged(
        joined.selectExpr("xxhash64(winner_id, loser_id) AS lot", diff_expr)
    ) as diffs:
        n_pairs = diffs.rows.count()
        if not n_pairs:
            return (0.0,) * len(FEATURES)
        # Deterministic partitioning and row order make the solver's sums, and hence the weights, reproducible.
        n_tasks = task_count_for_workload(spark, n_pairs, *PAIRS_PER_TASK)
        partitioned = (
            diffs.rows.repartition(task_count(spark), "lot")
            .coalesce(n_tasks)
            .sortWithinPartitions("lot")
        )
        # The solver requires both classes, so each pair is also added in reverse as a negative example.
        mirrored = partitioned.selectExpr(
            "stack(2, 1D, lead, 0D, transform(lead, value -> -value)) AS (label, lead)"
        )
        examples = mirrored.select(
            "label", array_to_vector(F.col("lead")).alias("features")
        )
        solver = LogisticRegression(
            fitIntercept=False, standardization=False, regParam=REGULARISATION, tol=1e-5
        )
        return tuple(solver.fit(examples).coefficients.toArray().tolist())


def _bin_width(weights: Sequence[float]) -> float:
    """Return the raw score histogram's bin width. Features lie between 0 and 1, which bounds the score range."""
    return max(sum(map(abs, weights)), 1.0) / RAW_SCORE_BINS


def _histogram(
    features_df: DataFrame, weights: Sequence[float], *conditions: str
) -> np.ndarray:
    """Return a row of non-empty raw score bins in ascending order, then a row of document counts per condition."""
    bin_expr = f"floor(({_raw_score_expr(weights)}) / {literal(_bin_width(weights))})"
    bin_counts = aggregate(
        features_df, [bin_expr], *(f"count_if({condition})" for condition in conditions)
    )
    rows = collect_at_most(bin_counts, RAW_SCORE_BINS + 2, "strengths") or [
        [0] * (1 + len(conditions))
    ]
    return np.array(sorted(rows)).T


def _quantile_bins(
    features_df: DataFrame, weights: Sequence[float], fractions: np.ndarray
) -> np.ndarray:
    """For each fraction, return the highest bin with at most that fraction of all documents below it.

    Using exact counts makes the result deterministic.
    """
    bins, doc_counts = _histogram(features_df, weights, "true")
    return bins[
        np.searchsorted(
            np.cumsum(doc_counts)[:-1], fractions * doc_counts.sum(), "right"
        )
    ]


def _best_quantile(
    features_df: DataFrame, labelled_df: DataFrame, weights: Sequence[float]
) -> int:
    """Return the threshold bin between adjacent quantiles with the fewest label errors; ties go to the widest margin."""
    quantiles = np.unique(
        _quantile_bins(features_df, weights, np.linspace(0, 1, QUANTILE_STEPS + 1))
    )
    thresholds = np.append(quantiles[0], (quantiles[:-1] + quantiles[1:] + 1) // 2)
    bins, good_counts, bad_counts = _histogram(
        labelled_df, weights, "is_good", "NOT is_good"
    )
    added_errors = lengths_to_offsets(good_counts - bad_counts)[
        np.searchsorted(bins, thresholds)
    ]
    return thresholds[np.lexsort((thresholds - quantiles, added_errors))[0]]


def train(
    features_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Train a model on (doc_id, quality) labels to rank documents of quality 1 above those of quality 0.

    `features_df` is the whole corpus with its features; it is read several times, so stage it. The
    threshold is its `reject_share` quantile or, by default, the quantile that best fits the labels.
    Labels that are null, conflict or match no document are ignored, and duplicates count once.
    If either class is missing, there are no preference pairs and every document is kept.
    """
    with Staged(
        features_df.select("doc_id", "features").join(
            _consistent_labels(labels), "doc_id"
        )
    ) as labelled:
        weights = fit_ranking(
            labelled.rows,
            sample_preference_pairs(labelled.rows.drop("features"), max_pairs),
        )
        if reject_share is None:
            threshold_bin = _best_quantile(features_df, labelled.rows, weights)
        else:
            threshold_bin = _quantile_bins(features_df, weights, np.array(reject_share))
    return QualityModel(weights, float(threshold_bin * _bin_width(weights)))


def with_scores(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of being preferred to a document at the threshold, and `kept` (score >= 0.5)."""
    score = F.expr(
        f"1 / (1 + exp({literal(model.threshold)} - ({_raw_score_expr(model.weights)})))"
    )
    return features_df.withColumn("score", score).withColumn(
        "kept", F.expr("score >= 0.5")
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `kept` to each document, based only on its full text.

    Null or empty texts are scored on all-zero features. Identical texts get identical scores, and the
    threshold is inclusive. Rows are scored independently, without a shuffle, so ids and duplicates have
    no effect and empty input returns no rows. Other columns are preserved unless named like an output column.
    """
    protected = ProtectedColumns(docs)
    scored = with_scores(
        with_features(protected.rows.withColumnRenamed("features", "_features")), model
    )
    return protected.restore(
        scored.drop("features").withColumnRenamed("_features", "features")
    )
