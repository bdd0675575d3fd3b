"""Score data with a saved fraud model. All transformations are row-wise, so they need no shuffle and support streaming."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import RISK_LEVELS, grade_score
from riskloom.functions.features import FEATURE_COLUMNS
from riskloom.functions.numbers import sigmoid
from riskloom.functions.sql import array, inline_structs, literal, is_in, named_struct
from riskloom.models.fraud_bundle import FraudBundle

PREDICTION_COLUMNS = ("in_model_scope", "fraud_score", "risk_level", "model_version")


def _feature_vector(bundle: FraudBundle) -> str:
    return array(f"double({feature.name})" for feature in bundle.features)


def _linear_terms(
    bundle: FraudBundle, baseline_means: Mapping[str, float]
) -> list[str]:
    return [
        f"{literal(f.weight)} * ({f.name} - {literal(baseline_means.get(f.name, f.mean))}) / {literal(f.scale)}"
        for f in bundle.features
    ]


def _margin(bundle: FraudBundle, condition: str) -> Column:
    if bundle.is_linear:
        return F.expr(
            f"IF({condition}, {' + '.join([literal(bundle.intercept), *_linear_terms(bundle, {})])}, NULL)"
        )
    broadcast_trees = bundle.shared_trees
    intercept = bundle.intercept
    num_features = len(bundle.features)

    @F.arrow_udf("double")
    def tree_margin(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
        margins = np.zeros(len(vectors))
        margins[~null_mask] = intercept + broadcast_trees.value.leaf_sums(
            vectors.flatten().to_numpy().reshape(-1, num_features)
        )
        return pa.array(margins, mask=null_mask)

    return tree_margin(F.expr(f"IF({condition}, {_feature_vector(bundle)}, NULL)"))


def with_score(
    features: DataFrame,
    bundle: FraudBundle,
    output_column: str = "score",
    condition: str = "true",
) -> DataFrame:
    """Add the model's score, between 0 and 1, to a DataFrame containing its feature columns."""
    clamped_margin = (
        "CASE WHEN _margin < 0 THEN 0D WHEN _margin > 1 THEN 1D ELSE _margin END"
    )
    score = sigmoid("_margin") if bundle.link == "logit" else clamped_margin
    return features.withColumn("_margin", _margin(bundle, condition)).selectExpr(
        "* EXCEPT (_margin)", f"{score} AS {output_column}"
    )


def scores_by_system(
    table: DataFrame, keys: Sequence[str], systems: Mapping[tuple, FraudBundle | str]
) -> DataFrame:
    """Score a model table in a single scan, returning one (keys, label, score) row per system and input row.

    `systems` maps the values of `keys` to either a model or a rule's SQL score expression.
    """
    scored, score_structs = table, []
    for index, (key_values, system) in enumerate(systems.items()):
        score = system
        if isinstance(system, FraudBundle):
            score = f"score_{index}"
            scored = with_score(scored, system, score)
        score_structs.append(
            named_struct(
                **dict(zip(keys, map(literal, key_values))), score=f"double({score})"
            )
        )
    return scored.selectExpr("is_fraud AS label", inline_structs(score_structs))


def risk_level(score: str, bundle: FraudBundle) -> str:
    if None in (bundle.medium_boundary, bundle.high_boundary):
        raise ValueError(
            f"The model '{bundle.model_version}' has no risk boundaries yet. Finalise it first."
        )
    return grade_score(
        score,
        literal(bundle.medium_boundary),
        literal(bundle.high_boundary),
        RISK_LEVELS,
    )


def score_payments(payments: DataFrame, bundle: FraudBundle) -> DataFrame:
    """Add in_model_scope, fraud_score, risk_level and model_version to rows with type, amount and balance columns.

    Transaction types the model was not trained on get a null score and LOW risk, and are marked out of scope.
    """
    features = payments.selectExpr(
        "*", f"{is_in('type', bundle.scope)} AS in_model_scope", *FEATURE_COLUMNS
    )
    return with_score(features, bundle, "fraud_score", "in_model_scope").selectExpr(
        *payments.columns,
        "in_model_scope",
        "fraud_score",
        f"{risk_level('fraud_score', bundle)} AS risk_level",
        f"{literal(bundle.model_version)} AS model_version",
    )


def alerts(payments: DataFrame, bundle: FraudBundle) -> DataFrame:
    """Return the rows from `score_payments` with MEDIUM or HIGH risk."""
    scored = score_payments(payments.filter(is_in("type", bundle.scope)), bundle)
    # Avoid a filter: predicate pushdown would move it below the scoring step, so matching rows would be scored twice.
    return scored.selectExpr("inline(IF(risk_level != 'LOW', array(struct(*)), NULL))")


def with_contributions(
    features: DataFrame, bundle: FraudBundle, background: DataFrame | None = None
) -> DataFrame:
    """Add `contributions`, one exact Shapley value per feature, which sum to `log_odds` minus `base_value`.

    Tree models use their nodes' training weights as the baseline. Linear models use the feature
    means of `background`, or the training means if it is not provided. For a forest, which uses
    the identity link, all three columns are in score units instead of log-odds.
    """
    if bundle.is_linear:
        means = {}
        if background is not None:
            means_row = background.selectExpr(
                *(f"avg({f.name}) AS {f.name}" for f in bundle.features)
            ).first()
            means = {
                name: mean
                for name, mean in means_row.asDict().items()
                if mean is not None
            }
        base_value = bundle.intercept + sum(
            f.weight * (means.get(f.name, f.mean) - f.mean) / f.scale
            for f in bundle.features
        )
        return features.withColumn("log_odds", _margin(bundle, "true")).selectExpr(
            "*",
            f"{literal(base_value)} AS base_value",
            f"{array(_linear_terms(bundle, means))} AS contributions",
        )

    broadcast_trees = bundle.shared_trees
    num_features = len(bundle.features)

    @F.arrow_udf("array<double>")
    def tree_shapley(vectors: pa.Array) -> pa.Array:
        values = broadcast_trees.value.shapley_values(
            vectors.flatten().to_numpy().reshape(-1, num_features)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * num_features, values.ravel()
        )

    base_value = literal(bundle.intercept + bundle.trees.expected_sum())
    contribution_sum = " + ".join(
        f"contributions[{index}]" for index in range(num_features)
    )
    explained = features.withColumn(
        "contributions", tree_shapley(F.expr(_feature_vector(bundle)))
    )
    return explained.selectExpr(
        "*",
        f"{base_value} AS base_value",
        f"{base_value} + {contribution_sum} AS log_odds",
    )
