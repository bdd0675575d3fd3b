"""Validate an LLM's case explanation against the facts in its prompt.

A case consists of a payment's `type` and `amount`, a model's `shown_score` and `shown_level` for it, and
the `factors` behind that score, each with a feature, label, description and contribution.

A reason is kept only if it references one of the case's factors and matches that factor's direction.
Replies may contain arbitrary text; a malformed reply never fails the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions import wording
from riskloom.functions.features import FEATURE_LABELS
from riskloom.functions.ledger import BALANCE_COLUMNS, format_display_id
from riskloom.functions.sql import case_when, literal, named_struct
from riskloom.functions.strict_json import with_json_object

# The `stop_reason` for cases that were not sent to an LLM.
NO_MODEL = "unavailable"


def drafts_to_cases(
    drafts: DataFrame, labels: Mapping[str, str] = FEATURE_LABELS
) -> DataFrame:
    """Convert recorded drafts to cases with the given factor labels. Descriptions are null, as drafts omit balances."""
    label_expr = case_when(
        "f.feature", {feature: literal(label) for feature, label in labels.items()}
    )
    factor_struct = named_struct(
        feature="f.feature",
        label=f"coalesce({label_expr}, f.feature)",
        description="string(NULL)",
        contribution="f.contribution",
    )
    return drafts.selectExpr(
        "* EXCEPT (transaction_id, factors)",
        f"{format_display_id('transaction_id')} AS transaction_ref",
        f"transform(coalesce(factors, array()), f -> {factor_struct}) AS factors",
    )


def requests_to_cases(explained_requests: DataFrame) -> DataFrame:
    """Convert scoring requests processed by `explain_payments` to cases."""
    return explained_requests.selectExpr(
        "request_id AS case_id",
        "transaction_ref",
        "type",
        "amount",
        *BALANCE_COLUMNS,
        "model_version",
        "fraud_score AS shown_score",
        "risk_level AS shown_level",
        "factors",
    )


def _reason_struct(factor: str, explanation: str) -> str:
    return named_struct(
        feature=f"{factor}.feature",
        label=f"{factor}.label",
        direction=wording.direction(f"{factor}.contribution"),
        contribution=f"{factor}.contribution",
        explanation=explanation,
    )


def _with_verdicts(drafts: DataFrame) -> DataFrame:
    """Add the parsed `answer`, a `usable` flag, and the answer's `claims`, each with a verdict."""
    reason_schema = "struct<feature string, direction string, explanation string>"
    # A variant cannot hold an object with duplicate keys. Fall back to parsing each reason, keeping a key's last value.
    fallback_reasons = f"transform(from_json(reply, 'reasons array<string>').reasons, r -> from_json(r, '{reason_schema}'))"
    reasons = f"coalesce(try_cast(answer.reasons AS array<{reason_schema}>), {fallback_reasons})"
    last_factor = "try_element_at(filter(factors, f -> f.feature = r.feature), -1)"
    matched_claims = f"transform(coalesce(IF(usable, {reasons}, NULL), array()), r -> {named_struct(claim='r', factor=last_factor)})"
    verdict_struct = named_struct(
        feature="m.claim.feature",
        explanation="m.claim.explanation",
        factor="m.factor",
        verdict=f"""CASE
            WHEN m.factor IS NULL THEN 'unknown_feature'
            WHEN m.claim.direction = {wording.direction("m.factor.contribution")} THEN 'kept'
            ELSE 'wrong_direction' END""",
    )
    return (
        with_json_object(
            drafts,
            "reply",
            "summary string, reasons variant, caveats variant",
            "answer",
        )
        .selectExpr("*", "stop_reason = 'complete' AND answer IS NOT NULL AS usable")
        .selectExpr(
            "*", f"transform({matched_claims}, m -> {verdict_struct}) AS claims"
        )
    )


def grounding_check(drafts: DataFrame) -> DataFrame:
    """Return one row per reason in each usable reply, with its verdict."""
    return (
        _with_verdicts(drafts)
        .selectExpr("case_id", "posexplode_outer(claims) AS (place, claim)")
        .filter("place IS NOT NULL")
        .selectExpr(
            "case_id",
            "place + 1 AS position",
            "claim.feature",
            "claim.verdict",
            "IF(claim.verdict = 'kept', claim.factor.contribution, NULL) AS contribution",
        )
    )


def final_explanations(
    drafts: DataFrame, *extra_columns: str, was_asked: str = "true"
) -> DataFrame:
    """Build one explanation per case from the reply's grounded reasons, or from the template if there are none.

    `fallback` records why the template was used. `was_asked` is a SQL predicate matching the cases sent to an LLM.
    """
    fallback = f"""CASE
        WHEN NOT ({was_asked}) THEN 'no_model_asked'
        WHEN NOT usable THEN 'unusable_reply'
        WHEN NOT grounded THEN 'no_grounded_reason' END"""
    llm_reason = _reason_struct("c.factor", "c.explanation")
    template_reason = _reason_struct("f", wording.describe_factor("f"))
    problem_struct = named_struct(feature="c.feature", problem="c.verdict")
    validated = _with_verdicts(drafts).selectExpr(
        "*",
        f"transform(filter(claims, c -> c.verdict = 'kept'), c -> {llm_reason}) AS kept",
        f"transform(filter(claims, c -> c.verdict != 'kept'), c -> {problem_struct}) AS dropped",
        "size(kept) > 0 AS grounded",
        "coalesce(try_cast(answer.caveats AS array<string>), array()) AS own_caveats",
    )
    return validated.selectExpr(
        "case_id",
        "transaction_ref",
        "model_version",
        "shown_score AS fraud_score",
        "shown_level AS risk_level",
        "IF(grounded, 'llm', 'template') AS generated_by",
        f"{fallback} AS fallback",
        "stop_reason",
        f"IF(grounded, answer.summary, {wording.summary('shown_score', 'shown_level')}) AS summary",
        f"IF(grounded, kept, transform(factors, f -> {template_reason})) AS reasons",
        f"IF(grounded, own_caveats, array({literal(wording.SCORE_CAVEAT)})) AS caveats",
        "dropped AS grounding_problems",
        *extra_columns,
    )
