"""Generate one narrative per case with an LLM.

The library is provider-agnostic. The caller passes a connection factory, which is
called once per task and returns the writer that handles that task's requests.
"""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import wording
from riskloom.functions.ledger import BALANCE_COLUMNS
from riskloom.functions.sql import literal_list, named_struct
from riskloom.operators.explanations import shown_factors
from riskloom.operators.grounding import NO_MODEL

# (instructions, facts as JSON, reply JSON Schema) -> (stop reason: complete, refused or truncated; reply)
type Writer = Callable[[str, str, str], tuple[str, str | None]]

INSTRUCTIONS = (
    "Write a short, neutral note for a fraud analyst on why this payment received its score. "
    "The JSON facts are all that you know: add no pattern, motive or background of your own, and accuse nobody. "
    "Give one reason per factor, with that factor's feature and direction unchanged. "
    "The score ranks payments and is not a probability. Put whatever the facts leave open under caveats."
)
CALLS_PER_TASK = 4


def _object_schema(**properties: str) -> str:
    return named_struct(
        type="'object'",
        properties=named_struct(**properties),
        required=f"array({literal_list(properties)})",
        additionalProperties="false",
    )


def _list_schema(items: str) -> str:
    return named_struct(type="'array'", items=items)


def with_requests(cases: DataFrame) -> DataFrame:
    """Add each case's `facts` and a `reply_schema` that restricts reasons to that case's factors."""
    facts = named_struct(
        transaction_id="transaction_ref",
        type="type",
        amount="amount",
        **{name: name for name in BALANCE_COLUMNS if name in cases.columns},
        fraud_score="shown_score",
        risk_level="shown_level",
        model_version="model_version",
        factors=shown_factors(),
    )
    string_schema = named_struct(type="'string'")
    reason_schema = _object_schema(
        feature=named_struct(type="'string'", enum="citable_features"),
        direction=named_struct(
            type="'string'",
            enum=f"array({literal_list([wording.INCREASES, wording.DECREASES])})",
        ),
        explanation=string_schema,
    )
    reply_schema = _object_schema(
        summary=string_schema,
        reasons=_list_schema(reason_schema),
        caveats=_list_schema(string_schema),
    )
    with_citable_features = cases.selectExpr(
        "*", "array_distinct(array_compact(factors.feature)) AS citable_features"
    )
    return with_citable_features.selectExpr(
        "*", f"to_json({facts}) AS facts", f"to_json({reply_schema}) AS reply_schema"
    )


def with_replies(
    requests: DataFrame, writer_factory: Callable[[], Writer] | None
) -> DataFrame:
    """Add `stop_reason` and `reply`. A failed call is recorded as 'error' and does not fail the task.

    If no model is configured or a case has no citable factors, the call is skipped and the reason is 'unavailable'.
    """
    if writer_factory is None:
        return requests.selectExpr(
            "*", f"'{NO_MODEL}' AS stop_reason", "string(NULL) AS reply"
        )

    @F.pandas_udf("stop_reason string, reply string")
    def generate_replies(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        writer = writer_factory()

        def call_model(facts: str | None, schema: str) -> tuple[str, str | None]:
            try:
                return (
                    writer(INSTRUCTIONS, facts, schema) if facts else (NO_MODEL, None)
                )
            except Exception as exc:
                logging.getLogger("riskloom").warning(
                    "A narrative request failed: %s", type(exc).__name__
                )
                return "error", None

        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for facts, schemas in batches:
                yield pd.DataFrame(
                    pool.map(call_model, facts, schemas),
                    columns=["stop_reason", "reply"],
                )

    reply_struct = generate_replies.asNondeterministic()(
        F.expr("IF(size(citable_features) > 0, facts, NULL)"), "reply_schema"
    )
    return requests.withColumn("answered", reply_struct).select(
        *requests.columns, "answered.*"
    )
