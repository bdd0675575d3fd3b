"""Parse and validate scoring requests, each with a JSON `body` describing one payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.ledger import (
    BALANCE_COLUMNS,
    MONEY_COLUMNS,
    TRANSACTION_TYPES,
    format_display_id,
    parse_display_id,
)
from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import true_condition_names, is_in
from riskloom.functions.strict_json import json_number, json_string, with_json_object
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import Staged, materialise

MAX_ID_LENGTH = 64
ACCEPTED_COLUMNS = (
    "request_id",
    "received_at",
    "transaction_ref",
    "type",
    *MONEY_COLUMNS,
)
REJECTED_COLUMNS = ("request_id", "received_at", "body", "problems")

_MISSING_ID_CONDITION = (
    "from_json(body, 'transaction_id string').transaction_id IS NULL"
)
# Validation rule for each request field, in the order errors are reported.
_VALIDATION_RULES = {
    "transaction_id": f"length(transaction_ref) <= {MAX_ID_LENGTH} OR {_MISSING_ID_CONDITION}",
    "type": is_in("type", TRANSACTION_TYPES),
    "amount": f"amount > 0 AND {is_finite('amount')}",
    **{name: f"{name} >= 0 AND {is_finite(name)}" for name in BALANCE_COLUMNS},
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each body into typed columns and add its validation `problems` and `accepted` flag. Supports streaming."""
    body_schema = ", ".join(f"{name} variant" for name in _VALIDATION_RULES)
    parsed = with_json_object(requests, "body", body_schema, "document").selectExpr(
        *requests.columns,
        "document IS NULL AS unreadable",
        f"{json_string('document.transaction_id')} AS transaction_ref",
        f"{json_string('document.type')} AS type",
        *(f"{json_number(f'document.{name}')} AS {name}" for name in MONEY_COLUMNS),
    )
    invalid_fields = true_condition_names(
        {name: f"({rule}) IS NOT TRUE" for name, rule in _VALIDATION_RULES.items()}
    )
    return parsed.selectExpr(
        "* EXCEPT (unreadable)",
        f"IF(unreadable, array('body'), {invalid_fields}) AS problems",
        "size(problems) = 0 AS accepted",
    )


def lookup_transactions(
    requests: DataFrame, transactions: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Resolve the display ID in each request body to a published transaction and its ground-truth label.

    Transactions are first semi-joined to the requested IDs, so a small batch of lookups scans them without a shuffle.
    """
    display_id = json_string("document.transaction_id")
    bodies = requests.select("request_id", "body").distinct()
    with_id = with_json_object(
        bodies, "body", "transaction_id variant", "document"
    ).filter(f"{display_id} IS NOT NULL")
    lookups = materialise(
        with_id.selectExpr(
            "request_id", f"{parse_display_id(display_id)} AS transaction_id"
        )
    )

    requested_ids = Staged(lookups.select("transaction_id").distinct())
    detail_columns = ("step", "type", "amount", "is_fraud", *extra_columns)
    matched = transactions.select("transaction_id", *detail_columns).join(
        requested_ids.for_join(), "transaction_id", "left_semi"
    )
    return lookup_join(lookups, matched, ["transaction_id"], "left").selectExpr(
        "request_id",
        "CASE WHEN transaction_id IS NULL THEN 'bad_id' WHEN step IS NULL THEN 'not_found' ELSE 'found' END AS status",
        "transaction_id",
        f"{format_display_id('transaction_id')} AS transaction_ref",
        *detail_columns,
    )
