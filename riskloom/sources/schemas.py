"""Schema definitions for the input tables."""

from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    csv_header: str


# Payment columns with their data types and source CSV headers.
PAYMENT_FIELDS = (
    Field("step", "int", "step"),
    Field("type", "string", "type"),
    Field("amount", "double", "amount"),
    Field("name_orig", "string", "nameOrig"),
    Field("old_balance_orig", "double", "oldbalanceOrg"),
    Field("new_balance_orig", "double", "newbalanceOrig"),
    Field("name_dest", "string", "nameDest"),
    Field("old_balance_dest", "double", "oldbalanceDest"),
    Field("new_balance_dest", "double", "newbalanceDest"),
    Field("is_fraud", "int", "isFraud"),
    Field("is_flagged_fraud", "int", "isFlaggedFraud"),
)
PAYMENT_COLUMNS = tuple(field.name for field in PAYMENT_FIELDS)
LEDGER_COLUMNS = ("transaction_id", *PAYMENT_COLUMNS)

PAYMENT = ", ".join(f"{field.name} {field.type}" for field in PAYMENT_FIELDS)
LEDGER_SCHEMA = f"transaction_id bigint, {PAYMENT}"

TABLE_SCHEMAS = {
    "ledger_rows": LEDGER_SCHEMA,
    "ledger_csv_lines": "file_name string, line_no bigint, line string",
    "ledger_corrections": f"correction_id bigint, issued_at timestamp_ntz, {LEDGER_SCHEMA}",
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "fraud_score_log": """
        transaction_id bigint, model_version string, feature_set string, split string,
        score double, scored_at timestamp_ntz""",
    "fraud_bundles": """
        model_version string, intercept double, medium_boundary double, high_boundary double,
        features array<struct<name string, label string, mean double, scale double, weight double>>,
        nodes array<struct<tree_id int, node_id int, feature string, threshold double,
                           left_id int, right_id int, leaf_value double, cover double>>,
        link string, scope array<string>, metadata string""",
    "case_drafts": """
        case_id bigint, transaction_id bigint, type string, amount double, model_version string,
        shown_score double, shown_level string, factors array<struct<feature string, contribution double>>,
        stop_reason string, reply string""",
    "injection_prompts": "prompt_id bigint, text string, label int, split string",
    "jailbreak_prompts": "prompt_id bigint, prompt string, type string, split string",
    "prompt_score_log": """
        prompt_id bigint, source string, model_version string,
        p_safe double, p_injection double, p_jailbreak double""",
    "prompt_requests": "request_id bigint, received_at timestamp_ntz, prompt string",
    "prompt_bundles": """
        model_version string, b_safe double, b_injection double, b_jailbreak double,
        review_threshold double, flag_threshold double,
        terms array<struct<block string, term string, idf double,
                           w_safe double, w_injection double, w_jailbreak double>>,
        metadata string""",
}

# A fraud bundle without `link` and `scope` defaults to a log-odds model for transfers and cash-outs.
# `metadata` holds training details and evaluation metrics as JSON.
OPTIONAL_COLUMNS = {
    "fraud_bundles": ("link", "scope", "metadata"),
    "prompt_bundles": ("metadata",),
}
