"""Tests for case narratives and grounding checks, using a stub LLM and synthetic replies."""

import json
import math

import pytest
from riskloom.functions.wording import SCORE_CAVEAT
from riskloom.plans import cases
from tests.builders import append_to_table, make_draft, make_payment, reason, make_reply

FACTORS = [("orig_fully_drained", 4.2), ("log_amount", -0.3)]


def test_ungrounded_reasons_are_dropped_and_recorded(spark, store, tmp_path):
    partly_grounded_reply = make_reply(
        reason("orig_fully_drained"), reason("log_amount"), reason("night_time")
    )
    input_dir = append_to_table(
        tmp_path,
        "case_drafts",
        [
            make_draft(1, partly_grounded_reply, factors=FACTORS),
            make_draft(2, partly_grounded_reply[:40], factors=FACTORS),
        ],
    )
    cases.investigate_cases(spark, input_dir, store.root)
    llm_row, template_row = sorted(store.read("case_explanations").collect())

    assert (llm_row.generated_by, llm_row.caveats) == ("llm", ["Few facts."])
    assert llm_row.reasons == [
        (
            "orig_fully_drained",
            "Payer left with nothing",
            "increases risk",
            4.2,
            "It stands out.",
        )
    ]
    assert llm_row.grounding_problems == [
        ("log_amount", "wrong_direction"),
        ("night_time", "unknown_feature"),
    ]

    assert (template_row.generated_by, template_row.fallback, template_row.caveats) == (
        "template",
        "unusable_reply",
        [SCORE_CAVEAT],
    )
    assert (
        template_row.summary
        == "TRANSFER of 5,000.00 scored 97.0% by model m1, risk level HIGH."
    )
    assert template_row.reasons[1].explanation == "Size of the payment decreases risk."


def test_llm_receives_only_case_facts_and_failures_fall_back_to_template(
    spark, tmp_path
):
    def make_stub_client():
        def generate_reply(
            instructions: str, facts: str, schema: str
        ) -> tuple[str, str]:
            case = json.loads(facts)
            if case["amount"] == 13:
                raise ConnectionError
            allowed_features = json.loads(schema)["properties"]["reasons"]["items"][
                "properties"
            ]["feature"]["enum"]
            reasons = [
                *case["factors"],
                {"feature": "invented", "direction": "increases risk"},
            ]
            return "complete", json.dumps(
                {
                    "summary": f"{case['transaction_id']} {allowed_features}",
                    "reasons": reasons,
                }
            )

        return generate_reply

    rows = [make_draft(1, "old reply", factors=FACTORS)] * 2 + [
        make_draft(2, None, factors=FACTORS, amount=13.0),
        make_draft(3, None, factors=None),
    ]
    llm_row, failed_row, no_factors_row = sorted(
        cases.draft_case_narratives(
            spark,
            append_to_table(tmp_path, "case_drafts", rows),
            connect=make_stub_client,
        ).collect()
    )
    assert (
        llm_row.summary == "TX-0000042 ['orig_fully_drained', 'log_amount']"
        and "old reply" not in llm_row.facts
    )
    assert [grounded_reason.feature for grounded_reason in llm_row.reasons] == [
        "orig_fully_drained",
        "log_amount",
    ]
    assert (failed_row.generated_by, failed_row.stop_reason, failed_row.fallback) == (
        "template",
        "error",
        "unusable_reply",
    )
    assert (
        no_factors_row.generated_by,
        no_factors_row.stop_reason,
        no_factors_row.reasons,
    ) == ("template", "unavailable", [])
