"""Human-readable explanation text, built only from a payment's fields and its model output."""

from string import Formatter

from riskloom.functions.features import FEATURES
from riskloom.functions.ledger import MONEY_COLUMNS
from riskloom.functions.sql import literal

# Static text and templates for explanations.
INCREASES = "increases risk"
DECREASES = "decreases risk"
SUMMARY_TEMPLATE = (
    "{type} of {amount} scored {percent}% by model {model_version}, risk level {level}."
)
REASON_TEMPLATE = "{label} ({description}) {direction}."
SHORT_REASON_TEMPLATE = "{label} {direction}."
SCORE_CAVEAT = (
    "The score is a class-weighted model score, not a calibrated probability."
)

_DISPLAY_AMOUNTS = {
    **{name: name for name in MONEY_COLUMNS},
    "sender_change": "old_balance_orig - new_balance_orig",
    "recipient_change": "new_balance_dest - old_balance_dest",
}


def render_template(template: str, **expressions: str) -> str:
    """Render a template in SQL, replacing each `{name}` placeholder with the value of its expression."""
    parts = []
    for text, placeholder, _, _ in Formatter().parse(template):
        parts += (
            [literal(text), expressions[placeholder]]
            if placeholder
            else [literal(text)]
        )
    return f"concat({', '.join(parts)})"


def format_money(amount: str) -> str:
    """Format an amount like `-1,234.50`. Values that round to zero have no sign."""
    return f"IF(abs({amount}) < 0.005D, '0.00', format_number({amount}, 2))"


def describe_feature(feature: str) -> str:
    """Render a factual description of a feature's value."""
    amounts = {name: format_money(amount) for name, amount in _DISPLAY_AMOUNTS.items()}
    yes_no = f"IF({FEATURES[feature].value} = 1, 'yes', 'no')"
    return render_template(
        FEATURES[feature].phrase, type="type", yes_no=yes_no, **amounts
    )


def direction(contribution: str) -> str:
    """Label a contribution as increasing or decreasing risk. Zero and null count as decreasing."""
    return f"IF({contribution} > 0, {literal(INCREASES)}, {literal(DECREASES)})"


def describe_factor(factor: str) -> str:
    """Describe a factor's effect using the label, optional description and contribution in its struct."""
    parts = {
        "label": f"{factor}.label",
        "description": f"{factor}.description",
        "direction": direction(f"{factor}.contribution"),
    }
    return f"coalesce({render_template(REASON_TEMPLATE, **parts)}, {render_template(SHORT_REASON_TEMPLATE, **parts)})"


def summary(score: str, level: str) -> str:
    """Render a case's summary sentence from its `type`, `amount` and `model_version` columns."""
    return render_template(
        SUMMARY_TEMPLATE,
        type="type",
        amount=format_money("amount"),
        percent=f"format_number(100 * {score}, '0.0')",
        model_version="model_version",
        level=level,
    )
