"""Ledger row validation rules and predicates shared across reports."""

from riskloom.functions.numbers import INFINITY, finite_or_null
from riskloom.functions.sql import literal, true_condition_names, is_in
from riskloom.sources.schemas import LEDGER_COLUMNS

TRANSACTION_TYPES = ("TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "DEBIT")
# Fraud moves money out of an account, so only these types are modelled.
MODEL_TYPES = ("TRANSFER", "CASH_OUT")

BALANCE_COLUMNS = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)
FLAG_COLUMNS = ("is_fraud", "is_flagged_fraud")

# Each step is one hour of a 31-day month.
LAST_STEP = 744
STEP_IN_RANGE = f"step BETWEEN 1 AND {LAST_STEP}"
DAY = "int((step - 1) div 24 + 1)"

# Encode an id as a 64-id bitmap bucket and a bit mask. Ids are mostly dense, so id sets shrink by about 64x.
ID_BITMAP_BUCKET = "shiftright(transaction_id, 6)"
ID_BIT_MASK = "shiftleft(1L, int(transaction_id & 63))"

IN_MODEL_SCOPE = is_in("type", MODEL_TYPES)
IS_LABELLED = "is_fraud IN (0, 1)"
FRAUD_AMOUNT = "IF(is_fraud = 1, amount, 0D)"
DEST_STAYS_ZERO = "old_balance_dest = 0 AND new_balance_dest = 0"

# The analyst rule requires a difference of less than one cent; the model feature also allows exactly one cent.
MOVES_ENTIRE_BALANCE = "old_balance_orig > 0 AND abs(amount - old_balance_orig) < 0.01D"
FULLY_DRAINED = "old_balance_orig > 0 AND abs(amount - old_balance_orig) <= 0.01D"

# Uses simple comparisons to allow predicate pushdown. Never evaluates to null.
IS_VALID = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in LEDGER_COLUMNS),
        STEP_IN_RANGE,
        "amount > 0",
        *(f"{name} >= 0" for name in BALANCE_COLUMNS),
        *(f"{name} < {INFINITY}" for name in MONEY_COLUMNS),
        *(f"{name} IN (0, 1)" for name in FLAG_COLUMNS),
    ]
)


def null_if_non_finite_money(column: str) -> str:
    """Replace NaN and infinity with null in a money column. Other columns are returned unchanged."""
    return finite_or_null(column) if column in MONEY_COLUMNS else column


# Constraint violation predicates, in order of precedence.
CONSTRAINTS = {
    "zero_amount": "amount = 0",
    "missing_value": " OR ".join(
        f"{null_if_non_finite_money(name)} IS NULL" for name in LEDGER_COLUMNS
    ),
    "step_out_of_range": f"NOT {STEP_IN_RANGE}",
    "negative_amount": f"{null_if_non_finite_money('amount')} < 0",
    "negative_balance": " OR ".join(
        f"{null_if_non_finite_money(name)} < 0" for name in BALANCE_COLUMNS
    ),
    "bad_flag": " OR ".join(f"{name} NOT IN (0, 1)" for name in FLAG_COLUMNS),
}
VIOLATIONS = true_condition_names(CONSTRAINTS)


def format_display_id(transaction_id: str) -> str:
    """Format an id for display, e.g. 42 as `TX-0000042`. Longer ids are never truncated."""
    digits = f"string({transaction_id})"
    return f"concat('TX-', repeat('0', 7 - length({digits})), {digits})"


def parse_display_id(text: str) -> str:
    """Parse the numeric id from `TX-0000042`, `tx-42` or `42`. Any other format yields null."""
    digits = f"regexp_extract(replace(upper({text}), 'TX-', ''), {literal(r'\A *([0-9]+) *\z')}, 1)"
    return f"try_cast({digits} AS bigint)"
