"""SQL expressions for ratios and monetary arithmetic."""

INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"abs({value}) < {INFINITY}"


def finite_or_null(value: str) -> str:
    return f"IF({is_finite(value)}, {value}, NULL)"


def signed_log1p(value: str) -> str:
    """Apply log1p to the absolute value, preserving the sign."""
    return f"signum({value}) * log1p(abs({value}))"


def sigmoid(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str, decimals: int | None = None) -> str:
    """Return a percentage, rounded half up if `decimals` is given, or null if the denominator is 0."""
    unrounded = f"try_divide(100D * ({numerator}), {denominator})"
    return unrounded if decimals is None else f"round({unrounded}, {decimals})"


def to_cents(amount: str) -> str:
    """Convert an amount to cents for summation.

    Whole cents become integer-valued doubles, whose sums are exact and order-independent up to
    2^53 cents. Unlike a decimal cast, this is cheap and cannot fail on an out-of-range amount.
    """
    return f"IF(rint({amount} * 100) / 100 = {amount}, rint({amount} * 100), {amount} * 100)"


def from_cents(total_cents: str) -> str:
    """Convert cents back to an amount, rounded half up to two decimal places."""
    return f"IF({total_cents} = rint({total_cents}), {total_cents}, round(round({total_cents}, 6))) / 100"


def money_sum(amount: str) -> str:
    return from_cents(f"sum({to_cents(amount)})")
