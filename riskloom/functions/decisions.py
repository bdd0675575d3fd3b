"""Expressions that map scores to risk levels, screening actions, predicted labels and score bands."""

from collections.abc import Sequence

from riskloom.functions.sql import literal

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
ACTIONS = ("ALLOW", "REVIEW", "FLAG")

# Maps each prompt label to its column name suffix, as in `p_safe` or `w_injection`.
PROMPT_LABELS = {
    "SAFE": "safe",
    "PROMPT_INJECTION": "injection",
    "JAILBREAK": "jailbreak",
}
PROBABILITY_COLUMNS = tuple(f"p_{suffix}" for suffix in PROMPT_LABELS.values())
PROMPT_RISK = "1 - p_safe"

# Ties resolve to the more severe label.
PREDICTED_LABEL = """CASE
    WHEN p_jailbreak >= greatest(p_injection, p_safe) THEN 'JAILBREAK'
    WHEN p_injection >= p_safe THEN 'PROMPT_INJECTION'
    WHEN p_safe IS NOT NULL THEN 'SAFE' END"""

# Lower edges of the score bands used for calibration and monitoring.
SCORE_BAND_EDGES = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9)


def grade_score(
    score: str, medium_threshold: str, high_threshold: str, grades: Sequence[str]
) -> str:
    """Map a score to the highest of three grades whose threshold it meets or exceeds."""
    low, medium, high = map(literal, grades)
    return f"CASE WHEN {score} >= {high_threshold} THEN {high} WHEN {score} >= {medium_threshold} THEN {medium} ELSE {low} END"


def score_band(score: str, edges: Sequence[float] = SCORE_BAND_EDGES) -> str:
    """Return the 1-based band index of a score. Lower edges are inclusive."""
    return "(" + " + ".join(f"int({score} >= {literal(edge)})" for edge in edges) + ")"
