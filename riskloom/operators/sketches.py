"""Approximate aggregations using fixed-size, mergeable sketches, for when shuffling all accounts is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.ledger import DAY
from riskloom.functions.sql import literal, literal_list, is_in
from riskloom.operators.frames import aggregate, coalesce_for_sketching, with_totals

# 2^14 hashes per sketch give a standard error of 0.8%; smaller counts are exact.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def distinct_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct senders, recipients and accounts per day, with the overall counts reported as day 0.

    A theta sketch keeps the smallest hashes, so its estimate is unaffected by row order or duplicates.
    Account names are hashed first because the sketch ignores empty strings.
    """
    lg_nom_entries = DISTINCT_SKETCH_BITS
    daily_sketches = aggregate(
        coalesce_for_sketching(transactions),
        [f"{DAY} AS day"],
        "count(*) AS transactions",
        f"theta_sketch_agg(xxhash64(name_orig), {lg_nom_entries}) AS senders",
        f"theta_sketch_agg(xxhash64(name_dest), {lg_nom_entries}) AS recipients",
    )
    merged_sketches = aggregate(
        daily_sketches.selectExpr(
            "explode(array(day, 0)) AS day", "transactions", "senders", "recipients"
        ),
        ["day"],
        "sum(transactions) AS transactions",
        f"theta_union_agg(senders, {lg_nom_entries}) AS senders",
        f"theta_union_agg(recipients, {lg_nom_entries}) AS recipients",
    )
    return merged_sketches.selectExpr(
        "day",
        "transactions",
        "theta_sketch_estimate(senders) AS senders",
        "theta_sketch_estimate(recipients) AS recipients",
        f"theta_sketch_estimate(theta_union(senders, recipients, {lg_nom_entries})) AS accounts",
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount quantiles per type and class. Each estimate is an observed amount, with no interpolation."""
    probabilities = literal_list(percentile / 100 for percentile in percentiles)
    quantiles = aggregate(
        coalesce_for_sketching(transactions),
        ["type", "is_fraud"],
        "count(*) AS transactions",
        f"percentile_approx(amount, array({probabilities}), {QUANTILE_ACCURACY}) AS amounts",
    )
    explode_expr = f"explode(map_from_arrays(array({literal_list(percentiles)}), amounts)) AS (percentile, amount)"
    return quantiles.selectExpr("*", explode_expr).select(
        "type", "is_fraud", "percentile", "transactions", "amount"
    )


def heavy_hitter_recipients(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the accounts that receive at least `min_share` of all transactions.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives. A second
    scan counts the candidates exactly and groups all other accounts under a null key.
    """
    candidates = (
        coalesce_for_sketching(transactions)
        .freqItems(["name_dest"], support=min_share / 2)
        .first()[0]
    )
    group_key = (
        f"IF({is_in('name_dest', sorted(candidates))}, name_dest, NULL) AS name_dest"
    )
    return (
        with_totals(
            aggregate(transactions, [group_key], "count(*) AS received"), "received"
        )
        .filter(
            f"IF(name_dest IS NULL, 0, received) / total.received >= {literal(min_share)}"
        )
        .selectExpr("name_dest", "received", "total.received AS total_rows")
    )
