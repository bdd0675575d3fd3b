"""Build and split the fraud model table, and run checks on its features."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from riskloom.functions.features import FEATURE_COLUMNS, FEATURE_NAMES
from riskloom.functions.ledger import ID_BIT_MASK, ID_BITMAP_BUCKET, IN_MODEL_SCOPE
from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import (
    array,
    inline_structs,
    literal,
    literal_list,
    named_struct,
)
from riskloom.operators.analysis import fraud_rates
from riskloom.operators.frames import aggregate, empty_dataframe
from riskloom.operators.ordering import PRECEDING_FRAME
from riskloom.operators.sampling import stratified_split_expression

SEED = 42
SPLIT_SHARES = {"validation": 15, "test": 15, "train": 70}


def build_model_table(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ID, features and label of every transfer and cash-out."""
    return transactions.filter(IN_MODEL_SCOPE).selectExpr(
        "transaction_id", *FEATURE_COLUMNS, "is_fraud", *extra_columns
    )


def build_split_expression(labelled_ids: DataFrame, seed: int = SEED) -> str:
    """Build an expression that assigns these transactions to train, validation or test, stratified by label."""
    return stratified_split_expression(
        labelled_ids, "is_fraud", ["transaction_id"], SPLIT_SHARES, seed
    )


def with_split(table: DataFrame, seed: int = SEED) -> DataFrame:
    return table.selectExpr("*", f"{build_split_expression(table, seed)} AS split")


def split_summary(splits: DataFrame) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate per split."""
    return fraud_rates(splits, "split")


def split_checks(expected: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row of violation counts, all 0 if `splits` has each `expected` transaction once with finite features."""
    non_finite_count = " + ".join(
        f"int(NOT coalesce({is_finite(name)}, false))" for name in FEATURE_NAMES
    )
    combined = splits.selectExpr(
        "transaction_id", "true AS is_saved", f"{non_finite_count} AS unusable"
    ).unionByName(
        expected.selectExpr("transaction_id", "false AS is_saved", "0 AS unusable")
    )
    id_bitmaps = aggregate(
        combined,
        [ID_BITMAP_BUCKET],
        f"bit_or(IF(is_saved, {ID_BIT_MASK}, 0)) AS saved",
        f"bit_or(IF(is_saved, 0, {ID_BIT_MASK})) AS wanted",
        "count_if(is_saved) AS saved_rows",
        "sum(unusable) AS unusable",
    )
    violations = {
        "overlapping_rows": "saved_rows - bit_count(saved)",
        "uncovered_rows": "bit_count(wanted & ~saved)",
        "foreign_rows": "bit_count(saved & ~wanted)",
        "non_finite_values": "unusable",
    }
    return id_bitmaps.selectExpr(
        *(f"coalesce(sum({count}), 0) AS {name}" for name, count in violations.items())
    )


def _roc_auc_by_feature(feature_values: DataFrame) -> DataFrame:
    """Compute ROC AUC per feature: the fraction of (fraud, legitimate) pairs where the fraud value is larger.

    Ties count as half. Values are rounded to six decimals so that floating-point noise in the balances
    does not affect the ranking. Rounding also bounds the number of distinct values in a fixed-width block,
    so pairs are counted within blocks and then across them.
    """

    def build_concordant_count(partition_by: str, order_by: str) -> str:
        return f"frauds * coalesce(sum(legitimate) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {PRECEDING_FRAME}), 0D)"

    class_sums = ("sum(frauds) AS frauds", "sum(legitimate) AS legitimate")
    value_counts = aggregate(
        feature_values,
        ["place", "bigint(rint(value * 1e6)) AS millionths"],
        "sum(is_fraud) AS frauds",
        "sum(1 - is_fraud) AS legitimate",
    ).selectExpr("*", "shiftright(millionths, 16) AS block")
    within_block_pairs = value_counts.selectExpr(
        "*",
        f"{build_concordant_count('place, block', 'millionths')} + frauds / 2 * legitimate AS wins",
    )
    block_totals = aggregate(
        within_block_pairs, ["place", "block"], *class_sums, "sum(wins) AS inner_wins"
    )
    pair_counts = block_totals.selectExpr(
        "*", f"inner_wins + {build_concordant_count('place', 'block')} AS wins"
    )
    return aggregate(
        pair_counts,
        ["place"],
        "try_divide(sum(wins), double(sum(frauds)) * sum(legitimate)) AS auc",
    )


def feature_separation(table: DataFrame) -> DataFrame:
    """Return summary statistics and univariate ROC AUC for each feature."""
    feature_values = table.selectExpr(
        "is_fraud", f"posexplode({array(FEATURE_NAMES)}) AS (place, value)"
    )
    stats = aggregate(
        feature_values,
        ["place"],
        "avg(IF(is_fraud = 0, value, NULL)) AS legit_mean",
        "avg(IF(is_fraud = 1, value, NULL)) AS fraud_mean",
        "stddev_samp(value) AS stddev",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    features = table.sparkSession.sql(
        f"SELECT posexplode(array({literal_list(FEATURE_NAMES)})) AS (place, feature)"
    )
    return features.join(
        _roc_auc_by_feature(feature_values).join(stats, "place"), "place", "left"
    ).selectExpr(
        "feature",
        "auc",
        "greatest(auc, 1 - auc) AS separation",
        "CASE WHEN auc >= 0.5 THEN 'higher = fraud' WHEN auc < 0.5 THEN 'lower = fraud' END AS direction",
        *stats.columns[1:],
    )


def collinear_features(table: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return feature pairs whose absolute Pearson correlation exceeds `threshold`, excluding constant features.

    The first scan computes the means so that the second can sum centred products without losing precision.
    """
    means = table.selectExpr(
        *(
            f"IF(min({name}) < max({name}), avg({name}), NULL) AS {name}"
            for name in FEATURE_NAMES
        )
    )
    non_constant_means = {
        name: mean for name, mean in means.first().asDict().items() if mean is not None
    }
    if len(non_constant_means) < 2:
        return empty_dataframe(
            table.sparkSession,
            "feature_a string, feature_b string, abs_correlation double",
        )
    centred = table.selectExpr(
        *(
            f"{name} - {literal(mean)} AS {name}"
            for name, mean in non_constant_means.items()
        )
    )
    products = centred.selectExpr(
        *(
            f"sum({a} * {b}) AS {a}__{b}"
            for a, b in combinations_with_replacement(non_constant_means, 2)
        )
    )
    pairs = (
        named_struct(
            feature_a=literal(a),
            feature_b=literal(b),
            abs_correlation=f"try_divide(abs({a}__{b}), sqrt({a}__{a} * {b}__{b}))",
        )
        for a, b in combinations(non_constant_means, 2)
    )
    return products.selectExpr(inline_structs(pairs)).filter(
        f"abs_correlation > {literal(threshold)}"
    )
