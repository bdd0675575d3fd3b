"""Exact quantiles, summary statistics and histograms of a numeric column named `value`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.operators.frames import aggregate
from riskloom.operators.ordering import block_edges, values_at_positions, with_block

QUARTILES = (25, 50, 75)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = QUARTILES
) -> DataFrame:
    """Compute `p25`, `p50`, ... per group, interpolating linearly between the two nearest values. Nulls are ignored."""
    values = df.filter("value IS NOT NULL").selectExpr(*keys, "double(value) AS value")
    positions = [
        f"((n - 1) * {percentile} + {offset}) div 100"
        for percentile in percentiles
        for offset in (0, 99)
    ]
    bounds = values_at_positions(
        with_block(values, "value", block_edges(values, "value")),
        keys,
        "value",
        positions,
    )

    def build_quantile_expr(index: int, percentile: int) -> str:
        lower, upper = (
            f"max(IF(slot = {slot}, value, NULL))"
            for slot in (2 * index, 2 * index + 1)
        )
        fraction = f"((max(n) - 1) * {percentile} % 100 / 100)"
        return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction}) AS p{percentile}"

    return aggregate(
        bounds, keys, *(build_quantile_expr(*entry) for entry in enumerate(percentiles))
    )


def describe(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = QUARTILES
) -> DataFrame:
    """Compute n, mean, sample stddev, min_value, exact quantiles and max_value for each group with non-null values."""
    stats = aggregate(
        df.filter("value IS NOT NULL"),
        keys,
        "count(*) AS n",
        "avg(value) AS mean",
        "stddev_samp(value) AS stddev",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    summary = stats.join(exact_quantiles(df, keys, percentiles), list(keys))
    return summary.select(
        *keys,
        "n",
        "mean",
        "stddev",
        "min_value",
        *(f"p{p}" for p in percentiles),
        "max_value",
    )


def log_histogram(
    df: DataFrame, group_column: str, bins: int, count_column: str
) -> DataFrame:
    """Compute counts and densities per group in `bins` equal-width log10 bins from 1 to the global maximum.

    Values below 1 are excluded. The result is empty if no value exceeds 1.
    """
    values = df.filter("value >= 1")
    log_range = values.selectExpr("log10(max(value))").first()[0]
    if not log_range:
        values, log_range = values.filter("false"), 1.0
    bin_width = literal(log_range / bins)
    bin_counts = aggregate(
        values,
        [
            group_column,
            f"int(least(floor(log10(value) / {bin_width}) + 1, {bins})) AS bin",
        ],
        "count(*) AS n",
    )
    return bin_counts.selectExpr(
        group_column,
        "bin",
        f"(bin - 1) * {bin_width} AS lower_log10",
        f"n AS {count_column}",
        f"n / ({bin_width} * sum(n) OVER (PARTITION BY {group_column})) AS density",
    )
