"""Stratified splits and samples with exact sizes.

Rows are selected by a seeded hash of their ID columns, so results are deterministic
regardless of storage order, partitioning or task retries.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from riskloom.functions.sql import case_when, literal_list
from riskloom.operators.frames import aggregate, collect_at_most, top_per_group
from riskloom.operators.ordering import BLOCK_COLUMN, block_count, values_at_positions

MAX_CLASSES = 100
# Differs from the split and fold seeds so that downsampling is independent of them.
DOWNSAMPLE_SEED = 11


def _seeded_hash(id_columns: Sequence[str], seed: int) -> str:
    return f"xxhash64({seed}, {', '.join(id_columns)})"


def stratified_split_expression(
    df: DataFrame, stratum: str, id_columns: Sequence[str], weights: Mapping, seed: int
) -> str:
    """Build an expression that splits each class of `df` in proportion to `weights`, exact to the nearest row.

    Only the hash values at the split boundaries are looked up, so the full table is not shuffled.
    """
    hash_expr, (*cumulative_weights, total_weight) = _seeded_hash(
        id_columns, seed
    ), accumulate(weights.values())
    start_positions = [
        f"(2 * n * {weight} + {total_weight}) div {2 * total_weight}"
        for weight in cumulative_weights
    ]
    # Hashes are uniformly distributed, so their leading bits give evenly sized blocks.
    block_expr = (
        f"shiftright({hash_expr}, {64 - block_count(df.sparkSession).bit_length()})"
    )
    bucketed = df.selectExpr(
        stratum, f"{hash_expr} AS luck", f"{block_expr} AS {BLOCK_COLUMN}"
    )
    boundaries = values_at_positions(bucketed, [stratum], "luck", start_positions)

    boundary_checks = defaultdict(list)
    for boundary in collect_at_most(
        boundaries, MAX_CLASSES * len(weights), "parts of classes"
    ):
        boundary_checks[boundary[stratum]].append(
            f"int({hash_expr} >= {boundary.luck})"
        )
    split_index = case_when(
        stratum,
        {label: " + ".join(checks) for label, checks in boundary_checks.items()},
    )
    return f"array({literal_list(weights)})[coalesce({split_index}, 0)]"


def with_stratified_split(
    df: DataFrame,
    stratum: str,
    id_columns: Sequence[str],
    weights: Mapping,
    seed: int,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with each row's split, as assigned by `stratified_split_expression`."""
    return df.selectExpr(
        "*",
        f"{stratified_split_expression(df, stratum, id_columns, weights, seed)} AS {output_column}",
    )


def stratified_sample(
    df: DataFrame, stratum: str, id_columns: Sequence[str], sizes: Mapping, seed: int
) -> DataFrame:
    """Sample `sizes[class]` rows from each class without replacement, or the whole class if it is smaller."""
    order_by = ", ".join([_seeded_hash(id_columns, seed), *id_columns])
    candidates = top_per_group(df, [stratum], order_by, max(sizes.values()))
    return candidates.filter(f"position <= {case_when(stratum, sizes)}").drop(
        "position"
    )


def downsample_predicate(
    df: DataFrame, stratum: str, id_columns: Sequence[str], target_size: int | None
) -> str:
    """Build a predicate that keeps about `target_size` rows per class, and all rows of smaller classes."""
    if target_size is None:
        return "true"
    class_counts = dict(
        collect_at_most(aggregate(df, [stratum], "count(*)"), MAX_CLASSES, "classes")
    )
    return f"pmod({_seeded_hash(id_columns, DOWNSAMPLE_SEED)}, {case_when(stratum, class_counts)}) < {target_size}"
