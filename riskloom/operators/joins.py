"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import SchemaError
from riskloom.functions.sql import array, is_in
from riskloom.operators.frames import aggregate, with_totals
from riskloom.session import task_count
from riskloom.sources.scratch import Staged

# Fraction of rows sampled to detect skew. It affects only partition balance, never results.
SKEW_SAMPLE_FRACTION = 0.05
MAX_HOT_KEYS = 10_000
MAX_SALTS = 2_048
SALT_COLUMN = "_salt"
MAX_IN_LIST_VALUES = 1_000


def detect_hot_key_predicates(df: DataFrame, *key_sets: Sequence[str]) -> list[str]:
    """Return a predicate per set of key columns, matching keys with at least a quarter of an average task's rows.

    The number of such hot keys is bounded, so each predicate is an IN list of their hashes.
    """
    hash_exprs = [
        f"xxhash64({index}, {', '.join(keys)})" for index, keys in enumerate(key_sets)
    ]
    sampled_keys = df.sample(SKEW_SAMPLE_FRACTION, seed=0).selectExpr(
        f"explode({array(hash_exprs)}) AS key"
    )
    hot_hashes = _collect_hot_key_hashes(
        aggregate(sampled_keys, ["key"], "count(*) AS n"), len(key_sets)
    )
    return [is_in(hash_expr, hot_hashes) for hash_expr in hash_exprs]


def hot_key_predicate_from_counts(
    key_counts: DataFrame, keys: Sequence[str], uses: str
) -> str:
    """Build a hot key predicate from precomputed row counts in the column named by `uses`, without sampling."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    return is_in(
        hash_expr,
        _collect_hot_key_hashes(
            key_counts.selectExpr(f"{hash_expr} AS key", f"{uses} AS n")
        ),
    )


def _collect_hot_key_hashes(key_counts: DataFrame, num_key_sets: int = 1) -> list[int]:
    max_keys = num_key_sets * min(4 * task_count(key_counts.sparkSession), MAX_HOT_KEYS)
    return sorted(
        row.key
        for row in with_totals(key_counts, "n")
        .filter(f"n * {max_keys} >= total.n")
        .select("key")
        .collect()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    uses: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with few rows per key. `how` is inner, left, left_semi or left_anti.

    The lookup is materialised once and its size measured. A small lookup is broadcast, so `df` is not
    shuffled. Otherwise hot keys are salted across tasks, and their lookup rows are replicated for each
    salt. Hot keys are detected by sampling `df`, unless `uses` names a lookup column that holds the
    row count of every frequent key.
    """
    staged = lookup if isinstance(lookup, Staged) else Staged(lookup)
    if any(df.schema[key].dataType != staged.rows.schema[key].dataType for key in keys):
        raise SchemaError(
            f"The keys {', '.join(keys)} must have the same types on both sides, or they hash apart."
        )
    if staged.is_small:
        return _equi_join(df, staged.for_join(), keys, how, null_safe)
    is_hot = (
        hot_key_predicate_from_counts(staged.rows, keys, uses)
        if uses
        else detect_hot_key_predicates(df, keys)[0]
    )
    return salted_join(with_salt(df, is_hot), staged.rows, keys, is_hot, how, null_safe)


def _salt_count(df: DataFrame) -> int:
    return min(task_count(df.sparkSession), MAX_SALTS)


def with_salt(df: DataFrame, is_hot: str) -> DataFrame:
    """Add `SALT_COLUMN` to distribute the rows of hot keys across partitions. The salt is 0 for all other keys."""
    return df.selectExpr(
        "*",
        f"IF({is_hot}, pmod(spark_partition_id(), {_salt_count(df)}), 0) AS {SALT_COLUMN}",
    )


def salted_join(
    salted: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join the output of `with_salt` to a lookup, replicating the lookup rows of hot keys for every salt value."""
    replicated = lookup.selectExpr(
        "*",
        f"explode(sequence(0, IF({is_hot}, {_salt_count(lookup) - 1}, 0))) AS {SALT_COLUMN}",
    )
    return _equi_join(
        salted, replicated.hint("merge"), [*keys, SALT_COLUMN], how, null_safe
    ).drop(SALT_COLUMN)


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_by_matching_values(
    df: DataFrame, lookup: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose `column` value is in `lookup`, using a pushed-down IN filter for few values, else a semi join."""
    distinct_values = lookup.select(column).distinct()
    value_rows = distinct_values.take(MAX_IN_LIST_VALUES + 1)
    if len(value_rows) <= MAX_IN_LIST_VALUES:
        return df.filter(
            is_in(column, sorted(row[0] for row in value_rows if row[0] is not None))
        )
    return lookup_join(df, distinct_values, [column], "left_semi")
