"""Exact order-dependent operations that avoid sorting a whole group in a single task.

Values are bucketed by range into blocks of similar size. Processing a block needs only
that block's rows plus the totals of the preceding blocks, which form a small table.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal_list
from riskloom.operators.frames import aggregate, coalesce_for_sketching
from riskloom.operators.joins import SKEW_SAMPLE_FRACTION, lookup_join
from riskloom.session import task_count
from riskloom.sources.scratch import Staged

BLOCK_COLUMN = "_block"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def block_count(spark: SparkSession) -> int:
    return max(64, 2 * task_count(spark))


def block_edges(
    df: DataFrame, value_column: str, num_blocks: int | None = None
) -> list[float]:
    """Estimate edges that split `df` into blocks of similar size. Edges affect load balancing, not correctness."""
    num_blocks = num_blocks or block_count(df.sparkSession)
    probabilities = literal_list(block / num_blocks for block in range(1, num_blocks))
    sample = coalesce_for_sketching(
        df.selectExpr(f"double({value_column}) AS value")
    ).sample(SKEW_SAMPLE_FRACTION, seed=0)
    edges = sample.selectExpr(
        f"percentile_approx(value, array({probabilities}), {4 * num_blocks})"
    ).first()[0]
    return sorted({edge + 0.0 for edge in edges or () if math.isfinite(edge)}) or [0.0]


def with_block(
    df: DataFrame,
    value_column: str,
    edges: Sequence[float],
    output_column: str = BLOCK_COLUMN,
) -> DataFrame:
    """Add the block index of each non-null value. Equal values are assigned to the same block."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="_value", outputCol="_bucket"
    )
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    bucketed = bucketizer.transform(
        df.selectExpr("*", f"double({value_column}) + 0D AS _value")
    )
    return bucketed.selectExpr(
        "* EXCEPT (_value, _bucket)", f"coalesce(int(_bucket), 0) AS {output_column}"
    )


def running_totals(
    counts: DataFrame, keys: Sequence[str], value_column: str, measures: Sequence[str]
) -> DataFrame:
    """Add each group's cumulative `running_<measure>`, in descending value order, and its `total_<measure>`.

    `counts` must have one row per group and value, with ties already aggregated.
    """
    staged = Staged(counts)
    partition_by = ", ".join(keys)
    if staged.is_small:
        group_window = f"PARTITION BY {partition_by} ORDER BY {value_column} DESC"
        return staged.rows.selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({group_window} {CUMULATIVE_FRAME}) AS running_{name}"
                for name in measures
            ),
            *(
                f"sum({name}) OVER ({group_window} {UNBOUNDED_FRAME}) AS total_{name}"
                for name in measures
            ),
        )

    bucketed = with_block(
        staged.rows, value_column, block_edges(staged.rows, value_column)
    )
    cross_block_window = f"PARTITION BY {partition_by} ORDER BY {BLOCK_COLUMN} DESC"
    offsets = aggregate(
        bucketed,
        [*keys, BLOCK_COLUMN],
        *(f"sum({name}) AS {name}" for name in measures),
    ).selectExpr(
        *keys,
        BLOCK_COLUMN,
        *(
            f"coalesce(sum({name}) OVER ({cross_block_window} {PRECEDING_FRAME}), 0) AS above_{name}"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({cross_block_window} {UNBOUNDED_FRAME}) AS total_{name}"
            for name in measures
        ),
    )
    within_block_window = f"PARTITION BY {partition_by}, {BLOCK_COLUMN} ORDER BY {value_column} DESC {CUMULATIVE_FRAME}"
    return bucketed.join(offsets, [*keys, BLOCK_COLUMN]).selectExpr(
        *counts.columns,
        *(
            f"above_{name} + sum({name}) OVER ({within_block_window}) AS running_{name}"
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )


def values_at_positions(
    bucketed: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Sequence[str],
) -> DataFrame:
    """Return the values at the given zero-based positions of each group sorted ascending, as (keys, n, slot, value).

    Each position is a SQL expression over the group size `n`, and `slot` is its index in `positions`. Rows are
    counted per block first, so only blocks containing a requested position are shuffled and sorted.
    """
    partition_by = ", ".join(keys)
    block_keys = [*keys, BLOCK_COLUMN]
    block_sizes = aggregate(bucketed, block_keys, "count(*) AS block_rows").selectExpr(
        "*",
        f"sum(block_rows) OVER (PARTITION BY {partition_by} ORDER BY {BLOCK_COLUMN} {CUMULATIVE_FRAME}) - block_rows AS rows_before",
        f"sum(block_rows) OVER (PARTITION BY {partition_by} ORDER BY {BLOCK_COLUMN} {UNBOUNDED_FRAME}) AS n",
    )
    target_positions = Staged(
        block_sizes.selectExpr(
            "*", f"posexplode(array({', '.join(positions)})) AS (slot, position)"
        )
        .filter("position >= rows_before AND position < rows_before + block_rows")
        .selectExpr(
            *block_keys, "n", "slot", "position - rows_before AS place_in_block"
        )
    )
    value_counts = aggregate(
        lookup_join(bucketed, target_positions, block_keys, "left_semi"),
        [*block_keys, value_column],
        "count(*) AS ties",
    )
    ranked = value_counts.selectExpr(
        "*",
        f"sum(ties) OVER (PARTITION BY {partition_by}, {BLOCK_COLUMN} ORDER BY {value_column} {CUMULATIVE_FRAME}) AS seen",
    )
    return (
        ranked.join(target_positions.for_join(), block_keys)
        .filter("place_in_block >= seen - ties AND place_in_block < seen")
        .select(*keys, "n", "slot", value_column)
    )


def range_partition_and_sort(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Range-partition `df` and sort each partition ascending by `sort_keys`, which must form a unique key."""
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def with_row_numbers(sorted_df: DataFrame, output_column: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the output of `range_partition_and_sort`, or a row-wise transform of it.

    Rows are numbered within their partition and staged. Only per-partition counts and last IDs are
    collected, to offset each partition by the rows that precede it.
    """
    id_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _serial",
    )
    staged_df = Staged(sorted_df.selectExpr("*", *id_exprs)).rows
    partitions = sorted(
        aggregate(
            staged_df, ["_part"], "count(*) AS size", "max(_serial) AS last_serial"
        ).collect()
    )
    offsets = [0] * (partitions[-1]["_part"] + 1 if partitions else 1)
    for partition, last_row_number in zip(
        partitions, accumulate(partition.size for partition in partitions)
    ):
        offsets[partition["_part"]] = last_row_number - partition.last_serial
    return staged_df.selectExpr(
        "* EXCEPT (_part, _serial)",
        f"_serial + array({literal_list(offsets)})[_part] AS {output_column}",
    )
