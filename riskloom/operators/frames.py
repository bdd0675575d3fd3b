"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import SizeLimitError
from riskloom.session import task_count


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute `agg_exprs`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))")


def with_totals(df: DataFrame, *columns: str) -> DataFrame:
    """Add a `total` struct column containing the sums of `columns` over all rows."""
    sums = ", ".join(f"sum({column}) AS {column}" for column in columns)
    return df.withColumn("total", df.selectExpr(f"struct({sums})").scalar())


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number as `position`.

    Spark pushes limits of up to 1,000 down to each task before the shuffle, so group size does not matter.
    """
    position_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position_expr).filter(f"position <= {limit}")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to parallelise costly row-level work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions, since each builds its own sketch and a single task has to merge them all."""
    return df.coalesce(4 * task_count(df.sparkSession))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `SizeLimitError` instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"Expected at most {limit:,} {description}.")
    return rows
