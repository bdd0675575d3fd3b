"""Readers for input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError, SchemaError
from riskloom.sources import files
from riskloom.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, _path(data_dir, name))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise MissingInputError(f"{data_dir} lacks the input table {name}.")
    return _path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Raise SchemaError if a required column is missing, since Spark would silently fill it with nulls.
    """
    raw_df = read_as_stored(spark, data_dir, name)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    require_columns(
        raw_df,
        [
            column
            for column in schema.names
            if column not in OPTIONAL_COLUMNS.get(name, ())
        ],
    )
    if set(raw_df.dtypes) >= {
        (field.name, field.dataType.simpleString()) for field in schema
    }:
        return (
            raw_df
            if raw_df.columns == schema.names
            else raw_df.selectExpr(*schema.names)
        )
    return spark.read.schema(schema).parquet(table_path(spark, data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its Parquet files."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = table_path(spark, data_dir, name)
    if files_per_batch:
        rate_limit_options = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit_options = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    glob_pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**rate_limit_options)
        .parquet(glob_pattern)
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"Required columns are missing: {', '.join(missing)}")
