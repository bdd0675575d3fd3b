"""Helpers for applying vectorised text functions to DataFrame columns."""

import re
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import iter_batch_slices

TEXT = "coalesce(text, '')"
ROW_KEY = ["_id", "_text_hash"]


class ProtectedColumns:
    """Temporarily aliases input columns whose names could collide or be misparsed. `rows` is the aliased DataFrame.

    Internal columns start with an underscore, and some Spark APIs treat a dot in a name as nested field access.
    """

    def __init__(self, df: DataFrame):
        unsafe_names = [
            name
            for name in df.columns
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
        ]
        self._aliases = {name: f"guarded_{uuid4().hex}" for name in unsafe_names}
        self.rows = df.withColumnsRenamed(self._aliases)

    def restore(self, result: DataFrame) -> DataFrame:
        """Restore the original names of the aliased columns in `result`."""
        return result.withColumnsRenamed(
            {alias: name for name, alias in self._aliases.items()}
        )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a non-null composite key shared only by duplicate rows, so null or duplicate ids cannot conflate texts."""
    key_exprs = "coalesce(bigint(doc_id), xxhash64(text))", "hash(text)"
    return docs.withColumns(dict(zip(ROW_KEY, map(F.expr, key_exprs))))


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_batch_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns with the same names."""
    temp_name = f"_record_{uuid4().hex}"
    with_struct = df.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: F.col(f"{temp_name}.{name}") for name in field_names}
    ).drop(temp_name)


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, closing each batch once its total size reaches `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
