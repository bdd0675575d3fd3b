"""An append-only streaming table with partition pruning, so each batch reads only the partitions it needs."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import case_when, is_in
from riskloom.operators.frames import empty_dataframe
from riskloom.session import task_count
from riskloom.sources.store import Store

# Once a partition spans this many directories, the next batch that writes to it compacts them into one.
FOLDERS_PER_PARTITION = 8
ROWS_PER_FILE = 4_000_000


class PartitionedLog:
    """A table partitioned by a low-cardinality integer column, such as the hour of the month.

    Each batch starts from the previous batch's manifest and commits by writing a new one that lists each
    partition's directories. A batch replayed after a restart therefore never reads its previous attempt.
    """

    def __init__(self, store: Store, name: str, schema: str, partition_column: str):
        self._store = store
        self._name = name
        self._schema = schema
        self._column = partition_column

    def read(self, partitions: Iterable[int], before: int) -> DataFrame:
        """Read the given partitions as they were prior to the batch ID `before`."""
        manifest = self._manifest(before)
        return self._rows(
            [path for part in partitions for path in manifest.get(part, ())]
        )

    def put(self, df: DataFrame, row_counts: Mapping[int, int], batch_id: int) -> None:
        """Append a micro-batch. `row_counts` maps each partition value to its number of rows in the batch."""
        manifest = self._manifest(batch_id)
        to_compact = [
            part
            for part in row_counts
            if len(manifest.get(part, ())) >= FOLDERS_PER_PARTITION
        ]
        row_counts = {
            **row_counts,
            **{
                part: row_counts[part] + sum(manifest[part].values())
                for part in to_compact
            },
        }
        df = df.unionByName(
            self._rows([path for part in to_compact for path in manifest.pop(part)])
        )

        # Salt large partitions to spread their writes across multiple tasks.
        num_files = {
            part: count // ROWS_PER_FILE + 1
            for part, count in row_counts.items()
            if count >= ROWS_PER_FILE
        }
        salt = F.expr(
            f"IF({is_in(self._column, num_files)}, pmod(xxhash64(*), {case_when(self._column, num_files)}), 0)"
        )
        salted_df = df.withColumns({"part": F.col(self._column), "file": salt})
        writer = (
            salted_df.repartition(task_count(self._store.spark), "part", "file")
            .drop("file")
            .write
        )
        batch_dir = self._store.save(
            f"{self._name}/batch-{batch_id}", writer.partitionBy("part").parquet
        )
        for part, count in row_counts.items():
            manifest.setdefault(part, {})[
                f"{batch_dir.removeprefix(self._store.root)}/part={part}"
            ] = count
        self._store.write_document(
            f"{self._name}/manifest-{batch_id}", json.dumps(list(manifest.items()))
        )

    def _manifest(self, before: int) -> dict[int, dict[str, int]]:
        """Load the previous batch's manifest as {partition value: {path relative to the store root: row count}}."""
        return (
            dict(
                json.loads(
                    self._store.read_document(f"{self._name}/manifest-{before - 1}")
                )
            )
            if before
            else {}
        )

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._store.spark, self._schema)
        return self._store.spark.read.schema(self._schema).parquet(
            *(self._store.root + path for path in paths)
        )
