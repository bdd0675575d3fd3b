"""A streaming output table, stored as one directory per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.frames import aggregate, empty_dataframe
from riskloom.sources import files
from riskloom.sources.store import Store

# Interval between full snapshots of an upsert table, which caps the number of directories a read scans.
BATCHES_PER_SNAPSHOT = 100


class BatchLog:
    """An append-only table or, if `key` is given, an upsert table that returns the latest row per key.

    Apart from periodic snapshots, each batch writes only its own rows. Writes are idempotent: a batch
    replayed after a restart replaces its previous attempt.
    """

    def __init__(self, store: Store, name: str, schema: str, key: Sequence[str] = ()):
        self._store = store
        self._name = name
        self._key = key
        self._schema = f"{schema}, batch_id bigint"
        self._settled: dict[int, str] = {}

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return a DataFrame backed by the written files."""
        output_df = df.selectExpr("*", f"bigint({batch_id}) AS batch_id")
        if self._key and batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            output_df = self._latest(
                self._stored(self._folders_before(batch_id)).unionByName(output_df)
            )
        return self._store.write(self._output(batch_id), output_df).drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the batch ID `before`."""
        paths = self._folders_before(
            self._written_batches() if before is None else before
        )
        df = self._stored(paths)
        return (self._latest(df) if self._key and len(paths) > 1 else df).drop(
            "batch_id"
        )

    def _output(self, batch_id: int) -> str:
        return f"{self._name}/batch-{batch_id}"

    def _written_batches(self) -> int:
        """Count the committed batches. Batch IDs are contiguous, and only the last batch can be incomplete."""
        started = len(
            files.list_directory(self._store.spark, f"{self._store.root}/{self._name}")
        )
        return (
            started
            if not started or self._store.is_current(self._output(started - 1))
            else started - 1
        )

    def _folders_before(self, end: int) -> list[str]:
        """Return the directories needed to read the table up to batch `end` (exclusive).

        Paths are cached because every committed attempt of a batch contains the same rows.
        """
        batch_ids = range(
            (
                max(end - 1, 0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
                if self._key
                else 0
            ),
            end,
        )
        self._settled = {
            i: self._settled.get(i) or self._store.path(self._output(i))
            for i in batch_ids
        }
        return list(self._settled.values())

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        spark = self._store.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self._schema)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({', '.join(df.columns)}), batch_id) AS latest"
        return aggregate(df, self._key, latest_expr).select("latest.*")
