"""Shared helpers for running streaming queries."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.store import Store

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Without a watermark, state is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how late or how often a row is redelivered.

    Streaming deduplication has no map-side step, so a UDF first reduces duplicates within each task,
    using only the key columns. Otherwise every copy of a hot key would be shuffled to the same task.
    """

    @F.pandas_udf("boolean")
    def is_duplicate(keys: pd.DataFrame) -> pd.Series:
        return keys.duplicated()

    return stream.where(
        ~is_duplicate.asNondeterministic()(F.struct(*key))
    ).dropDuplicates(list(key))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch across multiple actions, so that streaming state is updated only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that the user has not configured.

    A query copies the session configuration when it starts, so the defaults can be unset afterwards.
    """
    with _stream_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` per micro-batch, resuming from the checkpoint for `name`.

    With an `interval` such as '1 minute', the query runs indefinitely on a processing-time trigger.
    Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/progress/{name}"
    )
    with _state_store_defaults(stream.sparkSession):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in active_queries]):
            pass
    finally:
        for query in active_queries:
            query.stop()
