"""Staging and checkpointing of intermediate results on shared storage, where they survive executor loss."""

import math
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import broadcast_limit, task_count
from riskloom.sources import files

REVISIONS_PER_CHECKPOINT = 10

_lock = threading.Lock()
_run_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = (
                f"{checkpoint_dir.rstrip('/')}/riskloom-{uuid4().hex}"
            )
            fs, hadoop_path = files.resolve_hadoop_path(spark, _run_folders[run_key])
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    return f"{_run_folders[run_key]}/{prefix}-{uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to truncate its lineage, preserving its partitions."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


class Staged:
    """A DataFrame staged in scratch storage, so that query plans can be chosen based on its size on disk.

    `is_small` is true if the size exceeds neither the session's broadcast threshold nor `small_bytes`.
    `read_schema` overrides the schema on read and must have the same Parquet layout.
    When used as a context manager, it deletes the staged files on exit.
    """

    def __init__(
        self,
        frame: DataFrame,
        read_schema: StructType | None = None,
        small_bytes: float = math.inf,
    ):
        self._spark = frame.sparkSession
        self._folder = new_scratch_path(self._spark, "staged")
        frame.write.parquet(self._folder)
        self.rows = self._spark.read.schema(read_schema or frame.schema).parquet(
            self._folder
        )
        self.is_small = files.size_in_bytes(self._spark, self._folder) <= min(
            broadcast_limit(self._spark), small_bytes
        )

    def for_join(self) -> DataFrame:
        """Return the staged DataFrame, with a broadcast hint if it is small enough."""
        return self.rows.hint("broadcast") if self.is_small else self.rows

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_) -> None:
        _remove(self._spark, self._folder)


class Revised:
    """An iteratively updated, cached RDD that checkpoints and drops old revisions to bound lineage and storage.

    Run an action on `current` between revisions. When used as a context manager, it unpersists its RDDs
    and deletes their checkpoints on exit.
    """

    def __init__(self, spark: SparkSession, initial_rdd: RDD):
        get_checkpoint_dir(spark)
        self._spark = spark
        self._revisions = 0
        self._cached = []
        self._saved = []
        self._hold(initial_rdd)

    def revise(self, *transforms: Callable) -> None:
        """Map each transform over the RDD, in order."""
        self._release(keep=1)
        self._hold(reduce(RDD.map, transforms, self.current))
        self._revisions += 1
        if self._revisions % REVISIONS_PER_CHECKPOINT == 0:
            self.current.checkpoint()
            self._saved.append(self.current)

    def _hold(self, rdd: RDD) -> None:
        self.current = rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(self.current)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._saved) > keep:
            if checkpoint_path := self._saved.pop(0).getCheckpointFile():
                _remove(self._spark, checkpoint_path)

    def __enter__(self) -> "Revised":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)


def _remove(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


def max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def stage_bucketed(
    frame: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Stage `frame` as a bucketed table, so that Spark retains its partitioning on read.

    `frame` should already be partitioned by `keys` into `num_buckets` partitions.
    """
    spark = frame.sparkSession
    table = f"riskloom_{uuid4().hex}"
    frame.write.bucketBy(num_buckets, *keys).saveAsTable(
        table, "parquet", path=new_scratch_path(spark, "staged")
    )
    bucketed_df = spark.table(table)
    # This drops only the catalog entry. The data files remain until the application exits.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


@contextmanager
def bucketed(frame: DataFrame, keys: Sequence[str], order: str) -> Iterator[DataFrame]:
    """Yield `frame` as a temporary table bucketed by `keys` and sorted by `order`.

    Joins on `keys` avoid shuffling the table, and filters on `order` benefit from data skipping.
    """
    spark = frame.sparkSession
    table = f"riskloom_{uuid4().hex}"
    scratch_path = new_scratch_path(spark, "bucketed")
    num_buckets = min(
        task_count(spark), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        frame.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(order)
    )
    writer.saveAsTable(table, "parquet", path=scratch_path)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
        _remove(spark, scratch_path)
