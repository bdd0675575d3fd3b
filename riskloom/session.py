"""Spark session defaults, task sizing, broadcast helpers and concurrent job submission."""

import math
import pickle
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage: the larger of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_workload(
    spark: SparkSession, workload_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that uses the cluster's parallelism without making tasks too small or too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(workload_size / min_per_task)
    )
    return max(parallelism, math.ceil(workload_size / max_per_task), 1)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, negative if automatic broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle, including the definitions of any library classes it uses."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(model: object) -> Broadcast:
    """Broadcast a model of bounded size. The library does not need to be installed on the executors."""
    return SparkContext.getOrCreate().broadcast(_PickleByValue(model))


class _PickledFunction:
    """Callable wrapper that caches a function's pickled bytes and unpickles as the unwrapped function."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


@lru_cache
def pickled_once(function: Callable) -> Callable:
    """Pickle a stateless function once, to avoid reserialising it for each of many short jobs."""
    return _PickledFunction(function)


def concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Apply `action` to independent items in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
