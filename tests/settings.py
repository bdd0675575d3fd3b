"""Temporary Spark session configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable automatic broadcast joins so small inputs exercise the large-input code paths.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Also prevent AQE from coalescing small shuffles into a single partition.
LARGE_SCALE = NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
