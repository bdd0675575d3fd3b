"""Readers for the corpus tables at `<data_dir>/<name>.parquet`, tuned for compute-heavy processing of long texts."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.quality_features import with_features
from riskloom.operators.frames import repartition_small_scan
from riskloom.sources.scratch import Staged
from riskloom.sources.tables import read_as_stored, require_columns

# Spark's default limit suits short rows. With documents, each task would hold several copies of a 64 MB batch off-heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, and cap the session's Arrow batch size unless it is already set."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return repartition_small_scan(df)


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    df = read_as_stored(spark, data_dir, table)
    require_columns(df, columns)
    return df.select(*columns)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and `text` of all documents."""
    return prepare_text_scan(
        read_columns(spark, data_dir, "documents", "doc_id", "text")
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` and quality `features` of all documents, materialised to avoid recomputation."""
    return Staged(with_features(read_texts(spark, data_dir)).drop("text")).rows


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "labels", "doc_id", "quality")
