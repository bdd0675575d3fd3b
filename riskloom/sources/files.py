"""File helpers built on the Hadoop FileSystem API, so that they support any path Spark can read."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the success marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the success marker, unless Spark's committer has already written it."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)
