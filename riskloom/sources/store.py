"""Versioned storage for job outputs.

Each write creates a new version under `<root>/<name>/<version>/`, and readers use the latest
committed version. An interrupted job therefore never exposes a partially written table.
Nothing under the root is ever deleted.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.session import concurrently
from riskloom.sources import files
from riskloom.sources.scratch import new_scratch_path

# The format is inferred from the output name's extension and defaults to Parquet.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _infer_format(name: str) -> str:
    extension = name.rpartition(".")[2]
    return extension if extension in FORMAT_OPTIONS else "parquet"


class Store:
    """Named, versioned outputs under `root`, which defaults to a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def _versions(self, name: str) -> list[str]:
        return [
            child
            for child in files.list_directory(self.spark, f"{self.root}/{name}")
            if child.isdigit()
        ]

    def version(self, name: str) -> str | None:
        """Return an output's latest committed version (the UTC start time of its write), or None."""
        newest_first = reversed(self._versions(name))
        return next(
            (
                v
                for v in newest_first
                if files.is_complete(self.spark, f"{self.root}/{name}/{v}")
            ),
            None,
        )

    def is_current(self, name: str, since: str | None = None) -> bool:
        """Return whether an output exists and is newer than the upstream output `since`, if given."""
        version = self.version(name)
        return version is not None and (
            since is None or version > (self.version(since) or "")
        )

    def require(self, name: str, stage: str, since: str | None = None) -> None:
        """Raise MissingInputError, naming the stage to run first, if an output is missing or stale."""
        if not self.is_current(name, since):
            raise MissingInputError(
                f"{self.root} holds no current '{name}'. Run the '{stage}' stage first."
            )

    def path(self, name: str) -> str:
        """Return the directory of an output's latest committed version."""
        version = self.version(name)
        if version is None:
            raise MissingInputError(f"{self.root} holds no '{name}'.")
        return f"{self.root}/{name}/{version}"

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new version's directory, commit that version and return the directory."""
        now = int(f"{datetime.now(UTC):%Y%m%d%H%M%S%f}")
        version = max([now, *(int(existing) + 1 for existing in self._versions(name))])
        version_dir = f"{self.root}/{name}/{version}"
        write_fn(version_dir)
        files.mark_complete(self.spark, version_dir)
        return version_dir

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new version of an output and return a DataFrame backed by the written files."""
        file_format = _infer_format(name)
        writer = (
            df.write.format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
            .partitionBy(*partition_by)
        )
        return self._load(self.save(name, writer.save), file_format, df.schema)

    def write_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent outputs concurrently and return DataFrames backed by the written files."""
        return dict(
            zip(
                outputs,
                concurrently(
                    self.spark, lambda name: self.write(name, outputs[name]), outputs
                ),
            )
        )

    def write_document(self, name: str, text: str) -> None:
        """Write a small text document, such as a manifest, as a new version of an output."""
        self.save(
            name, self.spark.sql("SELECT :text AS value", {"text": text}).write.text
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self._load(self.path(name), _infer_format(name), schema)

    def read_document(self, name: str) -> str:
        return self.spark.read.text(self.path(name), wholetext=True).first().value

    def _load(
        self, path: str, file_format: str, schema: StructType | str | None
    ) -> DataFrame:
        return self.spark.read.load(
            path, file_format, schema, **FORMAT_OPTIONS[file_format]
        )
