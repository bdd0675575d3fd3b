"""Fraud model serialisation as a single table row, readable from Spark or SQL without pickle."""

from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError, SizeLimitError
from riskloom.functions.ledger import MODEL_TYPES
from riskloom.functions.sql import literal
from riskloom.models.trees import TreeEnsemble
from riskloom.session import broadcast

# Trees are broadcast to every executor; this many nodes take about 100 MB.
MAX_NODES = 2_000_000

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.float64(),
    }
)
_FEATURE_TYPE = pa.struct(
    {
        "name": pa.string(),
        "label": pa.string(),
        "mean": pa.float64(),
        "scale": pa.float64(),
        "weight": pa.float64(),
    }
)


class BundleFeature(NamedTuple):
    name: str
    label: str
    mean: float | None = None
    scale: float | None = None
    weight: float | None = None


@dataclass(frozen=True)
class FraudBundle:
    """A linear model or tree ensemble, with score thresholds for MEDIUM and HIGH risk.

    The margin is the intercept plus either the weighted standardised features or one leaf value per tree.
    Values below a split's threshold go to the left child. With the 'logit' link the margin is
    the score's log-odds; with 'identity' it is the score itself.
    """

    model_version: str
    features: tuple[BundleFeature, ...]
    intercept: float = 0.0
    nodes: pa.Table = field(default_factory=NODE_SCHEMA.empty_table)
    medium_boundary: float | None = None
    high_boundary: float | None = None
    link: str = "logit"
    scope: tuple[str, ...] = MODEL_TYPES
    metadata: str | None = None

    @classmethod
    def from_table(
        cls, bundles: DataFrame, model_version: str | None = None
    ) -> "FraudBundle":
        """Load `model_version` from a bundle table, or the first row if no version is given."""
        if model_version is not None:
            bundles = bundles.where(f"model_version = {literal(model_version)}")
        size_limited_df = bundles.selectExpr(
            "* EXCEPT (nodes)", f"IF(size(nodes) <= {MAX_NODES}, nodes, NULL) AS nodes"
        )
        bundle_table = size_limited_df.limit(1).toArrow()
        if not len(bundle_table):
            raise MissingInputError(f"No fraud model '{model_version}' is saved.")
        if not bundle_table["nodes"][0].is_valid:
            raise SizeLimitError(
                f"A fraud model may have at most {MAX_NODES:,} tree nodes."
            )
        (row,) = bundle_table.drop_columns("nodes").to_pylist()
        return cls(
            model_version=row["model_version"],
            features=tuple(BundleFeature(**feature) for feature in row["features"]),
            intercept=row["intercept"],
            nodes=pa.Table.from_struct_array(bundle_table["nodes"][0].values),
            medium_boundary=row["medium_boundary"],
            high_boundary=row["high_boundary"],
            link=row.get("link") or cls.link,
            scope=tuple(row.get("scope") or cls.scope),
            metadata=row.get("metadata"),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in self.nodes.columns],
            self.nodes.column_names,
        )
        columns = {
            "model_version": [self.model_version],
            "intercept": [float(self.intercept)],
            "medium_boundary": pa.array([self.medium_boundary], pa.float64()),
            "high_boundary": pa.array([self.high_boundary], pa.float64()),
            "features": pa.array(
                [[feature._asdict() for feature in self.features]],
                pa.list_(_FEATURE_TYPE),
            ),
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            "link": [self.link],
            "scope": [list(self.scope)],
            "metadata": pa.array([self.metadata], pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    @property
    def is_linear(self) -> bool:
        return len(self.nodes) == 0

    @cached_property
    def trees(self) -> TreeEnsemble:
        return TreeEnsemble(
            self.nodes.to_pandas(), [feature.name for feature in self.features]
        )

    @cached_property
    def shared_trees(self) -> Broadcast:
        """The broadcast tree ensemble, cached so each executor receives it once across all scored batches."""
        return broadcast(self.trees)
