"""Compute an upper bound on the number of shingles each set can share with a set in another component.

A shingle is *shared* if it occurs in multiple components, and a set's *reach* is its number of shared
shingles. Wrongly assuming that a shingle is shared only loosens the bound, so each batch pre-aggregates
its frequent shingles and shuffles a single marker for each, regardless of how often it occurs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    to_string_array,
    to_byte_buffer,
    run_start_mask,
    flatten_lists,
    parent_indices,
)
from riskloom.operators.frames import aggregate
from riskloom.session import task_count_for_workload

COMMON_SHINGLE_THRESHOLD = 8
USES_PER_SHARD = (100_000, 2_000_000)

# An occurrence adds its weight to its node's reach if the shingle is shared. `_ALL_COMPONENTS` marks it as shared.
_OCCURRENCE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shingle", "component", "node", "weight")]
)
_ALL_COMPONENTS = -1


def _make_occurrences(*fields: np.ndarray | int) -> np.ndarray:
    return np.rec.fromarrays(np.broadcast_arrays(*fields), _OCCURRENCE_DTYPE)


def _group_by_shingle(uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrences sorted by shingle and, for each one, its shingle's shared flag and frequency."""
    uses = uses[np.argsort(uses["shingle"])]
    starts = np.flatnonzero(run_start_mask(uses["shingle"]))
    lowest, highest = (
        ufunc.reduceat(uses["component"], starts) for ufunc in (np.minimum, np.maximum)
    )
    counts = np.diff(starts, append=len(uses))
    return (
        uses,
        np.repeat((lowest < highest) | (lowest == _ALL_COMPONENTS), counts),
        np.repeat(counts, counts),
    )


def _combine_occurrences(sets: pa.RecordBatch) -> np.ndarray:
    """Return a batch's occurrences, combining shared or frequent ones into one record per shingle and one per node."""
    shingles, offsets = flatten_lists(sets["shingles"])
    components, nodes = (
        sets[name].to_numpy()[parent_indices(offsets)] for name in ("component", "node")
    )
    uses, is_shared, counts = _group_by_shingle(
        _make_occurrences(shingles.to_numpy(), components, nodes, 1)
    )
    combinable = is_shared | (counts > COMMON_SHINGLE_THRESHOLD)
    node_ids, weights = np.unique(uses["node"][combinable], return_counts=True)
    markers = _make_occurrences(
        np.unique(uses["shingle"][combinable]), _ALL_COMPONENTS, 0, 0
    )
    return np.concatenate(
        [
            uses[~combinable],
            markers,
            _make_occurrences(node_ids, _ALL_COMPONENTS, node_ids, weights),
        ]
    )


def compute_overlap_bounds(sets: DataFrame) -> DataFrame:
    """Return the `reach` of each `node` in `sets` (node, component, shingles), omitting nodes with zero reach."""
    n_uses = sets.selectExpr("coalesce(sum(size(shingles)), 0)").first()[0]
    n_shards = task_count_for_workload(sets.sparkSession, n_uses, *USES_PER_SHARD)

    def shard_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uses in map(_combine_occurrences, batches):
            uses = uses[np.argsort(uses["shingle"] % n_shards)]
            shard_ids, starts = np.unique(uses["shingle"] % n_shards, return_index=True)
            packed = to_string_array(
                uses.view(np.uint8),
                _OCCURRENCE_DTYPE.itemsize * np.append(starts, len(uses)),
                pa.binary(),
            )
            yield pa.record_batch({"shard": shard_ids, "uses": packed})

    def sum_weights_by_node(shard: pa.Table) -> pa.Table:
        uses, is_shared, _ = _group_by_shingle(
            to_byte_buffer(shard["uses"].combine_chunks())[0].view(_OCCURRENCE_DTYPE)
        )
        shared_uses = uses[is_shared & (uses["weight"] > 0)]
        nodes, node_indices = np.unique(shared_uses["node"], return_inverse=True)
        return pa.table(
            {
                "node": nodes,
                "reach": np.bincount(node_indices, shared_uses["weight"]).astype(
                    np.int64
                ),
            }
        )

    sharded = sets.select("node", "component", "shingles").mapInArrow(
        shard_occurrences, "shard long, uses binary"
    )
    partial_sums = sharded.groupBy("shard").applyInArrow(
        sum_weights_by_node, "node long, reach long"
    )
    return aggregate(partial_sums, ["node"], "sum(reach) AS reach")
