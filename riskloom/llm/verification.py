"""Near-duplicate verification on full shingle sets, within each task and without materialising candidate pairs.

Each bucket has a bounded number of pivots, which are indexed. Any number of other members are then
streamed against the index, and only links that merge two components are emitted.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum pivots per index. This keeps each membership matrix within a constant factor of the size of its shingle sets.
PANEL_PIVOTS = 64


class _BlockMember(NamedTuple):
    bucket: int
    block: int
    is_pivot: bool
    component: int
    shingles: np.ndarray


class _UnionFind:
    """Union-find over the components linked within one task."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, component: int) -> int:
        while (parent := self.parents.get(component, component)) != component:
            self.parents[component] = self.parents.get(parent, parent)
            component = parent
        return component

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.root(left), self.root(right)))
        if min_root != max_root:
            self.parents[max_root] = min_root


class _PivotIndex:
    """Inverted index over a small group of pivots, mapping each shingle to the pivots that contain it."""

    def __init__(self, pivots: Sequence[_BlockMember]):
        self._components = np.array([pivot.component for pivot in pivots])
        self._roots = set(self._components.tolist())
        self._sizes = np.array([len(pivot.shingles) for pivot in pivots])
        self._shingles, shingle_indices = np.unique(
            np.concatenate([pivot.shingles for pivot in pivots]), return_inverse=True
        )
        self._holders = np.zeros((len(self._shingles), len(pivots)), bool)
        self._holders[
            shingle_indices, np.repeat(np.arange(len(pivots)), self._sizes)
        ] = True

    def link(self, member: _BlockMember, percent: int, union_find: _UnionFind) -> None:
        self._roots = set(map(union_find.root, self._roots))
        if self._roots == {union_find.root(member.component)}:
            return
        shingle_indices = self._shingles[:-1].searchsorted(member.shingles)
        intersection_sizes = self._holders[
            shingle_indices[self._shingles[shingle_indices] == member.shingles]
        ].sum(axis=0)
        is_similar = 100 * intersection_sizes >= percent * (
            self._sizes + len(member.shingles) - intersection_sizes
        )
        for component in set(self._components[is_similar].tolist()):
            union_find.join(component, member.component)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockMember]:
    for batch in batches:
        yield from map(
            _BlockMember,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
        )


def _link_block(
    entries: Iterator[_BlockMember], percent: int, union_find: _UnionFind
) -> None:
    """Compare a block's pivots with each other and with its remaining members. Pivots must come first in `entries`."""
    pivot_indexes = []
    for is_pivot, members in groupby(entries, attrgetter("is_pivot")):
        if is_pivot:
            members = list(members)
            pivot_indexes = list(map(_PivotIndex, batched(members, PANEL_PIVOTS)))
        for member in members:
            for pivot_index in pivot_indexes:
                pivot_index.link(member, percent, union_find)


def confirmed_links(entries: DataFrame, percent: int) -> DataFrame:
    """Return links (a, b) connecting the components of pivots and members with at least `percent` Jaccard similarity.

    `entries` has columns (bucket, block, is_pivot, component, shingles). Large buckets arrive split into
    multiple blocks of members, each with its own copy of the pivots.
    """

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = _UnionFind()
        for _, block in groupby(_iter_members(batches), attrgetter("bucket", "block")):
            _link_block(block, percent, union_find)
        endpoints = list(union_find.parents), list(union_find.parents.values())
        yield pa.record_batch(
            [pa.array(component_ids, pa.int64()) for component_ids in endpoints],
            ["a", "b"],
        )

    partitioned_df = entries.select(*_BlockMember._fields).repartition(
        "bucket", "block"
    )
    return partitioned_df.sortWithinPartitions(
        "bucket", "block", F.desc("is_pivot")
    ).mapInArrow(link_blocks, "a long, b long")
