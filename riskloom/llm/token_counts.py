"""Incremental token counting for edited documents, without re-encoding the full text.

Each text is split into leaves (short runs of whole pre-tokens), and two segment trees store their
character and token counts. An edit uses the character tree to locate the affected leaves. Only
those are re-encoded, and their ancestors are updated. The root holds the document's total.

Leaf boundaries fall between the end of a word and the following whitespace. For tokenizers that split on whitespace,
no pre-token crosses such a boundary, and it stays valid as long as an edit leaves its two adjacent characters intact.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_string_array, to_byte_buffer, expand_ranges
from riskloom.llm.bpe import POOL_BYTES, BytePairCodec
from riskloom.llm.columns import (
    TEXT,
    ProtectedColumns,
    batch_by_size,
    with_struct_fields,
)
from riskloom.operators.frames import aggregate
from riskloom.session import broadcast
from riskloom.sources.scratch import Staged

LEAF_BYTES = 256
# A document's edits are collected into one row. Documents over this limit are processed in multiple passes.
EDITS_PER_PASS = 100_000

_COUNTS_ARROW_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "char_tree": pa.list_(pa.int32()),
        "token_tree": pa.list_(pa.int32()),
    }
)
_COUNTS_TYPE = "n_tokens long, char_tree array<int>, token_tree array<int>"
# Byte lookup tables: ASCII whitespace, and the final byte of any UTF-8 whitespace character.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


class SumTree:
    """List-backed segment tree: node 1 is the root, node i has children 2i and 2i + 1, and leaves are stored last."""

    def __init__(self, nodes: list[int]):
        self.nodes, self._width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: list[int]) -> "SumTree":
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = [0] * width + leaves + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    def leaves(self) -> list[int]:
        return self.nodes[self._width :]

    def __getitem__(self, leaf: int) -> int:
        return self.nodes[self._width + leaf]

    def __setitem__(self, leaf: int, value: int) -> None:
        node = self._width + leaf
        delta = value - self[leaf]
        while node:
            self.nodes[node] += delta
            node //= 2

    def sum_before(self, leaf: int) -> int:
        node, total = self._width + leaf, 0
        while node > 1:
            total += self.nodes[node - 1] if node % 2 else 0
            node //= 2
        return total

    def leaf_at(self, position: int) -> int:
        """Return the first leaf whose prefix sum exceeds `position`, or the nearest non-empty leaf if out of range."""
        node = 1
        position = min(max(position, 0), self.nodes[1] - 1)
        while node < self._width:
            node *= 2
            if position >= self.nodes[node]:
                position = position - self.nodes[node]
                node = node + 1
        return node - self._width


class _Leaves(NamedTuple):
    chars: list[int]
    tokens: list[int]


class _CountedText:
    """A text with its character and token trees, tracking the leaves whose token counts are stale after edits."""

    def __init__(self, text: str, char_tree: SumTree, token_tree: SumTree):
        self.text = text
        self.chars = char_tree
        self.tokens = token_tree
        self._stale = set()

    def edit(self, start: int, n_deleted: int, inserted: str) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(start + max(n_deleted, 0), len(self.text))
        affected_leaves = range(
            self.chars.leaf_at(start - 1), self.chars.leaf_at(end) + 1
        )
        merged_length = (
            sum(self.chars[leaf] for leaf in affected_leaves)
            + len(inserted)
            - (end - start)
        )
        for leaf in affected_leaves[1:]:
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[affected_leaves[0]] = merged_length
        self._stale.add(affected_leaves[0])
        self.text = self.text[:start] + inserted + self.text[end:]

    def stale_regions(self) -> dict[int, str]:
        starts = {leaf: self.chars.sum_before(leaf) for leaf in sorted(self._stale)}
        return {
            leaf: self.text[start : start + self.chars[leaf]]
            for leaf, start in starts.items()
        }


def _update_trees(
    char_tree: SumTree, token_tree: SumTree, regions: dict[int, _Leaves]
) -> tuple[SumTree, SumTree]:
    """Update the counts of stale leaves, rebuilding both trees if any leaf was split."""
    if all(len(region.tokens) == 1 for region in regions.values()):
        for leaf, region in regions.items():
            token_tree[leaf] = region.tokens[0]
        return char_tree, token_tree
    new_leaves = _Leaves([], [])
    for leaf, (n_chars, n_tokens) in enumerate(
        zip(char_tree.leaves(), token_tree.leaves())
    ):
        if n_chars:
            region = regions.get(leaf, _Leaves([n_chars], [n_tokens]))
            new_leaves.chars.extend(region.chars)
            new_leaves.tokens.extend(region.tokens)
    return SumTree.over(new_leaves.chars), SumTree.over(new_leaves.tokens)


def _split_into_leaves(texts: pa.Array, leaf_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split at the first word end after every `leaf_bytes`. Return the leaves and each text's first leaf index."""
    data, offsets = to_byte_buffer(texts)
    word_ends = np.append(
        np.flatnonzero(~_MAY_END_SPACE[data[:-1]] & _IS_SPACE[data[1:]]) + 1, len(data)
    )
    n_splits = np.maximum(np.diff(offsets) // leaf_bytes - 1, 0)
    target_offsets = np.repeat(offsets[:-1], n_splits) + leaf_bytes * expand_ranges(
        1, n_splits
    )
    boundaries = np.union1d(
        offsets,
        np.minimum(
            word_ends[np.searchsorted(word_ends, target_offsets)],
            np.repeat(offsets[1:], n_splits),
        ),
    )
    return to_string_array(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _count_leaves(
    codec: BytePairCodec, batches: Sequence[pa.Array], leaf_bytes: int
) -> Iterator[list[_Leaves]]:
    """For each batch, yield the per-leaf character and token counts of every text. An empty text has one empty leaf."""
    split_batches = [_split_into_leaves(texts, leaf_bytes) for texts in batches]
    for (leaves, offsets), encoding in zip(
        split_batches, codec.encode_pool([leaves for leaves, _ in split_batches])
    ):
        char_counts, token_counts = (
            pc.utf8_length(leaves).to_numpy().tolist(),
            encoding.counts().tolist(),
        )
        yield [
            _Leaves(char_counts[span] or [0], token_counts[span] or [0])
            for span in map(slice, offsets[:-1], offsets[1:])
        ]


def _to_counts_array(trees: list[tuple[SumTree, SumTree]]) -> pa.StructArray:
    return pa.array(
        [
            (token_tree.nodes[1], char_tree.nodes, token_tree.nodes)
            for char_tree, token_tree in trees
        ],
        _COUNTS_ARROW_TYPE,
    )


class _EditedBatch:
    """A batch with its edits applied. Pass the counts for `stale_texts` to `finish` to build the result."""

    def __init__(
        self,
        texts: pa.Array,
        char_trees: pa.Array,
        token_trees: pa.Array,
        edits: pa.Array,
    ):
        edited_texts = []
        self._trees = []
        self._regions = []
        stored_trees = (
            trees.to_numpy(zero_copy_only=False) for trees in (char_trees, token_trees)
        )
        for text, doc_edits, *trees in zip(
            texts.to_pylist(), edits.to_pylist(), *stored_trees
        ):
            # If the trees are missing or don't match the text length, treat the text as one insertion into an empty document.
            if any(nodes is None for nodes in trees) or trees[0][1] != len(text):
                document = _CountedText("", SumTree.over([0]), SumTree.over([0]))
                document.edit(0, 0, text)
            else:
                document = _CountedText(
                    text, *(SumTree(nodes.tolist()) for nodes in trees)
                )
            for edit in doc_edits or ():
                document.edit(edit["start"], edit["n_deleted"], edit["inserted"])
            edited_texts.append(document.text)
            self._trees.append((document.chars, document.tokens))
            self._regions.append(document.stale_regions())
        self._texts = pa.array(edited_texts, pa.string())
        self.size = self._texts.nbytes
        self.stale_texts = pa.array(
            [text for regions in self._regions for text in regions.values()],
            pa.string(),
        )

    def finish(self, leaf_counts: list[_Leaves]) -> pa.StructArray:
        counts_iter = iter(leaf_counts)
        region_counts = [
            {leaf: next(counts_iter) for leaf in regions} for regions in self._regions
        ]
        updated_trees = [
            _update_trees(*trees, regions)
            for trees, regions in zip(self._trees, region_counts)
        ]
        reencoded_chars = pa.array(
            [sum(map(len, regions.values())) for regions in self._regions], pa.int64()
        )
        columns = [
            self._texts,
            *_to_counts_array(updated_trees).flatten(),
            reencoded_chars,
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", *_COUNTS_ARROW_TYPE.names, "reencoded_chars"]
        )


def count_tokens(
    docs: DataFrame, codec: BytePairCodec, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add `n_tokens`, plus the `char_tree` and `token_tree` required by `apply_edits`. Store them with the documents.

    Null or empty text has zero tokens. Rows are processed independently without a shuffle, so IDs and
    duplicates have no effect, and empty input gives empty output. Other columns are preserved unless they share
    a name with an output column. `leaf_bytes` trades tree size against the amount of text re-encoded per edit.
    """
    broadcast_codec = broadcast(codec)

    @F.arrow_udf(_COUNTS_TYPE)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pool in batch_by_size(batches, lambda texts: texts.nbytes, POOL_BYTES):
            for leaf_counts in _count_leaves(broadcast_codec.value, pool, leaf_bytes):
                yield _to_counts_array(
                    [
                        (SumTree.over(leaves.chars), SumTree.over(leaves.tokens))
                        for leaves in leaf_counts
                    ]
                )

    return with_struct_fields(docs, build_trees(F.expr(TEXT)))


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    codec: BytePairCodec,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or a previous call, updating `text`, `n_tokens` and both trees.

    Each edit (doc_id, edit_no, start, n_deleted, inserted) replaces a zero-based character range. A
    document's edits are applied in `edit_no` order, each to the result of the previous edit.
    The added `reencoded_chars` column reports how many characters were re-encoded.

    Ranges are clipped to the text. A null `start` appends; a null `n_deleted` or `inserted` deletes or inserts nothing.
    Edits are deduplicated, ties in `edit_no` are broken by the other columns, and a null `edit_no` sorts first.
    Edits apply to every row with a matching `doc_id`; those with a null or unmatched ID are ignored. Null text
    becomes an empty string, and rows without trees are recounted in full.
    """
    broadcast_codec = broadcast(codec)

    @F.arrow_udf(f"text string, {_COUNTS_TYPE}, reencoded_chars long")
    def edit_and_recount(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for pool in batch_by_size(
            (_EditedBatch(*columns) for columns in batches),
            lambda batch: batch.size,
            POOL_BYTES,
        ):
            batch_counts = _count_leaves(
                broadcast_codec.value, [batch.stale_texts for batch in pool], leaf_bytes
            )
            yield from (
                batch.finish(leaf_counts)
                for batch, leaf_counts in zip(pool, batch_counts)
            )

    edit_struct = (
        f"struct(edit_no, coalesce(bigint(start), {2**62}) AS start, "
        "coalesce(n_deleted, 0) AS n_deleted, coalesce(inserted, '') AS inserted)"
    )
    distinct_edits = (
        edits.filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", f"{edit_struct} AS change")
        .distinct()
    )
    protected = ProtectedColumns(counted_docs)
    edited_df = protected.rows.withColumn("reencoded_chars", F.lit(0))
    for pass_index, pass_edits in enumerate(_split_edits_into_passes(distinct_edits)):
        joined_df = (Staged(edited_df).rows if pass_index else edited_df).join(
            pass_edits.hint("shuffle_hash"), "doc_id", "left"
        )
        pre_edit_df = joined_df.withColumn("_earlier", F.col("reencoded_chars"))
        edited_df = with_struct_fields(
            pre_edit_df,
            edit_and_recount(F.expr(TEXT), "char_tree", "token_tree", "_edits"),
        )
        edited_df = edited_df.withColumn(
            "reencoded_chars", F.expr("reencoded_chars + _earlier")
        ).drop("_edits", "_earlier")
    return protected.restore(edited_df)


def _split_edits_into_passes(edits: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per pass, holding the next sorted `_edits` array for each document with edits remaining."""
    max_edits = (
        aggregate(edits, ["doc_id"], "count(*) AS n")
        .selectExpr("coalesce(max(n), 0)")
        .first()[0]
    )
    passes = [edits]
    if max_edits > EDITS_PER_PASS:
        pass_expr = f"(row_number() OVER (PARTITION BY doc_id ORDER BY change) - 1) DIV {EDITS_PER_PASS} AS turn"
        numbered_edits = Staged(edits.selectExpr("*", pass_expr)).rows
        passes = [
            numbered_edits.filter(f"turn = {pass_index}")
            for pass_index in range(math.ceil(max_edits / EDITS_PER_PASS))
        ]
    return [
        aggregate(pass_edits, ["doc_id"], "sort_array(collect_list(change)) AS _edits")
        for pass_edits in passes
    ]
