"""Word-level substring deduplication using prefix-partitioned suffix trees.

A suffix tree is many times larger than its text, so it is never fully materialised. Prefixes are extended
until the suffixes under each fit a fixed number of leaves, and the subtrees are built and discarded one
group at a time (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very
Long Strings", 2011). Every leaf under an internal node whose depth reaches the window size starts a repeat,
and a sequence of such leaves at consecutive word positions is a maximal repeated passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    hash_strings,
    lengths_to_offsets,
    expand_ranges,
    slice_bytes,
    split_words,
)
from riskloom.llm.repeats import (
    SPANS_TYPE,
    ExcerptExtractor,
    merge_spans,
    remove_repeats,
)

WINDOW_WORDS = 35
SUBTREE_LEAVES = 8_192


class Subtree(NamedTuple):
    """The string depth of each internal node (the root is node 0) and the parent node of each leaf."""

    node_depth: np.ndarray
    leaf_parent: np.ndarray


def partition_by_prefix(
    paths: np.ndarray, suffixes: np.ndarray, max_leaves: int
) -> Iterator[np.ndarray]:
    """Partition `suffixes`, given as row indices into the word matrix `paths`, by variable-length prefix.

    A prefix is extended one word at a time while it has more than half of `max_leaves` suffixes, and rare
    prefixes share a group. A group can exceed `max_leaves` only because of suffixes with identical rows.
    """
    prefix_limit = max(max_leaves // 2, 1)
    prefix_ids = np.zeros(len(suffixes), np.int64)
    for depth in range(paths.shape[1]):
        keys = prefix_ids << 32 | paths[suffixes, depth]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        prefix_ids = np.cumsum(run_start_mask(keys[order])) - 1
        sizes = np.bincount(prefix_ids)
        is_final = (sizes <= prefix_limit) | (depth == paths.shape[1] - 1)
        group_ids = lengths_to_offsets(sizes * is_final)[:-1] // prefix_limit
        assigned = is_final[prefix_ids]
        yield from np.split(
            suffixes[assigned],
            np.flatnonzero(run_start_mask(group_ids[prefix_ids[assigned]])),
        )[1:]
        suffixes = suffixes[~assigned]
        prefix_ids = prefix_ids[~assigned]
        if not len(suffixes):
            return


def build_subtree(paths: np.ndarray, copy_counts: np.ndarray) -> Subtree:
    """Build the compacted trie of the rows of `paths` top-down, one level at a time.

    `copy_counts` gives the number of equal suffixes each row represents. Nodes at full row depth are not expanded.
    """
    full_depth = paths.shape[1]
    node_depth = np.zeros(1, np.int64)
    leaf_parent = np.zeros(len(paths), np.int64)
    leaves = np.arange(len(paths))
    while len(leaves):
        # Group leaves into edges by parent and next word. An edge with multiple suffixes gets a new node.
        edge_keys = (
            leaf_parent[leaves] << 32 | paths[leaves, node_depth[leaf_parent[leaves]]]
        )
        order = np.argsort(edge_keys)
        leaves = leaves[order]
        edge_ids = np.cumsum(run_start_mask(edge_keys[order])) - 1
        is_shared = (np.bincount(edge_ids, copy_counts[leaves]) > 1)[edge_ids]
        leaves = leaves[is_shared]
        is_start = run_start_mask(edge_ids[is_shared])
        child_ids = np.cumsum(is_start) - 1

        # The new node's depth is the length of its leaves' longest common prefix.
        mismatches = paths[leaves] != paths[leaves[is_start][child_ids]]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), full_depth
        )
        depths = np.minimum.reduceat(lcp_lengths, np.flatnonzero(is_start))
        leaf_parent[leaves] = len(node_depth) + child_ids
        node_depth = np.concatenate([node_depth, depths])
        leaves = leaves[depths[child_ids] < full_depth]
    return Subtree(node_depth, leaf_parent)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words, offsets), " ")


@dataclass(frozen=True)
class SuffixTreeSearch:
    """Finds repeated windows of words. Implements `repeats.RepeatSearch`."""

    window: int
    max_leaves: int
    shard_bytes: int = 4 << 20
    result_type = (
        f"kept_text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        return hash_strings(words), offsets

    def excerpter(self, texts: pa.Array) -> ExcerptExtractor:
        words, offsets = split_words(texts)
        joined_bytes = (
            _join_words(words, np.array([0, len(words)])).view(pa.binary())[0].as_py()
            + b" "
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

        def extract(
            rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
        ) -> list[bytes]:
            first_word = offsets[rows] + starts
            return slice_bytes(
                joined_bytes,
                byte_offsets[first_word],
                byte_offsets[first_word + lengths],
            )

        return extract

    def repeated(self, excerpts: pa.Array, copy_counts: np.ndarray) -> np.ndarray:
        words, offsets = split_words(excerpts.view(pa.string()))
        paths = sliding_window_view(
            words.dictionary_encode().indices.to_numpy(), self.window
        )
        suffixes = expand_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        copy_counts = np.repeat(copy_counts, np.diff(offsets))
        is_repeated = np.zeros(len(words), bool)
        for group in partition_by_prefix(paths, suffixes, self.max_leaves):
            tree = build_subtree(paths[group], copy_counts[group])
            is_repeated[group] = tree.node_depth[tree.leaf_parent] >= self.window
        return is_repeated[suffixes]

    def cut(self, texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        words, offsets = split_words(texts)
        merged, n_removed, keep_mask = merge_spans(spans, offsets)
        kept_text = _join_words(
            words.filter(keep_mask), offsets - lengths_to_offsets(n_removed)
        )
        names = ["kept_text", "n_words", "n_removed", "removed_spans"]
        return pa.StructArray.from_arrays(
            [kept_text, np.diff(offsets), n_removed, merged], names
        )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    subtree_leaves: int = SUBTREE_LEAVES,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed,
    including the first and repeats within a document. Adds `kept_text` (the remaining words, joined by single
    spaces), `n_words`, `n_removed` and `removed_spans` (merged spans, as zero-based word offsets).

    Null or empty text has no words, and text shorter than a window keeps all of its words. Each row is
    a separate document regardless of its id, so duplicate rows count as repeats. Long texts are not
    truncated. Other columns are preserved unless they share a name with an output column, and empty
    input returns no rows. `subtree_leaves` bounds the memory per subtree and does not affect the result.
    """
    return remove_repeats(docs, SuffixTreeSearch(window_words, subtree_leaves))
