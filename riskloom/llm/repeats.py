"""Shard a corpus so that a suffix index per shard finds every repeated window.

Shuffling every suffix would multiply the corpus size by the window length. Instead:

1. Texts are split into runs of windows with the same anchor (see `anchors`), and only the anchors and
   positions are shuffled. A non-periodic run with a unique anchor cannot contain a repeat.
2. The text of the remaining runs is extracted and partitioned by anchor, which co-locates equal windows.
3. A suffix index of each shard finds exactly which windows repeat, and their spans are joined to the documents.

The documents are shuffled once, provided that columns which the result does not need are dropped
beforehand. Heavily duplicated content does not cause skew, since a task sends only the first few copies
of a value to the same partition: two are enough to detect a repeat.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.anchors import AnchorScanner, AnchorRuns, gram_lengths
from riskloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    iter_batch_slices,
)
from riskloom.llm.columns import (
    ROW_KEY,
    TEXT,
    ProtectedColumns,
    make_text_udf,
    with_struct_fields,
    with_row_key,
)
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import SKEW_SAMPLE_FRACTION
from riskloom.sources.scratch import Staged

SPANS_TYPE = "array<struct<start: long, length: long>>"
# An anchor with about this many distinct runs is a hot key. Both limits affect only load balancing, never results.
HOT_ANCHOR_VARIANTS = 500
MAX_HOT_ANCHORS = 1_000_000
# Memory budget for each cache that a task uses to detect excess copies.
DUPLICATE_CACHE_BYTES = 16 << 20

_POSITION_SCHEMA = "_id long, _text_hash int, start long"

ExcerptExtractor = Callable[[np.ndarray, np.ndarray, np.ndarray], list[bytes]]


class RepeatSearch(Protocol):
    """Strategy for finding exact repeats of `window` consecutive tokens, such as words or bytes."""

    window: int
    shard_bytes: int
    result_type: str

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an unsigned integer per token, equal for equal tokens, and the offset of each text."""

    def excerpter(self, texts: pa.Array) -> ExcerptExtractor:
        """Return a function that extracts token ranges as bytes, given their row indices, starts and lengths."""

    def repeated(self, excerpts: pa.Array, copy_counts: np.ndarray) -> np.ndarray:
        """Flag the windows of each distinct excerpt, in order, that occur at least twice given `copy_counts`."""

    def cut(self, texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        """Remove the possibly overlapping `spans` from `texts` and return the result columns."""


class _ExcessCopyDetector:
    """Detects the third and later copies of a value in a stream, using bounded memory."""

    def __init__(self):
        self._seen, self._size = {}, 0

    def among(self, values: Iterable) -> np.ndarray:
        if self._size > DUPLICATE_CACHE_BYTES:
            self._seen, self._size = {}, 0
        seen, is_excess = self._seen, []
        for value in values:
            seen[value] = count = seen.get(value, 0) + 1
            is_excess.append(count > 2)
            if count == 1:
                self._size += sys.getsizeof(value)
        return np.array(is_excess, bool)


def _runs_to_batch(
    docs: pa.RecordBatch,
    runs: AnchorRuns,
    excess_anchor: np.ndarray,
    excess_text: np.ndarray,
) -> pa.RecordBatch:
    """Convert anchor runs to rows, merging consecutive excess copies within a document into a single row."""
    group_starts = np.flatnonzero(
        ~excess_text | run_start_mask(excess_text) | run_start_mask(runs.row)
    )
    columns = runs._asdict() | {
        "surplus_anchor": excess_anchor,
        "surplus_text": excess_text,
    }
    columns = {name: column[group_starts] for name, column in columns.items()}
    columns["windows"] = np.add.reduceat(runs.windows, group_starts)
    rows = columns.pop("row")
    return pa.record_batch({name: docs[name].take(rows) for name in ROW_KEY} | columns)


def _stretches(
    keyed: DataFrame, search: RepeatSearch, hot_anchors: np.ndarray
) -> DataFrame:
    """Return all anchor runs. `surplus_anchor` and `surplus_text` flag values the task has already emitted twice."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = AnchorScanner(search.window, hot_anchors)
        anchor_detector = _ExcessCopyDetector()
        text_detector = _ExcessCopyDetector()
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            extract = search.excerpter(docs["text"])
            for runs in scanner.scan(*search.symbols(docs["text"])):
                excess_anchor = anchor_detector.among(runs.anchor.tolist())
                lengths = runs.windows + search.window - 1
                excess_text = excess_anchor.copy()
                excess_text[excess_anchor] = text_detector.among(
                    extract(
                        runs.row[excess_anchor],
                        runs.start[excess_anchor],
                        lengths[excess_anchor],
                    )
                )
                yield _runs_to_batch(docs, runs, excess_anchor, excess_text)

    flags_schema = "periodic boolean, surplus_anchor boolean, surplus_text boolean"
    # Sort so that a retried task flags the same copies as excess.
    sorted_docs = keyed.selectExpr(*ROW_KEY, f"{TEXT} AS text").sortWithinPartitions(
        *ROW_KEY
    )
    return sorted_docs.mapInArrow(
        scan_partition,
        f"{_POSITION_SCHEMA}, windows long, anchor long, variant long, {flags_schema}",
    )


def crowded_anchors(keyed: DataFrame, search: RepeatSearch) -> np.ndarray:
    """Detect hot anchors, such as those at the edge of boilerplate, from a sample, one n-gram length at a time."""
    hot_anchors = np.empty(0, np.int64)
    with Staged(
        keyed.select(*ROW_KEY, "text").sample(SKEW_SAMPLE_FRACTION, seed=0)
    ) as sample:
        for _ in gram_lengths(search.window)[1:]:
            variant_counts = aggregate(
                _stretches(sample.rows, search, hot_anchors),
                ["anchor"],
                "count(DISTINCT variant) AS n",
            )
            ranked = variant_counts.filter(
                f"n >= {HOT_ANCHOR_VARIANTS * SKEW_SAMPLE_FRACTION}"
            ).orderBy(F.desc("n"))
            detected = ranked.limit(MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy()
            if not len(detected):
                break
            hot_anchors = np.union1d(hot_anchors, detected)
    return hot_anchors


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Collect, per document, the runs that are periodic or share their anchor with another run."""
    salted = runs.selectExpr(
        "*", "IF(surplus_anchor, hash(_id, start, spark_partition_id()) | 1, 0) AS salt"
    )
    with_counts = salted.selectExpr(
        "*", "count(*) OVER (PARTITION BY anchor, salt) AS sharing"
    )
    candidates = with_counts.filter("sharing > 1 OR salt != 0 OR periodic")
    return aggregate(
        candidates,
        ROW_KEY,
        "collect_set(struct(start, windows, anchor, surplus_text)) AS _stretches",
    )


def _extract_excerpts(
    documents: DataFrame, candidates: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return the candidate runs with their `content`, which is null for excess copies."""

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["_text"])
        ):
            runs, offsets = flatten_lists(docs["_stretches"])
            start, windows, anchor, excess_text = (
                field.to_numpy(zero_copy_only=False) for field in runs.flatten()
            )
            rows = parent_indices(offsets)
            excerpts = search.excerpter(docs["_text"])(
                rows, start, (windows + search.window - 1) * ~excess_text
            )
            content = pa.array(excerpts, pa.binary(), mask=excess_text)
            columns = {
                "start": start,
                "windows": windows,
                "anchor": anchor,
                "content": content,
            }
            yield pa.record_batch(
                {name: docs[name].take(rows) for name in ROW_KEY} | columns
            )

    # Keep every column so that this join and the final one reuse the same shuffle of the documents.
    candidate_docs = documents.join(candidates.hint("shuffle_hash"), ROW_KEY)
    candidate_docs = candidate_docs.withColumn("_text", F.expr(TEXT)).drop("text")
    return candidate_docs.mapInArrow(
        extract_content,
        f"{_POSITION_SCHEMA}, windows long, anchor long, content binary",
    )


def _spans_to_batch(
    excerpts: pa.RecordBatch,
    first_window: np.ndarray | int,
    windows: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    spans = {
        "start": excerpts["start"].to_numpy() + first_window,
        "length": windows + window_size - 1,
    }
    return pa.record_batch({name: excerpts[name] for name in ROW_KEY} | spans)


def _search_shard(shard: pa.RecordBatch, search: RepeatSearch) -> pa.RecordBatch:
    """Index a shard's distinct excerpts and merge consecutive repeated windows into document spans."""
    encoded = shard["content"].dictionary_encode()
    excerpt_ids = encoded.indices.to_numpy()
    windows = np.zeros(len(encoded.dictionary), np.int64)
    windows[excerpt_ids] = shard["windows"].to_numpy()
    offsets = lengths_to_offsets(windows)

    repeated = np.flatnonzero(
        search.repeated(encoded.dictionary, np.bincount(excerpt_ids))
    )
    parent_ids = parent_indices(offsets)[repeated]
    run_starts = np.flatnonzero(
        run_start_mask(repeated - np.arange(len(repeated))) | run_start_mask(parent_ids)
    )
    first_window = repeated[run_starts] - offsets[parent_ids[run_starts]]
    run_lengths = np.diff(run_starts, append=len(repeated))

    n_runs = np.bincount(parent_ids[run_starts], minlength=len(windows))
    run_indices = expand_ranges(
        lengths_to_offsets(n_runs)[excerpt_ids], n_runs[excerpt_ids]
    )
    positions = shard.drop_columns("content").take(
        np.repeat(np.arange(len(excerpt_ids)), n_runs[excerpt_ids])
    )
    return _spans_to_batch(
        positions, first_window[run_indices], run_lengths[run_indices], search.window
    )


def _find_repeated_spans(excerpts: DataFrame, search: RepeatSearch) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector, pending = _ExcessCopyDetector(), []
        for batch in batches:
            content = batch["content"]
            is_excess = detector.among(
                content.to_pylist()
            ) | content.is_null().to_numpy(zero_copy_only=False)
            excess_copies = batch.filter(is_excess)
            yield _spans_to_batch(
                excess_copies, 0, excess_copies["windows"].to_numpy(), search.window
            )

            # Split shards on anchor boundaries. Buffer the last shard, as the next batch may continue it.
            buffered = pa.concat_batches([*pending, batch.filter(~is_excess)])
            anchor_starts = np.flatnonzero(
                run_start_mask(buffered["anchor"].to_numpy())
            )
            byte_offsets = lengths_to_offsets(
                pc.binary_length(buffered["content"]).to_numpy()
            )[anchor_starts]
            bounds = anchor_starts[
                run_start_mask(byte_offsets // search.shard_bytes)
            ].tolist()
            yield from (
                _search_shard(buffered[begin:end], search)
                for begin, end in zip(bounds, bounds[1:])
            )
            pending = [buffered[begin:] for begin in bounds[-1:]]
        yield from (_search_shard(shard, search) for shard in pending)

    partitioned = excerpts.repartition(
        F.expr("IF(content IS NULL, xxhash64(_id, _text_hash, start), anchor)")
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_shards, f"{_POSITION_SCHEMA}, length long"
    )


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find the spans covered by repeated windows in each text and add the result columns of `search.cut`."""
    if search.window < 1:
        raise ValueError("A window must hold at least one unit of text.")
    protected = ProtectedColumns(docs)
    keyed = with_row_key(protected.rows)
    candidates = _find_candidate_runs(
        _stretches(keyed, search, crowded_anchors(keyed, search))
    )
    spans = _find_repeated_spans(_extract_excerpts(keyed, candidates, search), search)
    spans_by_doc = aggregate(
        spans, ROW_KEY, "collect_set(struct(start, length)) AS _spans"
    )
    with_spans = keyed.join(spans_by_doc.hint("shuffle_hash"), ROW_KEY, "left")
    # Mark the UDF nondeterministic so that filter pushdown on its results cannot evaluate it twice per text.
    cut_udf = make_text_udf(search.cut, search.result_type).asNondeterministic()
    return protected.restore(
        with_struct_fields(with_spans, cut_udf(F.expr(TEXT), "_spans")).drop(
            *ROW_KEY, "_spans"
        )
    )


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the merged spans, covered token counts and a mask of uncovered tokens for the texts at `offsets`."""
    flat_spans, span_offsets = flatten_lists(spans)
    rows = parent_indices(span_offsets)
    start, length = (field.to_numpy() for field in flat_spans.flatten())
    order = np.argsort(offsets[rows] + start)
    begins = (offsets[rows] + start)[order]
    max_ends = np.maximum.accumulate(begins + length[order])
    is_start = run_start_mask(rows)
    is_start[1:] |= begins[1:] > max_ends[:-1]
    rows = rows[is_start]
    begins = begins[is_start]
    ends = max_ends[np.roll(is_start, -1)]

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    merged = pa.StructArray.from_arrays(
        [begins - offsets[rows], ends - begins], ["start", "length"]
    )
    segment_lengths = np.diff(
        np.stack([begins, ends], axis=1).ravel(), prepend=0, append=offsets[-1]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return (
        to_list_array(merged, span_offsets),
        np.diff(lengths_to_offsets(ends - begins)[span_offsets]),
        keep_mask,
    )
