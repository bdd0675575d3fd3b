"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are split into full-length chunks and a shorter tail. A cutting-stock solver turns the
histogram of chunk lengths into packing patterns (see `cutting_stock`). Chunks of each length are
then ranked and assigned to the pattern slots in rank order.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import SizeLimitError
from riskloom.functions.sql import literal_list
from riskloom.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    expand_ranges,
)
from riskloom.llm.bpe import BytePairCodec
from riskloom.llm.columns import TEXT
from riskloom.llm.cutting_stock import CuttingPattern, plan_cuts
from riskloom.operators.frames import aggregate, collect_at_most
from riskloom.operators.ordering import CUMULATIVE_FRAME
from riskloom.session import broadcast, task_count
from riskloom.sources.scratch import Staged

SEQUENCE_LENGTH = 2_048
# Lengths are rounded up to at most this many distinct sizes to bound the cutting-stock problem.
# At a sequence length of 2,048, this adds an average of 1.5 padding tokens per chunk.
MAX_SIZES = 512
BLOCKS_PER_TASK = 8
MAX_PADDING = 0.03
# Tails are kept intact if possible. Otherwise they are split at every half, quarter or eighth of a sequence.
TAIL_DIVISIONS = (1, 2, 4, 8)

_SLOTS = pa.schema(
    dict.fromkeys(
        ["size", "first_rank", "n_ranks", "per_sequence", "first_sequence"], pa.int64()
    )
)


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    full_length: int,
    tail_length: int,
) -> DataFrame:
    """Encode each text, append `end_id`, and split into chunks of `full_length` ids, then the remainder by `tail_length`.

    Returns (doc_id, start, length, doc_tokens, ids), with `ids` as little-endian unsigned 32-bit integers.
    """
    broadcast_codec = broadcast(codec)

    @F.arrow_udf(
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    )
    def encode_and_chunk(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoding in broadcast_codec.value.encode_stream(texts):
            ids, offsets = encoding.ids()
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            n_full = token_counts // full_length
            n_chunks = (
                n_full + (token_counts % full_length + tail_length - 1) // tail_length
            )
            chunk_idx = expand_ranges(0, n_chunks)
            doc_n_full = np.repeat(n_full, n_chunks)
            doc_tokens = np.repeat(token_counts, n_chunks)
            start = full_length * np.minimum(
                chunk_idx, doc_n_full
            ) + tail_length * np.maximum(chunk_idx - doc_n_full, 0)
            length = np.where(
                chunk_idx < doc_n_full,
                full_length,
                np.minimum(doc_tokens - start, tail_length),
            )
            fields = [
                start,
                length,
                doc_tokens,
                to_string_array(
                    ids.view(np.uint8), 4 * lengths_to_offsets(length), pa.binary()
                ),
            ]
            chunks = pa.StructArray.from_arrays(
                fields, ["start", "length", "doc_tokens", "ids"]
            )
            yield to_list_array(chunks, lengths_to_offsets(n_chunks))

    return docs.select("doc_id", F.inline(encode_and_chunk(F.expr(TEXT))))


def _demand(chunk_sizes: DataFrame, capacity: int) -> np.ndarray:
    demand = np.zeros(capacity + 1, np.int64)
    for size, n_chunks in collect_at_most(
        aggregate(chunk_sizes, ["size"], "count(*)"), capacity + 1, "sizes"
    ):
        if size is None:
            raise SizeLimitError(
                "Every piece must have at least one token and fit in a sequence."
            )
        demand[size] = n_chunks
    return demand


def _build_slots(spark: SparkSession, patterns: list[CuttingPattern]) -> DataFrame:
    """Map the rank ranges of each size to sequences. The result has a few rows per size, regardless of chunk count."""
    slots, next_rank, next_sequence = [], {}, 0
    for pattern, n_sequences in patterns:
        for size in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(size, 0)
            per_sequence = int(pattern[size])
            slots.append(
                dict(
                    zip(
                        _SLOTS.names,
                        (
                            size,
                            first_rank,
                            per_sequence * n_sequences,
                            per_sequence,
                            next_sequence,
                        ),
                    )
                )
            )
            next_rank[size] = first_rank + per_sequence * n_sequences
        next_sequence += n_sequences
    return spark.createDataFrame(pa.Table.from_pylist(slots, _SLOTS))


def _rank_within_size(chunk_sizes: DataFrame, demand: np.ndarray) -> DataFrame:
    """Rank the chunks of each size from 0. More frequent sizes are salted into more blocks to avoid window skew."""
    per_block = (
        demand.sum() // (BLOCKS_PER_TASK * task_count(chunk_sizes.sparkSession)) + 1
    )
    n_blocks = f"array({literal_list((demand // per_block + 1).tolist())})[size]"
    salted = chunk_sizes.selectExpr(
        "*", f"pmod(xxhash64(doc_id, start), {n_blocks}) AS block"
    )
    block_offsets = aggregate(salted, ["size", "block"], "count(*) AS n").selectExpr(
        "size",
        "block",
        f"sum(n) OVER (PARTITION BY size ORDER BY block {CUMULATIVE_FRAME}) - n AS earlier",
    )
    rank_in_block = "row_number() OVER (PARTITION BY size, block ORDER BY doc_id, start, _piece) - 1"
    joined = salted.join(block_offsets, ["size", "block"])
    return joined.selectExpr(
        "_piece", "length", "size", f"earlier + {rank_in_block} AS rank"
    )


class PackingLayout:
    """Staged chunks (doc_id, start, length, ...) and the cutting patterns that pack them.

    `padding` is the fraction of sequences that could be saved if the chunks, at their rounded sizes, packed perfectly.
    """

    def __init__(self, chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH):
        keyed_chunks = chunks.drop("sequence_id", "offset").withColumn(
            "_piece", F.monotonically_increasing_id()
        )
        self._stored = Staged(keyed_chunks).rows
        capacity = min(sequence_length, MAX_SIZES)
        rounded_size = f"(bigint(length) * {capacity} - 1) DIV {sequence_length} + 1"
        size_expr = (
            f"IF(length BETWEEN 1 AND {sequence_length}, {rounded_size}, NULL) AS size"
        )
        self._sized = self._stored.selectExpr(
            "_piece", "doc_id", "start", "length", size_expr
        )

        self._demand = _demand(self._sized, capacity)
        self._cuts = plan_cuts(self._demand)
        n_sequences = sum(pattern.times for pattern in self._cuts)
        min_sequences = math.ceil(
            (self._demand * np.arange(capacity + 1)).sum() / capacity
        )
        self.padding = (n_sequences - min_sequences) / max(n_sequences, 1)

    def placed(self) -> DataFrame:
        """Return the chunks with a `sequence_id`, contiguous from 0, and their `offset` in that sequence.

        Placement uses only `doc_id`, `start` and `length`; other columns are shuffled once, at the end.
        """
        slots = _build_slots(self._stored.sparkSession, self._cuts)
        joined = _rank_within_size(self._sized, self._demand).join(
            slots.hint("broadcast"), "size"
        )
        assigned = joined.filter(
            "rank - first_rank BETWEEN 0 AND n_ranks - 1"
        ).selectExpr(
            "*", "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"
        )
        offset = f"sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank {CUMULATIVE_FRAME}) - length AS offset"
        placements = assigned.selectExpr("_piece", "sequence_id", offset)
        return self._stored.join(placements.hint("shuffle_hash"), "_piece").drop(
            "_piece"
        )


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    payload: str = "ids",
) -> DataFrame:
    """Tokenise and chunk documents, then assign the chunks to fixed-length sequences.

    Returns one row per chunk: (doc_id, start, length, ids, doc_tokens, sequence_id, offset). Each token
    belongs to exactly one chunk.

    A document that fits in a sequence is not split unless padding would exceed `max_padding`, for
    example when most documents are just over half a sequence long. In that case the documents are
    re-encoded with shorter tails. `payload` is a SQL expression to select in place of `ids`.

    A null or empty text produces one chunk containing only `end_id`. Rows with null or duplicate ids are
    still packed, and chunks of the same size are assigned to slots in an order derived from `doc_id`.
    Other columns are dropped, so their names cannot collide. Empty input returns no rows.
    """
    for divisor in TAIL_DIVISIONS:
        chunks = chunk_documents(
            docs, codec, end_id, sequence_length, max(sequence_length // divisor, 1)
        )
        layout = PackingLayout(
            chunks.selectExpr("doc_id", "start", "length", payload, "doc_tokens"),
            sequence_length,
        )
        if layout.padding <= max_padding:
            break
    return layout.placed()


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: `ids` padded with `pad_id`, `n_tokens` before padding, and ordered `pieces`."""
    grouped = aggregate(
        packed_chunks,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces",
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    concat_expr = "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail))"
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_expr}, {4 * sequence_length}, X'{pad_hex}') AS ids",
        "n_tokens",
        "transform(pieces, piece -> struct(piece.offset, piece.doc_id, piece.start, piece.length)) AS pieces",
    )
