"""Pack tokenized documents into fixed-capacity training sequences using Sum-of-Squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber 2006) counts open sequences by remaining capacity
(their gap) and places each piece so as to minimize the sum of the squared counts. This keeps gaps of every size
available, so most sequences are eventually filled by an exact fit.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Each pool has the same length
distribution as the corpus, so this costs little packing efficiency. The packer receives only lengths, not tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.arrays import lengths_to_offsets, owners, to_binary
from purser.llm.rows import (
    nest_row,
    id_as_long,
    salt_duplicate_keys,
    checkpoint_with_row_ids,
    text_or_empty,
    unnest_row,
)
from purser.llm.subwords import read_vocabulary, shared_encoder
from purser.llm.texts import iter_chunk_slices
from purser.runtime import ship_package

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 20_000
_INFEASIBLE_COST = 1 << 30


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        token_ids, doc_offsets = shared_encoder(vocabulary.value).encode(
            docs["text"], end_id
        )
        piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = owners(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        split_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(split_offsets),
                "token_ids": to_binary(
                    token_ids.astype("<u4", copy=False), split_offsets
                ),
            }
        )


def tokenize_pieces(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split, into full-length pieces plus a remainder. ``token_ids`` holds little-endian unsigned
    32-bit integers. The tokenizer file is read on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    texts = docs.select(
        id_as_long(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    tokenize = partial(
        _tokenize_and_split, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, allow_early_open: bool = True
) -> np.ndarray:
    """Pack pieces in the given order and return a two-column array of (sequence index, offset).

    Ties are broken by best fit. If ``allow_early_open`` is false, a new sequence is opened only when the piece
    fits in no open one.
    """
    # Change in the sum of squares from removing or adding a sequence at each gap size. Excludes full and empty ones.
    remove_cost = np.full(capacity + 1, _INFEASIBLE_COST, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity], add_cost[0] = (
        0 if allow_early_open else _INFEASIBLE_COST // 2
    ), 0
    sequences_by_gap = [[] for _ in range(capacity)]
    assignments = []
    n_sequences = 0
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = length + new_gap
        sequence_id = (
            n_sequences if old_gap == capacity else sequences_by_gap[old_gap].pop()
        )
        n_sequences += old_gap == capacity
        sequences_by_gap[new_gap].append(sequence_id)
        assignments.append((sequence_id, capacity - old_gap))
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(sequences_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else _INFEASIBLE_COST
                ), 2 * count + 1
    return np.array(assignments, np.int64).reshape(-1, 2)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, longest pieces first.

    When many pieces have the same length, standard Sum-of-Squares opens sequences that no later piece fills. The pool
    is therefore also packed with ``allow_early_open`` disabled, and the result with fewer sequences is used.
    """
    pool = pool.sort_by([("length", "descending"), ("key", "ascending")])
    lengths = pool["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    packings = [
        pack_sum_of_squares(lengths, capacity, allow_early_open)
        for allow_early_open in (True, False)
    ]
    sequence_ids, offsets = min(packings, key=lambda packing: packing[:, 0].max()).T
    base_id = pool["pool"][0].as_py() << 32
    return pa.table(
        {
            "row_no": pool["piece_no"],
            "sequence_id": base_id + sequence_ids,
            "offset": offsets,
        }
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Append ``sequence_id`` and a contiguous ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Every row is assigned exactly once, including duplicates and rows with a null id. The result does not depend on
    the input partitioning.
    """
    rows = checkpoint_with_row_ids(
        nest_row(
            pieces,
            None,
            length=F.col("length"),
            key=F.xxhash64("doc_id", "piece", "length"),
        )
    )
    n_pools = max(math.ceil(rows.count() / pool_pieces), 1)
    lengths = salt_duplicate_keys(
        rows.select(F.col("row_no").alias("piece_no"), "length", "key")
    )
    lengths = lengths.withColumn("pool", F.pmod("key", F.lit(n_pools)).cast("int"))
    ship_package(pieces.sparkSession)
    pools = lengths.repartitionById(n_pools, "pool").groupBy("pool")
    assignments = pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity),
        "row_no long, sequence_id long, offset long",
    )
    packed = rows.join(assignments.hint("shuffle_hash"), "row_no")
    return unnest_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
