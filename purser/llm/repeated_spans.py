"""Remove passages that already appear in an earlier document, using relative Lempel-Ziv parsing.

Parsing every document against every block of the corpus would be quadratic, so blocks are keyed by content.
A window's *anchor* is the minimum hash of its word n-grams, and consecutive windows with the same anchor form a
passage. Identical windows have identical anchors, so the passages that share an anchor form a reference block
containing every possible source for its windows. No other block needs to be searched for factors (copied ranges).

1. Shuffle the anchors without the text to find those that occur more than once.
2. Parse passages with duplicate anchors against the other documents in their chunk. Unmatched windows are shuffled
   to their block and parsed there, so a frequent passage is shuffled once per chunk rather than once per copy.
   To avoid skew, the windows of a very frequent anchor are partitioned by window hash instead.
3. Join the factors back to their documents and remove the matched spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.arrays import (
    ngram_hashes,
    owners,
    concat_ranges,
    find_run_offsets,
    to_binary,
    to_lists,
    to_structs,
    find_true_runs,
)
from purser.llm.factors import ReferenceBlock
from purser.llm.rows import (
    nest_row,
    id_as_long,
    checkpoint_and_clean_shuffles,
    text_or_empty,
    unnest_row,
)
from purser.llm.texts import TokenizedTexts, iter_chunk_slices, map_chunks
from purser.models.keyed import mix64
from purser.runtime import ship_package

BLOCK_BYTES = 4 << 20
# An anchor with more passages than this is a hot key ("crowded"). Tasks look up hot keys in a fixed-size hash table.
# An anchor that collides with a hot key is also partitioned by window hash, which does not affect the result.
MAX_ANCHOR_PASSAGES = 10_000
CROWDED_SLOTS = 1 << 23
_LAST_ID = (1 << 63) - 1

# Each row shuffled to a block is either a passage or an already resolved factor, for which ``words`` is null.
_ROUTED = pa.schema(
    {
        "block": pa.int64(),
        "words": pa.binary(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "source_id": pa.int64(),
    }
)
_FACTOR = pa.schema(list(_ROUTED)[2:])
_CUT = "struct<n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>, kept_text: string>"


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a chunk of documents, with their start positions, anchors and passage offsets."""

    words: TokenizedTexts
    hashes: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _Windows:
        tokens = TokenizedTexts.of(texts)
        ngram_size = window // 2
        hashes = tokens.hashes()
        starts = tokens.window_starts(window)
        ngrams = ngram_hashes(hashes, ngram_size)
        min_hashes = ngrams.copy()
        for shift in range(1, window - ngram_size + 1):
            np.minimum(min_hashes[:-shift], ngrams[shift:], out=min_hashes[:-shift])
        anchors = min_hashes[starts].view(np.int64)
        return cls(
            tokens, hashes, starts, anchors, _find_passage_offsets(starts, anchors)
        )


def _find_passage_offsets(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of windows that start at consecutive words and share a key."""
    return find_run_offsets(keys, starts - np.arange(len(starts)))


def _iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch[column], BLOCK_BYTES)
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage, with anchor counts pre-aggregated per chunk.

    The first row for an anchor carries the chunk's total; the others get a zero count and a synthetic key.
    """
    for docs in _iter_batch_chunks(batches, "text"):
        windows = _Windows.of(docs["text"], window)
        starts = windows.starts[windows.passages[:-1]]
        anchors = windows.anchors[windows.passages[:-1]]
        row_indices = owners(windows.words.bounds)[starts]
        doc_ids = docs["doc_id"].to_numpy()[row_indices]
        sort_order = np.argsort(anchors)
        run_offsets = find_run_offsets(anchors[sort_order])
        counts = np.zeros(len(anchors), np.int64)
        counts[sort_order[run_offsets[:-1]]] = np.diff(run_offsets)
        keys = np.where(counts > 0, anchors, doc_ids ^ starts << 8)
        offsets = starts - windows.words.bounds[row_indices]
        yield pa.record_batch(
            {"anchor": keys, "count": counts, "doc_id": doc_ids, "start": offsets}
        )


def _find_shared_passages(rows: DataFrame, window: int) -> DataFrame:
    """Return, per document id, the ``starts`` of passages with duplicate anchors and hot-key slots (``crowded``)."""
    schema = "anchor long, count long, doc_id long, start long"
    passages = rows.select("doc_id", "text").mapInArrow(
        partial(_extract_anchors, window=window), schema
    )
    passages = passages.withColumn(
        "total", F.sum("count").over(Window.partitionBy("anchor"))
    )
    slot = F.when(
        F.col("total") > MAX_ANCHOR_PASSAGES,
        F.pmod("anchor", F.lit(CROWDED_SLOTS)).cast("int"),
    )
    shared = passages.where("total > 1 OR count = 0").groupBy("doc_id")
    return shared.agg(
        F.collect_set(F.col("start").cast("int")).alias("starts"),
        F.collect_set(slot).alias("crowded"),
    )


def _locate(
    block: ReferenceBlock, passages: pa.RecordBatch, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map block positions to their documents and their word offsets within those documents."""
    row_indices = block.passage[positions]
    locations = {
        name: passages[name].to_numpy()[row_indices]
        for name in ("doc_id", "text_hash", "start")
    }
    return locations | {
        "start": locations["start"] + positions - block.bounds[row_indices]
    }


def _factor_columns(
    block: ReferenceBlock, passages: pa.RecordBatch, skip: int = 0
) -> dict[str, np.ndarray]:
    """Return the block's factors as columns, excluding those in the first ``skip`` passages."""
    factors = block.factors()
    start, length, source = factors[:, factors[0] >= block.bounds[skip]]
    return _locate(block, passages, start) | {
        "length": length,
        "source_id": _locate(block, passages, source)["doc_id"],
    }


def _parse_chunks(
    batches: Iterator[pa.RecordBatch], window: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Parse shared passages against their own chunk and assign a block key to the unmatched windows."""
    is_hot_slot = np.zeros(CROWDED_SLOTS, bool)
    is_hot_slot[crowded.value] = True
    for docs in _iter_batch_chunks(batches, "text"):
        docs = docs.take(
            np.unique([docs["doc_id"], docs["text_hash"]], axis=1, return_index=True)[1]
        )
        docs = docs.append_column("start", pa.repeat(0, len(docs)))
        windows = _Windows.of(docs["text"], window)
        tokens = windows.words

        # Rows with the same id also receive each other's starts. This adds parsing work but does not affect the result.
        row_indices = pc.list_parent_indices(docs["starts"]).to_numpy()
        offsets = docs["starts"].flatten().to_numpy()
        is_shared_start = np.zeros(len(windows.hashes), bool)
        is_shared_start[
            (tokens.bounds[row_indices] + offsets)[offsets < tokens.counts[row_indices]]
        ] = True
        is_shared = np.repeat(
            is_shared_start[windows.starts[windows.passages[:-1]]],
            np.diff(windows.passages),
        )

        doc_ids = docs["doc_id"].to_numpy()
        block = ReferenceBlock(
            windows.hashes, tokens.bounds, doc_ids, windows.starts[is_shared], window
        )
        factors = _factor_columns(block, docs)
        doc_keys = mix64(
            (factors["doc_id"] ^ factors["text_hash"]).view(np.uint64)
        ).view(np.int64)
        yield pa.record_batch(
            factors
            | {"block": doc_keys, "words": pa.nulls(len(doc_keys), pa.binary())},
            _ROUTED,
        )

        is_unmatched = is_shared & ~block.is_copy[windows.starts]
        starts = windows.starts[is_unmatched]
        anchors = windows.anchors[is_unmatched]
        keys = np.where(
            is_hot_slot[anchors % CROWDED_SLOTS],
            block.window_hashes[starts].view(np.int64),
            anchors,
        )
        passage_offsets = _find_passage_offsets(starts, keys)
        first_word = starts[passage_offsets[:-1]]
        last_word = starts[passage_offsets[1:] - 1] + window - 1
        null_columns = dict.fromkeys(
            ["length", "source_id"], pa.nulls(len(first_word), pa.int64())
        )
        passage_columns = {
            "block": keys[passage_offsets[:-1]],
            "words": tokens.passages(first_word, last_word),
        }
        yield pa.record_batch(
            _locate(block, docs, first_word) | null_columns | passage_columns, _ROUTED
        )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Parse passages sorted by block and document, processing multiple blocks per chunk.

    When a block continues into the next chunk, only passages with the first occurrence of a window stay in memory.
    """
    references = pa.RecordBatch.from_pylist([], _ROUTED)
    for chunk in _iter_batch_chunks(batches, "words"):
        chunk = chunk.cast(_ROUTED)
        yield chunk.filter(chunk["words"].is_null()).select(_FACTOR.names)
        passages = pa.concat_batches(
            [references, chunk.filter(chunk["words"].is_valid())]
        )
        tokens = TokenizedTexts.of(passages["words"])
        starts = tokens.window_starts(window)
        block = ReferenceBlock(
            tokens.hashes(),
            tokens.bounds,
            passages["doc_id"].to_numpy(),
            starts,
            window,
        )
        yield pa.record_batch(
            _factor_columns(block, passages, skip=len(references)), _FACTOR
        )
        last_block_start = tokens.bounds[
            np.searchsorted(passages["block"], chunk["block"][-1].as_py())
        ]
        references = passages.take(
            np.unique(block.passage[block.earliest[starts[starts >= last_block_start]]])
        )


def _find_factors(rows: DataFrame, window: int) -> DataFrame:
    """Return the factors of all documents: ``doc_id``, ``text_hash``, ``start``, ``length`` and ``source_id``."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = checkpoint_and_clean_shuffles(_find_shared_passages(rows, window))
    hot_slots = (
        shared.select(F.explode("crowded")).distinct().toArrow().column(0).to_numpy()
    )
    parse_chunks = partial(
        _parse_chunks, window=window, crowded=spark.sparkContext.broadcast(hot_slots)
    )
    candidates = rows.select("doc_id", "text_hash", "text").join(
        shared.drop("crowded").hint("shuffle_hash"), "doc_id"
    )
    routed = candidates.mapInArrow(parse_chunks, from_arrow_schema(_ROUTED))
    blocks = routed.repartition("block").sortWithinPartitions("block", "doc_id")
    return blocks.mapInArrow(
        partial(_parse_blocks, window=window), from_arrow_schema(_FACTOR)
    )


def _remove_spans(texts: pa.Array, factors: pa.Array) -> pa.Array:
    """Merge each text's factors into spans and remove those spans along with their trailing whitespace."""
    tokens = TokenizedTexts.of(texts)
    flat_factors = factors.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(factors).fill_null(0))
    # Pad each text with one extra position so that spans in adjacent texts are never merged.
    padded_offsets = tokens.bounds + np.arange(len(tokens.bounds))
    is_removed = np.zeros(padded_offsets[-1], bool)
    is_removed[
        concat_ranges(
            padded_offsets[rows] + flat_factors.field("start").to_numpy(),
            flat_factors.field("length").to_numpy(),
        )
    ] = True
    starts, ends = find_true_runs(is_removed)
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = owners(span_offsets)

    line_feeds = tokens.text_bounds[1:] - 1
    byte_starts = tokens.starts[starts - rows]
    byte_ends = np.minimum(
        np.append(tokens.starts, len(tokens.buffer))[ends - rows], line_feeds[rows]
    )
    keep_mask = np.ones(tokens.text_bounds[-1], bool)
    keep_mask[line_feeds] = keep_mask[
        concat_ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    removed_before = np.append(0, np.cumsum(byte_ends - byte_starts))[
        span_offsets
    ] + np.arange(len(span_offsets))
    kept_texts = to_binary(
        np.frombuffer(tokens.buffer, np.uint8, len(keep_mask))[keep_mask],
        tokens.text_bounds - removed_before,
    )
    return to_structs(
        n_words=tokens.counts,
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        spans=to_lists(
            to_structs(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            span_offsets,
        ),
        kept_text=kept_texts.view(pa.string()),
    )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """Deduplicate text spans across documents.

    Appends ``n_words``, ``n_removed``, the removed ``spans``, their ``source_ids`` and ``kept_text``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. A word is removed if it is
    part of ``window`` consecutive words that also appear in the input text of a document with a smaller id. Spans
    are zero-based word offsets with exclusive ends. ``kept_text`` preserves the original formatting.

    Duplicates within a document, or between rows with the same id, are retained. Rows with a null id are ordered
    last. Nothing is removed from texts shorter than ``window`` words, and null text becomes an empty string.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    doc_id = F.coalesce(id_as_long(id_column), F.lit(_LAST_ID))
    text = text_or_empty(text_column)
    rows = nest_row(docs, None, doc_id=doc_id, text_hash=F.xxhash64(text), text=text)
    factors_by_doc = _find_factors(rows, window).groupBy("doc_id", "text_hash")
    factors = checkpoint_and_clean_shuffles(
        factors_by_doc.agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("factors"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    joined = rows.join(factors.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
    deduplicated = joined.withColumn(
        "cut",
        map_chunks(
            docs.sparkSession, _remove_spans, _CUT, F.col("text"), F.col("factors")
        ),
    )
    return unnest_row(
        deduplicated,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        spans=F.col("cut.spans"),
        source_ids=F.coalesce("source_ids", F.array()),
        kept_text=F.col("cut.kept_text"),
    )
