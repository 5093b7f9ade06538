"""Detect documents that contain an exact or fuzzy match of a benchmark item.

Items are indexed by :mod:`purser.llm.edit_search`, and the index is broadcast so documents can be scanned without
a shuffle. The benchmark size is checked first; if it is too large for a single index, it is searched one block
at a time. Only each block's matches are materialized, never the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purser.llm.edit_search import PassageIndex
from purser.llm.rows import (
    nest_row,
    id_as_long,
    build_lookup_table,
    text_or_empty,
    unnest_row,
)
from purser.llm.texts import LETTER_OR_DIGIT, TokenizedTexts, map_chunks
from purser.operators.joins import lookup_join
from purser.operators.relational import union_all
from purser.runtime import stash

# Longer items are split into equal-length passages, and a match on any passage counts as a leak. If the whole item
# is within the allowed edit ratio, at least one of its passages is too.
MAX_PASSAGE_WORDS = 64

_LEAK_FIELDS = ["item_id", "item_start", "n_words", "distance", "start", "end"]
_LEAKS = pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))
_LEAKS_TYPE = from_arrow_type(_LEAKS).simpleString()
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. ``recall`` is the required detection rate for matches at the maximum edit distance."""

    edit_share: float = 0.2
    recall: float = 0.99
    seed: int = 0
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall <= 0.999):
            raise ValueError(
                "edit_share must be from 0 to 0.3, and recall above 0 and at most 0.999"
            )


def _tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")),
        LETTER_OR_DIGIT,
    )


class _BenchmarkIndex:
    """An index of distinct benchmark passages that maps each passage to its source items and positions."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        tokens = _tokenize_normalised(items["text"].combine_chunks())
        origins = defaultdict(set)
        for item_id, hashes in zip(
            items["item_id"].to_pylist(), np.split(tokens.hashes(), tokens.bounds[1:-1])
        ):
            offsets = (
                np.linspace(
                    0, len(hashes), math.ceil(len(hashes) / MAX_PASSAGE_WORDS) + 1
                )
                .astype(int)
                .tolist()
            )
            for start, end in zip(offsets, offsets[1:]):
                origins[hashes[start:end].tobytes()].add((item_id, start, end - start))
        passages = [np.frombuffer(passage, np.uint64) for passage in origins]
        self.origins = list(origins.values())
        self.passages = PassageIndex(
            passages, search.edit_share, search.recall, search.seed
        )


def _find_batch_leaks(texts: pa.Array, index: Broadcast) -> pa.Array:
    tokens = _tokenize_normalised(texts)
    leaks = [[] for _ in range(len(texts))]
    for row_index, passage_id, *match in index.value.passages.search(
        tokens.hashes(), tokens.bounds
    ):
        leaks[row_index] += [
            (*origin, *match) for origin in index.value.origins[passage_id]
        ]
    return pa.array(leaks, _LEAKS)


def _build_leaks_column(items: DataFrame, search: LeakSearchConfig) -> Column:
    """Build an expression that searches the ``text`` column for leaks from one block of benchmark items."""
    spark = items.sparkSession
    index = spark.sparkContext.broadcast(_BenchmarkIndex(items.toArrow(), search))
    return map_chunks(
        spark, partial(_find_batch_leaks, index=index), _LEAKS_TYPE, F.col("text")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = build_lookup_table(
        benchmark.select(
            id_as_long("item_id").alias("item_id"), text_or_empty("text").alias("text")
        ).distinct()
    )
    n_blocks = max(math.ceil(items.n_bytes / block_bytes), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.frame.where(block_id == i) for i in range(n_blocks)]


def _search_blocks_sequentially(
    df: DataFrame, blocks: Sequence[DataFrame], search: LeakSearchConfig
) -> DataFrame:
    """Add a ``leaks`` column using one scan per block, so each worker holds only one index at a time."""
    df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    leak_dfs = [
        stash(
            df.select(
                "digest", F.explode(_build_leaks_column(block, search)).alias("leak")
            )
        )
        for block in blocks
    ]
    leaks_by_digest = (
        union_all(leak_dfs).groupBy("digest").agg(F.collect_set("leak").alias("leaks"))
    )
    return lookup_join(df, build_lookup_table(leaks_by_digest), ["digest"]).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ``keep`` columns (default: all) plus ``leaks``, the benchmark items found in its text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized into lowercase alphanumeric words, so
    whitespace and punctuation are ignored. Each leak records the word-level edit ``distance`` between the ``n_words``
    item words starting at ``item_start`` and the document words from ``start`` to ``end`` (exclusive). Only the best
    match is reported, and every leak is verified exactly. Exact matches are always found; fuzzy matches are found
    with the configured recall.

    Items with no words are ignored and duplicate items count once. Null text or an empty benchmark yields empty lists.
    """
    df = nest_row(docs, keep, text=text_or_empty(text_column))
    blocks = _split_benchmark(benchmark, search.block_bytes)
    if len(blocks) == 1:
        df = df.withColumn("leaks", _build_leaks_column(blocks[0], search))
    else:
        df = _search_blocks_sequentially(df, blocks, search)
    return unnest_row(df, leaks=F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving all columns unchanged."""
    annotated_df = find_leaks(
        nest_row(docs, None, text=text_or_empty(text_column)),
        benchmark,
        keep=["row"],
        search=search,
    )
    return unnest_row(annotated_df.where(F.size("leaks") == 0))
