"""Exact deduplication in three stages: compare lengths, then prefixes, then SHA-256 digests.

Only lengths and hashes are shuffled, never texts. A text is hashed in full only if it passes the first two
stages. These candidates are broadcast to the scan as a fixed-size bitmap. A false positive only costs an extra
hash and ends up in a group of its own, so the result is exact even when the bitmap is saturated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.llm.rows import (
    nest_row,
    filter_by_keep_flag,
    id_as_long,
    build_lookup_table,
    checkpoint_with_row_ids,
    text_or_empty,
    unnest_row,
)
from purser.operators.joins import lookup_join
from purser.runtime import stash

# The bitmap is a table of at most this many 64-bit words, which caps the broadcast at 16 MB of data.
BITMAP_WORDS = 1 << 20


def _find_duplicate_signatures(rows: DataFrame) -> DataFrame:
    """Return the signatures (hashes of length and prefix) that occur in more than one row."""
    signatures = stash(rows.select("length", "signature"))
    duplicate_lengths = build_lookup_table(
        signatures.groupBy("length").count().filter("count > 1")
    )
    candidates = lookup_join(signatures, duplicate_lengths, ["length"]).filter(
        F.col("count").isNotNull()
    )
    return candidates.groupBy("signature").count().filter("count > 1")


def _hash_candidates(rows: DataFrame, content: Column) -> DataFrame:
    """Add a ``digest`` column, left null for rows already known to be unique by length or prefix."""
    word_index = F.pmod(F.shiftright("signature", 6), F.lit(BITMAP_WORDS)).alias(
        "word_no"
    )
    bit_mask = F.expr("shiftleft(1L, int(signature & 63))")
    bitmap = stash(
        _find_duplicate_signatures(rows)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("word"))
    )
    joined = rows.withColumn("word_no", word_index).join(
        F.broadcast(bitmap), "word_no", "left"
    )
    return joined.withColumn(
        "digest",
        F.when(F.col("word").bitwiseAND(bit_mask) != 0, F.unhex(F.sha2(content, 256))),
    )


def mark_exact_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    prefix_bytes: int = 256,
) -> DataFrame:
    """Return each row's ``keep`` columns (default: the id) plus ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is marked
    ``kept``: the one with the largest id, with ties broken arbitrarily. Null ids sort lowest.
    """
    content = text_or_empty(text_column).cast("binary")
    signature = F.xxhash64(F.length(content), F.substring(content, 1, prefix_bytes))
    rows = nest_row(
        docs,
        keep or [id_column],
        id=id_as_long(id_column),
        content=content,
        length=F.length(content),
        signature=signature,
    )
    hashed = checkpoint_with_row_ids(
        _hash_candidates(rows, F.col("content")).select("row", "id", "digest")
    )
    duplicate_groups = (
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.max(F.struct("id", "row_no")).alias("keeper"), F.count("*").alias("size")
        )
        .filter("size > 1")
    )
    canonical = F.coalesce("keeper", F.struct("id", "row_no"))
    return unnest_row(
        lookup_join(hashed, build_lookup_table(duplicate_groups), ["digest"]),
        keep_id=canonical["id"],
        group_size=F.coalesce("size", F.lit(1)),
        kept=canonical["row_no"] == F.col("row_no"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct text, as chosen by :func:`mark_exact_copies`, with all columns unchanged."""
    return filter_by_keep_flag(docs, mark_exact_copies, id_column, text_column)
