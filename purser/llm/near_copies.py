"""Near-duplicate detection using SimHash and pivot distance tables.

A fingerprint's coordinates are its Hamming distances to a set of reference fingerprints, the pivots. By the
triangle inequality, two fingerprints within ``d`` bits differ by at most ``d`` in every coordinate. A sweep along
the first coordinate generates candidate pairs, the maximum difference over all coordinates prunes nearly all of
them, and the exact Hamming distance is computed only for the rest.

A single table over all fingerprints would make the sweep quadratic, so there is one per LSH bucket (``cell``). The
64 bits are split into ``d + k`` blocks, and a bucket holds the fingerprints that match on a given ``k`` of them. As
``d`` differing bits leave at least ``k`` blocks unchanged, every close pair shares a bucket and the search is exact.

A large cluster of near duplicates skews its buckets. A skewed bucket is first salted into slices that are searched
separately, which takes linear work and already connects most of the cluster. Pairs within its largest component can
then be skipped, so only the other fingerprints are compared with the whole bucket. No edge between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.arrays import owners, find_run_offsets
from purser.llm.components import connected_components, merge_labels
from purser.llm.rows import (
    nest_row,
    filter_by_keep_flag,
    id_as_long,
    build_lookup_table,
    checkpoint_with_row_ids,
    text_or_empty,
    unnest_row,
)
from purser.llm.texts import map_chunks
from purser.models.keyed import GOLDEN_GAMMA, mix64
from purser.operators.joins import lookup_join
from purser.runtime import ship_package, stash

SHINGLE_SEED = 42
PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64) * GOLDEN_GAMMA)
# Options for the number of matching blocks. Use the first that limits buckets to about CELL_ROWS unrelated rows.
AGREEING_BLOCKS = (2, 3, 4)
CELL_ROWS = 16
# Skewed buckets, such as those of a large near-duplicate cluster, are split into slices of about this size.
SLICE_ROWS = 1024
_VOTES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits that are set in the XXH64 hashes of more than half of the text's shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def build_lsh_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for n_matching in AGREEING_BLOCKS:
        n_blocks = max_distance + n_matching
        if n_fingerprints <= CELL_ROWS << (64 * n_matching // n_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(combo) for combo in combinations(block_masks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per LSH bucket (``cell``) it belongs to."""
    masks = F.lit(build_lsh_masks(fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    bucket_key = F.xxhash64(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("cell")
    return fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", bucket_key
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build two-slice tiles that pair rows outside a bucket's largest component with it and with each other."""
    largest_component = F.max(F.struct("count", "leader"))
    slice_counts = (
        members.groupBy("cell", "leader")
        .count()
        .groupBy("cell")
        .agg(
            largest_component["leader"].alias("core"),
            F.ceil(largest_component["count"] / SLICE_ROWS).alias("core_slices"),
            F.ceil((F.sum("count") - largest_component["count"]) / SLICE_ROWS).alias(
                "stray_slices"
            ),
        )
    )
    # Unmatched slices are numbered first. Slices of the largest component (``core``) are paired only with those.
    is_unmatched = F.col("leader") != F.col("core")
    salt = F.xxhash64("fingerprint")
    slice_id = F.when(is_unmatched, F.pmod(salt, "stray_slices")).otherwise(
        F.col("stray_slices") + F.pmod(salt, "core_slices")
    )
    n_pairs = F.col("stray_slices") + F.when(
        is_unmatched, F.col("core_slices")
    ).otherwise(0)
    joined = lookup_join(members, build_lookup_table(slice_counts), ["cell"]).filter(
        "stray_slices > 0"
    )
    slice_pairs = joined.select(
        "*",
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), n_pairs - 1)).alias("other"),
    )
    tile_key = F.xxhash64(
        "cell", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    return slice_pairs.filter(F.col("own") != F.col("other")).select(
        tile_key, "fingerprint"
    )


def _find_tile_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Search complete tiles in one vectorized sweep. Return at most one edge per row, connecting every close pair."""
    tiles, bits = owners(find_run_offsets(tiles)), fingerprints.view(np.uint64)
    bits = bits[np.lexsort((np.bitwise_count(bits ^ PIVOTS[0]), tiles))]
    distances = np.stack([np.bitwise_count(bits ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )
    # Space the tiles far enough apart that the sweep never crosses a tile boundary.
    sweep_keys = np.append(tiles * 256 + distances[0], np.iinfo(np.int64).max)
    labels = np.arange(len(bits))
    left = np.arange(len(bits))
    gap = 1
    while len(left := left[sweep_keys[left + gap] - sweep_keys[left] <= max_distance]):
        unmerged = left[labels[left] != labels[left + gap]]
        lower_bounds = np.abs(
            distances.take(unmerged, axis=1) - distances.take(unmerged + gap, axis=1)
        ).max(axis=0)
        candidates = unmerged[lower_bounds <= max_distance]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + gap]) <= max_distance
        ]
        labels = merge_labels(labels, matches, matches + gap)
        gap = gap + 1
    non_roots = np.flatnonzero(labels != np.arange(len(bits)))
    return pa.record_batch(
        {
            "left": bits[non_roots].view(np.int64),
            "right": bits[labels[non_roots]].view(np.int64),
        }
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile, buffering each batch's last tile until it is complete."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _find_tile_edges(*complete, max_distance)
    yield _find_tile_edges(*pending, max_distance)


def _link_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_search_tiles, max_distance=max_distance), "left long, right long"
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(left, right)`` edges over distinct fingerprints that give the same components as all close pairs."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16 bits")
    ship_package(fingerprints.sparkSession)
    buckets = _cells(fingerprints, max_distance)
    slice_counts = buckets.groupBy("cell").agg(
        F.ceil(F.count("*") / SLICE_ROWS).alias("n_slices")
    )
    skewed_buckets = build_lookup_table(slice_counts.filter("n_slices > 2"))
    buckets = lookup_join(buckets, skewed_buckets, ["cell"])
    salt = F.pmod(F.xxhash64("fingerprint", "cell"), F.coalesce("n_slices", F.lit(1)))
    edges = _link_tiles(
        buckets.select(F.xxhash64("cell", salt).alias("tile"), "fingerprint"),
        max_distance,
    )
    if not skewed_buckets.n_rows:
        return edges

    components = stash(connected_components(edges).toDF("fingerprint", "leader"))
    members = buckets.filter(F.col("n_slices").isNotNull()).join(
        components.hint("merge"), "fingerprint", "left"
    )
    members = stash(
        members.select(
            "cell", "fingerprint", F.coalesce("leader", "fingerprint").alias("leader")
        )
    )
    return components.toDF("left", "right").union(
        _link_tiles(_build_unmatched_tiles(members), max_distance)
    )


def mark_near_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's ``keep`` columns (default: the id) plus ``fingerprint``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle is treated as one
    shingle; a null text or one with no words has fingerprint 0 and is matched like any other. Documents are linked
    when their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the connected
    component, and is null only if all its ids are null. Exactly one row per component, with that id, is ``kept``.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    simhash = map_chunks(
        docs.sparkSession, fingerprint_fn, "long", text_or_empty(text_column)
    )
    rows = checkpoint_with_row_ids(
        nest_row(
            docs, keep or [id_column], id=id_as_long(id_column), fingerprint=simhash
        )
    )
    sort_key = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")

    # Deduplicate fingerprints so each is searched once, however many rows share it.
    groups = stash(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        link_fingerprints(groups.select("fingerprint"), max_distance)
    )
    duplicates = groups.join(
        components.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    duplicates = duplicates.filter(F.col("leader").isNotNull() | (F.col("size") > 1))
    duplicates = stash(
        duplicates.select(
            "fingerprint", "first", F.coalesce("leader", "fingerprint").alias("leader")
        )
    )
    canonical_rows = build_lookup_table(
        duplicates.groupBy("leader").agg(F.min("first").alias("keeper"))
    )
    canonical_rows = build_lookup_table(
        lookup_join(duplicates, canonical_rows, ["leader"]).select(
            "fingerprint", "keeper"
        )
    )

    canonical = F.coalesce("keeper", sort_key)
    return unnest_row(
        lookup_join(rows, canonical_rows, ["fingerprint"]),
        fingerprint=F.col("fingerprint"),
        component_id=canonical["id"],
        kept=canonical["row_no"] == F.col("row_no"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return one row per connected component, as chosen by :func:`mark_near_copies`, with all columns unchanged."""
    mark_duplicates = partial(
        mark_near_copies, shingle_words=shingle_words, max_distance=max_distance
    )
    return filter_by_keep_flag(docs, mark_duplicates, id_column, text_column)
