"""Randomly shuffle and shard a corpus with a two-pass external shuffle, using only the DataFrame API.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second pass applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform random permutation of
the corpus, and each shard is a contiguous range of it. Records cross the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purser.llm.rows import (
    nest_row,
    id_as_long,
    salt_duplicate_keys,
    text_or_empty,
    unnest_row,
)
from purser.operators.ordering import add_running_totals
from purser.runtime import stash

# Assumed overhead per record on top of its text. This also bounds the number of records per bucket.
RECORD_BYTES = 256


def fisher_yates_permutations(buckets: DataFrame, seed: int) -> DataFrame:
    """Return ``places``, each element's position after a Fisher-Yates shuffle, for every ``bucket`` and its ``size``.

    Step ``i`` swaps position ``i`` with a random ``target`` from 0 to ``i``. SQL arrays are immutable, so final
    positions are derived without performing the swaps. Element ``i`` moves to its target and stays there unless a
    later step picks the same target, which moves it to that step's position. The next step to target that position
    moves it again, and so on. Pointer doubling finds the ends of all these chains in ``n log n`` operations.
    """
    steps = buckets.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("step"),
    )
    steps = steps.withColumn(
        "target",
        F.pmod(F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1).cast(
            "int"
        ),
    )

    # Each swap accesses two positions; the next access to either one moves the element this swap left there.
    accesses = steps.select(
        "*", F.explode(F.array_distinct(F.array("step", "target"))).alias("place")
    )
    accesses = accesses.withColumn(
        "taken_to",
        F.lead("step").over(Window.partitionBy("bucket", "place").orderBy("step")),
    )
    access_struct = F.struct("step", "place", "taken_to")
    step_access, target_access = (
        F.when(F.col("place") == F.col(name), access_struct)
        for name in ("step", "target")
    )
    chains = accesses.groupBy("bucket").agg(
        F.sort_array(F.collect_list(step_access)).alias("own"),
        F.sort_array(F.collect_list(target_access)).alias("drawn"),
    )
    chain_ends = F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size("own")))),
        F.transform(
            "own", lambda access: F.coalesce(access["taken_to"], access["place"])
        ),
        lambda pointers, _: F.transform(
            pointers, lambda position: F.get(pointers, position)
        ),
    )
    positions = F.transform(
        "drawn",
        lambda access: F.coalesce(F.get("ends", access["taken_to"]), access["place"]),
    )
    return chains.withColumn("ends", F.explode(F.array(chain_ends))).select(
        "bucket", positions.alias("places")
    )


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Append ``shard`` and ``slot`` (a contiguous index within the shard), ordering partitions and rows by both.

    Shard row counts differ by at most one. The order depends on the seed and the data, not on the input
    partitioning. Rows with duplicate text, duplicate ids or null ids are distributed like any others.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    rows = nest_row(
        docs,
        None,
        key=F.xxhash64(F.lit(seed), id_as_long(id_column)),
        text_hash=F.xxhash64(text_or_empty(text_column)),
    )
    n_rows, n_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(text_or_empty(text_column)) + RECORD_BYTES)
    ).first()
    n_buckets = max(math.ceil((n_bytes or 0) / bucket_bytes), n_shards)
    bucketed = salt_duplicate_keys(rows, [F.col("text_hash")]).drop("text_hash")
    bucketed = bucketed.withColumn(
        "bucket", F.pmod("key", F.lit(n_buckets)).cast("int")
    )

    sizes = stash(bucketed.groupBy("bucket").agg(F.count("*").alias("size")))
    sizes = add_running_totals(
        sizes, ["bucket"], {"end": "size"}, n_rows=n_buckets
    ).repartitionById(n_buckets, "bucket")
    permutations = fisher_yates_permutations(sizes, seed).join(
        sizes.hint("merge"), "bucket"
    )

    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    )
    indexed = bucketed.repartitionById(n_buckets, "bucket").withColumn(
        "arrival", index_in_bucket
    )
    position = F.col("end") - F.col("size") + F.get("places", "arrival")
    shuffled = indexed.join(permutations.hint("merge"), "bucket").select(
        "row", position.alias("position")
    )
    shuffled = shuffled.withColumn(
        "shard", F.expr(f"int(position * {n_shards} div {max(n_rows, 1)})")
    )
    slot = F.expr(f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    return unnest_row(shuffled, shard=F.col("shard"), slot=slot).sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, **shuffle_options: str | int
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to a new directory and return the written table.

    Each non-empty shard is written as a ``shard=N`` partition of Parquet files. Reading the files in part-number
    order yields the rows in ``slot`` order.
    """
    shuffled = shuffle_into_shards(docs, n_shards, **shuffle_options)
    shuffled.write.parquet(folder, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(folder)
