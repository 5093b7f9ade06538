from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from purser.llm.shards import (
    fisher_yates_permutations,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import frame, get_executed_plan
from tests.llm.corpus import documents, preserves_conflicting_columns


def assert_balanced_contiguous_shards(sharded, n_shards):
    slots = [
        sorted(row.slot for row in sharded if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert (
        sum(map(len, slots)) == len(sharded)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_permutations_match_sequential_fisher_yates(spark):
    buckets_df = frame(spark, "bucket int, size long", enumerate([1, 2, 3, 64, 1000]))
    steps_df = buckets_df.selectExpr(
        "bucket", "explode(sequence(0, int(size) - 1)) AS step"
    )
    targets = steps_df.selectExpr(
        "*", "pmod(xxhash64(5, bucket, step), step + 1)"
    ).collect()
    for bucket, positions in fisher_yates_permutations(buckets_df, seed=5).collect():
        elements = list(range(len(positions)))
        for _, step, target in sorted(row for row in targets if row.bucket == bucket):
            elements[step], elements[target] = elements[target], elements[step]
        assert [elements[pos] for pos in positions] == list(range(len(positions)))


def test_edge_case_rows_are_written_once_in_slot_order(docs, rows, tmp_path):
    conflicting_df = docs.withColumn("slot", F.lit("old"))
    sharded = write_shards(
        conflicting_df, str(tmp_path / "shards"), 4, bucket_bytes=200_000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(
        rows
    ) and preserves_conflicting_columns(sharded)
    assert_balanced_contiguous_shards(sharded, 4)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for part in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shuffle_is_random_reproducible_and_distributes_skewed_rows(spark):
    docs = documents(
        spark, [(doc_id, "text") for doc_id in range(2000)] + [(None, "same")] * 1000
    )
    sharded, repartitioned, reseeded = (
        shuffle_into_shards(df, 7, seed=seed)
        .select("shard", "slot", "doc_id")
        .collect()
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert_balanced_contiguous_shards(sharded, 7)
    assert sharded == repartitioned != reseeded and sharded == sorted(sharded)
    ids = np.array([row.doc_id for row in sharded if row.doc_id is not None])
    assert (
        abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.1
    )
    assert (
        max(Counter(row.shard for row in sharded if row.doc_id is None).values()) < 190
    )


def test_sharding_handles_small_and_empty_inputs_without_python_udfs(
    spark, no_docs, tmp_path
):
    shuffled_df = shuffle_into_shards(documents(spark, [(1, "a"), (2, None)]), 16)
    assert_balanced_contiguous_shards(shuffled_df.collect(), 16)
    assert not any(
        operator in get_executed_plan(shuffled_df)
        for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )
    assert write_shards(no_docs, str(tmp_path / "none"), 16).collect() == []
