"""Data-parallel and task-parallel strategies for iterative model fitting.

:class:`CachedShards` partitions the patterns across tasks and sums their partial results, which scales to any
data size. :func:`fit_in_parallel` replicates the patterns to every task and fits a different model in each,
so callers must first check that the pattern table is small.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.arrays import as_matrix
from purser.models.base import Patterns
from purser.operators.splits import FOLD_COLUMN
from purser.runtime import ship_package

Task = TypeVar("Task")
Result = TypeVar("Result")

MAX_TASK_PATTERNS = 500_000
MAX_SMALL_SHARDS = 256
FAN_IN = 64


@dataclass(frozen=True)
class PatternBlock:
    """The patterns in one partition, as NumPy arrays."""

    number: int
    x: np.ndarray
    n: np.ndarray
    positives: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> PatternBlock:
        arrays = (table[name].to_numpy() for name in ("n", "positives", FOLD_COLUMN))
        return cls(table["shard"][0].as_py(), as_matrix(table["x"]), *arrays)

    def without(self, fold: int) -> PatternBlock:
        """Return a block that excludes the given fold."""
        mask = self.fold != fold
        return PatternBlock(
            self.number,
            self.x[mask],
            self.n[mask],
            self.positives[mask],
            self.fold[mask],
        )


def select_block_columns(df: DataFrame, features: Column) -> DataFrame:
    """Select the pattern columns that :class:`PatternBlock` expects. The fold defaults to 0 if its column is absent."""
    fold = F.col(FOLD_COLUMN) if FOLD_COLUMN in df.columns else F.lit(0)
    return df.select(features.alias("x"), fold.alias(FOLD_COLUMN), "n", "positives")


def _partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition to one partition per shard, sorting rows so that random draws are reproducible on task retry."""
    return df.repartitionById(n_shards, "shard").sortWithinPartitions(
        FOLD_COLUMN, "x", "n", "positives"
    )


def split_into_shards(
    patterns: Patterns, features: Column, patterns_per_shard: int
) -> tuple[DataFrame, int]:
    """Hash-partition patterns into representative shards and return the DataFrame and the shard count.

    Patterns with row counts well above average are split across several shards. Once the shard count reaches
    ``MAX_SMALL_SHARDS``, shards grow beyond ``patterns_per_shard`` but still fit in a single task.
    """
    target_shards = min(
        math.ceil(patterns.n_patterns / patterns_per_shard), MAX_SMALL_SHARDS
    )
    n_shards = max(
        target_shards, math.ceil(2 * patterns.n_patterns / MAX_TASK_PATTERNS)
    )
    skew_threshold = 2 * math.ceil(patterns.n_rows / patterns.n_patterns)
    sharded_df = (
        select_block_columns(patterns.frame, features)
        .withColumn("pieces", F.expr(f"least(ceil(n / {skew_threshold}), {n_shards})"))
        .withColumn("piece", F.expr("explode(sequence(0, pieces - 1))"))
        .selectExpr(
            f"int(pmod(hash(x, {FOLD_COLUMN}) + piece, {n_shards})) AS shard",
            "x",
            FOLD_COLUMN,
            "(n + piece) DIV pieces AS n",
            "(positives + piece) DIV pieces AS positives",
        )
    )
    return _partition_by_shard(sharded_df, n_shards), n_shards


def sum_over_shards(
    shards_df: DataFrame, n_shards: int, statistic: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` over all shards in one Spark job.

    Large shard counts use tree aggregation, so no process receives more than ``FAN_IN`` arrays.
    """
    ship_package(shards_df.sparkSession)

    def make_partition_mapper(aggregate: Callable[[pa.Table], np.ndarray]):
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list)
                yield pa.record_batch(
                    {
                        "shard": batch_list[0]["shard"][:1],
                        "part": [pickle.dumps(aggregate(table))],
                    }
                )

        return aggregate_partition

    def sum_partials(table: pa.Table) -> np.ndarray:
        return sum(map(pickle.loads, sorted(table["part"].to_pylist())))

    partials_df = shards_df.mapInArrow(
        make_partition_mapper(statistic), "shard int, part binary"
    )
    while n_shards > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        merged_df = partials_df.withColumn(
            "shard", F.col("shard") % n_shards
        ).repartitionById(n_shards, "shard")
        partials_df = merged_df.mapInArrow(
            make_partition_mapper(sum_partials), partials_df.schema
        )
    return sum(
        pickle.loads(partial_sum) for _, partial_sum in sorted(partials_df.collect())
    )


class CachedShards:
    """Context manager that persists sharded patterns for the duration of a ``with`` block.

    The source patterns are checkpointed, so a lost partition can be recomputed from them.
    """

    def __init__(self, patterns: Patterns, features: Column, patterns_per_shard: int):
        self.frame, self.count = split_into_shards(
            patterns, features, patterns_per_shard
        )

    def __enter__(self) -> Self:
        self.frame.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    def total(self, statistic: Callable[[PatternBlock], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all shards."""
        return sum_over_shards(
            self.frame, self.count, lambda table: statistic(PatternBlock.of(table))
        )


def fit_in_parallel(
    df: DataFrame, tasks: Sequence[Task], fit: Callable[[Task, PatternBlock], Result]
) -> list[Result]:
    """Run ``fit`` once per task, each in a Spark task that receives a full copy of ``df`` through the shuffle.

    ``df`` must come from :func:`select_block_columns`, and the caller must ensure that it has at most
    ``MAX_TASK_PATTERNS`` rows.
    """
    ship_package(df.sparkSession)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = PatternBlock.of(pa.Table.from_batches(list(batches)))
        yield pa.record_batch(
            {
                "task": [block.number],
                "model": [pickle.dumps(fit(tasks[block.number], block))],
            }
        )

    replicated_df = df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(len(tasks) - 1)))
    )
    models_df = _partition_by_shard(replicated_df, len(tasks)).mapInArrow(
        fit_partition, "task bigint, model binary"
    )
    return [pickle.loads(model) for _, model in sorted(models_df.collect())]
