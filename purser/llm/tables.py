"""Readers for the corpus tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.sources import files

QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5

# Parquet bytes that justify a separate text-processing task; far below Spark's default split size.
_TASK_BYTES = 512 << 10
_SMALL_TABLE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``name.parquet``, which may be a file or a directory."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with few files so that it is not processed by a single task."""
    docs = read_corpus_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    n_bytes = files.size(spark, files.join(folder, "documents.parquet"))
    n_tasks = min(n_bytes // _TASK_BYTES + 1, parallelism)
    return (
        docs.repartition(n_tasks)
        if n_bytes < _SMALL_TABLE_BYTES and len(docs.inputFiles()) < n_tasks
        else docs
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)
