"""Cluster runtime helpers for shared storage, checkpointing, concurrency and package distribution."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from purser.functions.columns import quoted
from purser.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_INLINE_ROWS = 2000

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="purser-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job run under the checkpoint directory."""
    return output_dir or files.join(
        get_checkpoint_dir(spark), f"{job_name}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for an intermediate result.

    All paths are under ``scratch/<application id>`` in the checkpoint directory, so they can be cleaned up
    together once the application has ended.
    """
    app_id = spark.sparkContext.applicationId
    return files.join(
        get_checkpoint_dir(spark), "scratch", app_id, f"{name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    Prefer this to :func:`checkpoint` for input-sized tables: Parquet is smaller and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "stash")
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with row and byte counts, so callers can choose a safe execution strategy."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_byte_size_sql('item', dtype.elementType)}), 8)"
    return (
        "8L"
        if isinstance(dtype, AtomicType)
        else _byte_size_sql(f"string({expr})", StringType())
    )


def measure_size(df: DataFrame) -> SizedTable:
    """Compute the row count and estimated byte size. This scans ``df``, so it should be cheap to re-read."""
    row_size_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    n_rows, n_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_sql}), 0)"
    ).first()
    return SizedTable(df, n_rows, n_bytes)


def materialize(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` and measure the result."""
    return measure_size(checkpoint(df))


def materialize_summary(df: DataFrame) -> SizedTable:
    """Materialize a typically small DataFrame on the driver to avoid a write.

    Falls back to :func:`materialize` above :data:`MAX_INLINE_ROWS` rows.
    """
    first_rows = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if first_rows.num_rows > MAX_INLINE_ROWS:
        return materialize(df)
    return SizedTable(
        df.sparkSession.createDataFrame(first_rows, df.schema),
        first_rows.num_rows,
        first_rows.nbytes,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int = 1
) -> int:
    """Estimate the task count for a workload, clamped between 1 and the number of shuffle partitions."""
    return max(
        min(math.ceil(total_work / work_per_task), get_shuffle_partitions(spark)), 1
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on machines where it is not installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = new_scratch_path(spark, "purser") + ".zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _contexts_with_package.add(sc)
