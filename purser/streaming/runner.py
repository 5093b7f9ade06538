"""Helpers for reading an input table as a stream and writing a stream to an idempotent sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from purser.sources import files
from purser.sources.schemas import TABLE_SCHEMAS, to_ddl

MAX_BATCH_BYTES = 64 << 30

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name.parquet``, either a landing folder or a single file, as a stream with its declared schema."""
    path = files.join(folder, f"{name}.parquet")
    if not files.is_folder(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = files.join(folder, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop exact duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step, so all duplicates of a row would otherwise be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store: without a watermark, state never expires and may not fit in memory."""
    is_configured = spark.conf.get(_STATE_STORE, None) is not None
    if not is_configured:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_STATE_STORE)


def run_stream(
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> None:
    """Pass new and updated rows to ``store``, which must be idempotent because a restart may replay a batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    '1 minute'. Offsets and state are checkpointed under ``folder``.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(store)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.option(
            "checkpointLocation", files.join(folder, "stream_state")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
