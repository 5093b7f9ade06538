"""Retry-safe Parquet writes: overwrite, append and upsert by key."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.relational import latest_per_key
from purser.sources import files

# Name prefixes of the files and folders that Spark writes.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging")


def replace_output(df: DataFrame, path: str, **options: str | bool) -> None:
    """Write ``df`` to ``path`` with the given writer options, replacing existing output only once the write completes.

    The previous output is moved to a sibling ``_superseded`` folder. If ``path`` contains anything other than
    Spark output, it is left untouched and ``FileExistsError`` is raised.
    """
    spark = df.sparkSession
    existing_names = files.list_names(df.sparkSession, path)
    if unexpected_names := [
        name for name in existing_names if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not the output of an earlier run"
        )
    write_path = files.new_staging_path(path) if existing_names else path
    df.write.save(write_path, mode="append", **options)
    if existing_names:
        parent, name = posixpath.split(path.rstrip("/"))
        files.rename(
            spark, path, files.join(parent, "_superseded", f"{name}-{uuid.uuid4().hex}")
        )
        files.rename(spark, write_path, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result as Parquet and return a DataFrame that reads it back."""
    replace_output(df, path, format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read all rows that :func:`append_new_rows` wrote under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def append_new_rows(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows whose key does not already exist under ``path``.

    Each call writes to its own folder, so uncommitted files from an interrupted call are never published.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        df = df.join(
            read_appended(spark, path, df.select(*key).schema.toDDL()),
            list(key),
            "left_anti",
        )
    df.write.parquet(files.join(path, f"load-{uuid.uuid4().hex}"))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per ``key``, ordered by the ``newest`` columns.

    Each write creates a versioned folder that becomes visible only once Spark writes its ``_SUCCESS``
    marker, so writes are atomic, and retries are idempotent. A merge writes only a delta; after
    ``compact_after`` merges, the deltas are compacted into a new full snapshot. Versions older than
    the latest snapshot are no longer read. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    newest: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Return the latest row per key. Snapshot rows whose keys have no changes skip deduplication."""
        folders = self._current_folders()
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        snapshot = reader.parquet(folders.pop())
        if not folders:
            return snapshot
        changes = reader.parquet(*folders)
        changed_keys = changes.select(F.struct(*self.key).alias("_changed")).distinct()
        join_condition = F.struct(*self.key) == F.col("_changed")
        candidates = snapshot.join(
            changed_keys, join_condition, "left_semi"
        ).unionByName(changes)
        return snapshot.join(changed_keys, join_condition, "left_anti").unionByName(
            latest_per_key(candidates, self.key, self.newest)
        )

    def write_full(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, whose keys must be unique."""
        self._write(df, "full")

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``: insert new keys and update existing ones where the incoming row is newer."""
        self._write(latest_per_key(changes, self.key, self.newest), "changes")
        if len(self._current_folders()) > self.compact_after:
            self.write_full(self.read())

    def _versions(self) -> list[str]:
        return files.list_names(self.spark, self.path, "[0-9]*-{full,changes}")

    def _write(self, df: DataFrame, version_type: str) -> None:
        latest_version = max(
            (int(name.split("-")[0]) for name in self._versions()), default=0
        )
        df.write.parquet(
            files.join(self.path, f"{latest_version + 1:010d}-{version_type}")
        )

    def _current_folders(self) -> list[str]:
        folders = []
        for name in reversed(self._versions()):
            if files.exists(self.spark, files.join(self.path, name, "_SUCCESS")):
                folders.append(files.join(self.path, name))
                if name.endswith("full"):
                    break
        return folders
