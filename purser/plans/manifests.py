"""Jobs that load, upsert, union and export passenger manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import binarize
from purser.operators.relational import (
    drop_columns,
    drop_missing,
    filter_missing,
    nullify_non_finite,
)
from purser.runtime import resolve_output_dir, stash
from purser.sources import files
from purser.sources.csv import write_csv, write_indexed_csv
from purser.sources.headers import infer_column_types, validate_lines_by_header
from purser.sources.lines import read_lines, store_lines, validate_lines
from purser.sources.schemas import ATTRIBUTES, TABLE_SCHEMAS, to_ddl
from purser.sources.stored import KeyedTable, append_new_rows, write_table
from purser.sources.tables import (
    read_manifest,
    read_manifests,
    read_run_scores,
    read_table,
)

# A passenger's latest version is chosen by change time, with ties broken by arrival order.
UPDATE_ORDER = ["changed_at", "update_id"]


def manifest_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines and return each line's validation result, including any reject reason.

    The input is a ``manifest_lines`` table or a directory of CSV files. Valid records go to the ``train`` and
    ``score`` tables and invalid lines to ``quarantine``. Lines written by an earlier run are not written again.
    """
    validated = stash(validate_lines(read_lines(spark, input_dir)))
    store_lines(validated, resolve_output_dir(spark, output_dir, "manifest_csv_load"))
    return drop_columns(validated, ["line_text"])


def manifest_load_by_header(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines, resolving each file's columns by header name rather than position.

    Writes ``train``, ``score`` and ``quarantine`` as ``manifest_csv_load`` does. A file with an invalid header
    is quarantined in full.
    """
    validated = stash(validate_lines_by_header(read_lines(spark, input_dir)))
    store_lines(
        validated, resolve_output_dir(spark, output_dir, "manifest_load_by_header")
    )
    return drop_columns(validated, ["line_text"])


def csv_inferred_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file and report the value counts behind each type."""
    return infer_column_types(read_lines(spark, input_dir))


def merge_updates(manifest: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Upsert ``updates`` into the ``manifest`` table in ``folder``, initialising it from ``manifest`` if absent.

    Updates without a passenger ID go to ``quarantine``. The merge is idempotent and independent of update order
    and batching, because each row records the update that produced it.
    """
    schema = to_ddl(TABLE_SCHEMAS["passenger_updates"])
    target = KeyedTable(
        manifest.sparkSession,
        files.join(folder, "manifest"),
        schema,
        ["passenger_id"],
        UPDATE_ORDER,
    )
    if not target.exists():
        target.write_full(manifest)
    missing_id_updates = filter_missing(updates, "passenger_id").distinct()
    append_new_rows(missing_id_updates, files.join(folder, "quarantine"), ["update_id"])
    target.merge(nullify_non_finite(drop_missing(updates, ["passenger_id"])))
    return target.read().select("passenger_id", *ATTRIBUTES, "update_id")


def manifest_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving rows into the scoring manifest, keeping each passenger's latest version."""
    folder = resolve_output_dir(spark, output_dir, "manifest_upsert")
    updates = read_table(spark, input_dir, "passenger_updates")
    return merge_updates(read_manifest(spark, input_dir, "score"), updates, folder)


def stacked_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both manifests, tagged by dataset, and write them to ``passengers``. Their stored types must match."""
    folder = resolve_output_dir(spark, output_dir, "stacked_manifest")
    return write_table(
        read_manifests(spark, input_dir, stored_types=True),
        files.join(folder, "passengers"),
    )


def fare_sorted_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled manifest to ``by_fare``, sorted and numbered by descending fare."""
    folder = resolve_output_dir(spark, output_dir, "fare_sorted_export")
    passengers = read_manifest(spark, input_dir, "train").select(
        "passenger_id", "full_name", "ticket", "fare"
    )
    sort_keys = [F.isnull("fare"), -F.col("fare"), "passenger_id"]
    return write_indexed_csv(passengers, files.join(folder, "by_fare"), sort_keys)


def manifest_with_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_name: str = "logit_a",
) -> DataFrame:
    """Join a saved run's predictions to the labelled manifest and write ``scored_manifest`` for error analysis."""
    folder = resolve_output_dir(spark, output_dir, "manifest_with_scores")
    scores = read_run_scores(spark, input_dir).filter(F.col("run_name") == run_name)
    predictions = scores.select(
        "passenger_id", binarize("probability").alias("prediction")
    )
    scored = read_manifest(spark, input_dir, "train").join(
        predictions, "passenger_id", "left"
    )
    write_csv(scored, files.join(folder, "scored_manifest"))
    return scored
