"""Streaming ingestion, scoring and monitoring. Results do not depend on arrival order, batching or restarts.

Each job processes the available data and returns its table; with ``every`` as a trigger interval, it keeps running.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import binarize
from purser.operators.relational import drop_missing
from purser.plans.manifests import UPDATE_ORDER
from purser.plans.networks import restore_small_network
from purser.recipes.codes import LABEL
from purser.recipes.minimal import build_minimal_pipeline
from purser.runtime import resolve_output_dir, get_shuffle_partitions
from purser.sources import files
from purser.sources.lines import read_stored_records, store_lines, validate_lines
from purser.sources.stored import KeyedTable
from purser.sources.tables import read_manifest, read_table, filter_valid_scores
from purser.streaming.runner import read_stream, run_stream, deduplicate_within_batches

_SECONDS_PER_DAY = 86_400


def stream_manifest_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load manifest lines exactly once into ``train``, ``score`` and ``quarantine``, and return the valid records."""
    folder = resolve_output_dir(spark, output_dir, "stream_manifest_load")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            store_lines(batch_df, folder, delivery=f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    lines = deduplicate_within_batches(read_stream(spark, input_dir, "manifest_lines"))
    run_stream(validate_lines(lines), write_batch, folder, every)
    return read_stored_records(spark, folder)


def stream_update_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score updates with the saved small network and upsert each passenger's latest score into ``predictions``.

    The sink table resolves the latest version, so the stream needs no per-passenger state.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_update_scoring")
    preprocessor = build_minimal_pipeline().fit(
        read_manifest(spark, input_dir, "train")
    )
    model = PipelineModel(
        [
            preprocessor,
            restore_small_network(read_table(spark, input_dir, "network_weights")),
        ]
    )
    schema = "passenger_id bigint, changed_at timestamp, update_id bigint, probability double, prediction int"
    predictions = KeyedTable(
        spark, files.join(folder, "predictions"), schema, ["passenger_id"], UPDATE_ORDER
    )

    updates = drop_missing(
        read_stream(spark, input_dir, "passenger_updates"), ["passenger_id"]
    )
    scored_df = model.transform(updates).select(
        "passenger_id", *UPDATE_ORDER, "probability", "prediction"
    )
    run_stream(
        scored_df, lambda batch_df, _: predictions.merge(batch_df), folder, every
    )
    return predictions.read().drop("changed_at")


def stream_run_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain accuracy per run and UTC day in ``daily_accuracy``, including late scores and dropping duplicates."""
    folder = resolve_output_dir(spark, output_dir, "stream_run_accuracy")
    key_cols = ["run_name", "scored_on"]
    schema = "run_name string, scored_on date, n bigint, n_predicted_1 bigint, n_correct bigint, accuracy double"
    # The daily count increases monotonically, so it also serves as the row version.
    table = KeyedTable(
        spark, files.join(folder, "daily_accuracy"), schema, key_cols, ["n"]
    )

    # Cache the labels partitioned and sorted by the join key to avoid rereading and shuffling them in every batch.
    labels = read_manifest(spark, input_dir, "train").select("passenger_id", LABEL)
    labels = (
        labels.repartition(get_shuffle_partitions(spark), "passenger_id")
        .sortWithinPartitions("passenger_id")
        .cache()
    )

    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )
    prediction = binarize("probability")
    daily_accuracy = (
        deduplicate_within_batches(
            filter_valid_scores(
                drop_missing(read_stream(spark, input_dir, "run_scores"), ["scored_at"])
            )
        )
        .dropDuplicates(["run_name", "passenger_id"])
        .join(labels, "passenger_id")
        .withColumn("scored_on", utc_date)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n"),
            F.sum(prediction).alias("n_predicted_1"),
            F.count_if(prediction == F.col(LABEL)).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )
    try:
        run_stream(
            daily_accuracy, lambda batch_df, _: table.merge(batch_df), folder, every
        )
    finally:
        labels.unpersist()
    return table.read()
