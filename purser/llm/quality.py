"""Document quality classifier: boosted trees that use text statistics as their only features.

Features are computed on the executors for a bounded sample of the labelled documents, and the trees are trained
on the driver. The model is a few kilobytes; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.llm.arrays import from_binary, to_binary
from purser.llm.flat_trees import Booster, FlatTrees
from purser.llm.rows import (
    bounded_sample,
    nest_row,
    id_as_long,
    text_or_empty,
    unnest_row,
)
from purser.llm.text_statistics import statistics_matrix
from purser.llm.texts import map_chunks
from purser.runtime import stash
from purser.sources import files

MAX_TRAINING_ROWS = 50_000


def _compute_packed_statistics(texts: pa.Array) -> pa.Array:
    matrix = statistics_matrix(texts)
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> FlatTrees:
    """Fit the classifier on at most ``max_training_rows`` labelled documents, sampled by a hash of their ids.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Labels and documents are
    deduplicated; a document with both labels is used in both classes. The model does not depend on partitioning.
    """
    texts = docs.select(
        id_as_long(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    valid_labels = labels.select(
        id_as_long(id_column).alias("id"),
        as_column(label_column).cast("double").alias("label"),
    )
    valid_labels = stash(
        valid_labels.filter(F.col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = stash(
        bounded_sample(valid_labels, F.struct("id", "label"), max_training_rows)
    )

    statistics = map_chunks(
        docs.sparkSession, _compute_packed_statistics, "binary", F.col("text")
    ).alias("statistics")
    examples = stash(
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", statistics)
        .distinct()
    )
    sample = bounded_sample(
        examples, F.struct(*examples.columns), max_training_rows
    ).toArrow()
    features, _ = from_binary(sample["statistics"].combine_chunks(), np.float32)
    return booster.fit(
        features.reshape(len(sample), len(features) // max(len(sample), 1)),
        sample["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: FlatTrees, *, text_column: str = "text"
) -> DataFrame:
    """Append a non-null ``score``, the probability that the text is high quality. Null text is scored as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics_matrix(texts)))

    return docs.withColumn(
        "score",
        map_chunks(docs.sparkSession, score, "double", text_or_empty(text_column)),
    )


def drop_low_quality(
    docs: DataFrame,
    model: FlatTrees,
    *,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    scored = score_quality(nest_row(docs, None, text=text_or_empty(text_column)), model)
    return unnest_row(scored.filter(F.col("score") >= min_score))


def save_quality_model(spark: SparkSession, model: FlatTrees, path: str) -> None:
    """Save the model's arrays to a new file in NumPy ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **vars(model))
    files.write_bytes(spark, path, buffer.getvalue())


def load_quality_model(spark: SparkSession, path: str) -> FlatTrees:
    """Load a model saved by :func:`save_quality_model`."""
    return FlatTrees(**np.load(io.BytesIO(files.read_bytes(spark, path))))
