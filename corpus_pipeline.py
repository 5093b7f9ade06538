"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the input directory, which also contains the
``labels`` and ``benchmark`` tables. The four filter stages drop rows and leave all columns unchanged. Null text is
treated as empty, rows without an id are processed normally, duplicate rows are removed by exact deduplication, and
empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.decontamination import drop_contaminated
from purser.llm.exact_copies import drop_exact_duplicates
from purser.llm.near_copies import drop_near_duplicates
from purser.llm.packing import pack_pieces, tokenize_pieces
from purser.llm.quality import drop_low_quality, fit_quality_model
from purser.llm.tables import (
    QUALITY_FOLDS,
    is_held_out,
    read_corpus_table,
    read_documents,
)
from purser.runtime import resolve_output_dir
from purser.session import build_session
from purser.sources import files


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, keep all documents."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return pack_pieces(
        tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each as Parquet under its name for the next stage to read.

    Rerunning with the same output directory resumes an interrupted run after its last completed stage.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = files.join(output_root, name)
        if not files.exists(spark, path):
            staging_path = files.new_staging_path(path)
            stage(spark, docs, sf_dir).write.parquet(staging_path, compression="zstd")
            files.rename(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:3]).drop("token_ids").show()
