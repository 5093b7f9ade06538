"""One job per corpus operator. Each runs on a full table with production settings and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.decontamination import find_leaks
from purser.llm.exact_copies import mark_exact_copies
from purser.llm.language_model import encode_corpus, score_corpus, train_language_model
from purser.llm.near_copies import mark_near_copies
from purser.llm.packing import pack_pieces, tokenize_pieces
from purser.llm.quality import fit_quality_model, score_quality
from purser.llm.repeated_spans import remove_repeated_spans
from purser.llm.rows import content_key, text_or_empty
from purser.llm.secret_spans import BASE_PATTERNS, find_secrets
from purser.llm.shards import write_shards
from purser.llm.tables import (
    LANGUAGE_MODEL_FOLDS,
    QUALITY_FOLDS,
    is_held_out,
    read_corpus_table,
    read_documents,
)
from purser.llm.unigrams import count_words, score_words, word_vocabulary
from purser.llm.warc import read_warc, write_warc
from purser.runtime import resolve_output_dir
from purser.sources import files

N_SHARDS = 16


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents whose SimHashes of 4-word shingles differ by at most 4 bits."""
    marked = mark_near_copies(
        read_documents(spark, input_dir), shingle_words=4, max_distance=4
    )
    return marked.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept."""
    docs = read_corpus_table(spark, input_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty("text"), 256)
    )
    marked = mark_exact_copies(docs, keep=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the ``BASE_PATTERNS`` matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(_format_spans(filter_secrets(*BASE_PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document; return word counts and a digest of the remaining text."""
    deduped = remove_repeated_spans(
        read_documents(spark, input_dir).select("doc_id", "text"), window=13
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to dictionary-compressed WARC files in ``archive``, then read back the record metadata."""
    archive_dir = files.join(
        resolve_output_dir(spark, output_dir, "warc_archive"), "archive"
    )
    write_warc(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with gradient-boosted trees trained on two thirds of the labels."""
    docs = read_documents(spark, input_dir)
    held_out = is_held_out(QUALITY_FOLDS)
    model = fit_quality_model(
        docs, read_corpus_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def shuffled_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to 16 ``shards`` of equal row counts and return each document's location."""
    shards_dir = files.join(
        resolve_output_dir(spark, output_dir, "shuffled_shards"), "shards"
    )
    content = text_or_empty("text").cast("binary")
    return write_shards(
        read_corpus_table(spark, input_dir, "documents"), shards_dir, N_SHARDS
    ).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 2048-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_pieces(read_documents(spark, input_dir))
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with a self-attention model and a unigram baseline, both trained on an 80% split."""
    metadata_columns = {
        "held_out": is_held_out(LANGUAGE_MODEL_FOLDS),
        "key": content_key("doc_id", "text"),
    }
    docs = read_documents(spark, input_dir).withColumns(metadata_columns)
    counts = count_words(docs.filter(~F.col("held_out")))
    corpus = encode_corpus(
        docs, keep=list(metadata_columns), words=word_vocabulary(counts)
    )
    lm_scores = score_corpus(corpus, train_language_model(corpus.without("held_out")))
    lm_scores = lm_scores.groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("context_gain", "n_subwords"))
    )
    scored = score_words(docs, counts, keep=["doc_id", *metadata_columns]).join(
        lm_scores, "key"
    )
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    # The network's output layer reweights each word's unigram frequency by its context.
    score = (F.col("base_score") + F.col("context_gain")).alias("score")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        score,
        "n_subwords",
    )


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of an item's words."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    item_ids = F.array_distinct("leaks.item_id")
    return find_leaks(
        read_documents(spark, input_dir), benchmark, keep=["doc_id"]
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("items"),
        F.array_min("leaks.distance").alias("edit_distance"),
    )
