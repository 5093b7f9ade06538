"""Line-level ingestion of CSV manifests: numbering, validation and storage.

Spark's CSV reader repairs or drops malformed lines without reporting why. This module keeps every line,
either as a typed record or with its reject reason.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purser.functions.numeric import finite
from purser.operators.relational import union_datasets
from purser.runtime import run_concurrently
from purser.sources import files
from purser.sources.schemas import TABLE_SCHEMAS, to_ddl
from purser.sources.stored import append_new_rows, read_appended
from purser.sources.tables import IS_SCORE, IS_TRAIN, read_table

_LINE_KEY_TYPES = {"file_name": "string", "line_no": "bigint"}
LINE_KEY = list(_LINE_KEY_TYPES)
RECORD_SCHEMA = TABLE_SCHEMAS["train_passengers"]

# Matches a fully quoted or quote-free field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_NUMBER_PATTERNS = {
    "int": r"\A[0-9]++\z",
    "bigint": r"\A[0-9]++\z",
    "double": r"\A[0-9]++(\.[0-9]++)?\z",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``manifest_lines`` table in ``folder``, falling back to the lines of its CSV files."""
    if files.exists(spark, files.join(folder, "manifest_lines.parquet")):
        return read_table(spark, folder, "manifest_lines")
    return read_numbered_lines(spark, folder)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the CSV files in ``folder``, numbered from 1 within each file.

    Large files are read in splits, so lines are numbered per split and offset by the line count of earlier splits.
    """
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    split_counts = lines.groupBy("file_name", "split").count()
    offsets = split_counts.withColumn(
        "shift", F.sum("count").over(file_window) - F.col("count")
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("position")
    line_no = (F.col("shift") + F.row_number().over(split_window)).alias("line_no")
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name", line_no, "line_text"
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    number = F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return finite(number) if data_type == "double" else number


def is_training_file() -> Column:
    """Return a predicate that is true for lines from a labelled (training) manifest."""
    return F.col("file_name").startswith("train")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines, and deduplicate by file name and line number."""
    return lines.filter(
        (F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r")
    ).dropDuplicates(LINE_KEY)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array (unquoted, with null for empty fields) and an ``is_well_quoted`` flag to each line."""
    content = F.col("content")
    raw_fields = F.col("raw")
    return (
        lines.withColumn("content", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn(
            "raw",
            F.regexp_extract_all(
                F.concat(content, F.lit(",")), F.lit(_FIELD_PATTERN), 1
            ),
        )
        .withColumns(
            {
                "fields": F.transform(raw_fields, _unquote),
                "is_well_quoted": F.array_join(raw_fields, ",") == content,
            }
        )
        .drop("content", "raw")
    )


def validate_fields(parsed_df: DataFrame) -> DataFrame:
    """Cast and validate ``fields``, given in ``RECORD_SCHEMA`` order. A non-null ``fault`` becomes the reject reason."""
    raw_values = {
        name: F.get("fields", position) for position, name in enumerate(RECORD_SCHEMA)
    }
    typed_df = parsed_df.withColumns(
        {
            name: _cast_field(raw_values[name], data_type)
            for name, data_type in RECORD_SCHEMA.items()
        }
    )

    numeric_cols = [
        name for name, data_type in RECORD_SCHEMA.items() if data_type != "string"
    ]
    has_bad_number = reduce(
        operator.or_,
        (raw_values[name].isNotNull() & F.isnull(name) for name in numeric_cols),
    )
    reason = (
        F.when(has_bad_number, "bad_number")
        .when(F.isnull("passenger_id"), "missing_id")
        .when(
            is_training_file() & (F.isnull("survived") | (F.col("survived") > 1)),
            "bad_label",
        )
    )
    return typed_df.withColumn("reject_reason", F.coalesce("fault", reason)).select(
        *LINE_KEY,
        F.when(is_training_file(), "train").otherwise("score").alias("dataset"),
        "reject_reason",
        *(
            F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
            for name in RECORD_SCHEMA
        ),
        "line_text",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records; a line with a ``reject_reason`` has null in all record columns.

    Fields are mapped by position. The reason is the first of 'quoting', 'field_count', 'bad_number', 'missing_id'
    and 'bad_label' that applies. ``lines`` may be a streaming DataFrame.
    """
    fields = F.when(is_training_file(), F.col("fields")).otherwise(
        F.array_insert("fields", 2, None)
    )
    parse_error = F.when(~F.col("is_well_quoted"), "quoting").when(
        F.size("fields") != len(RECORD_SCHEMA), "field_count"
    )
    return validate_fields(
        split_fields(filter_data_lines(lines))
        .withColumn("fields", fields)
        .withColumn("fault", parse_error)
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.filter(F.isnull("reject_reason")).select(
        *LINE_KEY, "dataset", *RECORD_SCHEMA
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and reject reason."""
    return validated_df.filter(F.isnotnull("reject_reason")).select(
        *LINE_KEY, "reject_reason", "line_text"
    )


def store_lines(validated_df: DataFrame, folder: str, delivery: str = "") -> None:
    """Idempotently append validated lines to the ``train``, ``score`` and ``quarantine`` tables.

    A named ``delivery`` is deduplicated only against earlier attempts at the same delivery, not the full
    tables, so the caller must guarantee that different deliveries have no lines in common.
    """
    valid_df = get_valid_records(validated_df)
    tables = {
        "train": valid_df.filter(IS_TRAIN).drop("dataset"),
        "score": valid_df.filter(IS_SCORE).drop("dataset", "survived"),
        "quarantine": get_rejected_lines(validated_df),
    }

    def append_to_table(name: str) -> None:
        append_new_rows(tables[name], files.join(folder, name, delivery), LINE_KEY)

    run_concurrently(validated_df.sparkSession, append_to_table, tables)


def read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records that :func:`store_lines` wrote to ``folder``."""
    tables = {
        dataset: read_appended(
            spark,
            files.join(folder, dataset),
            to_ddl(_LINE_KEY_TYPES | TABLE_SCHEMAS[f"{dataset}_passengers"]),
        )
        for dataset in ("train", "score")
    }
    return union_datasets(**tables).select(*LINE_KEY, "dataset", *RECORD_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected lines that :func:`store_lines` wrote to ``folder``."""
    schema = to_ddl(
        _LINE_KEY_TYPES | {"reject_reason": "string", "line_text": "string"}
    )
    return read_appended(spark, files.join(folder, "quarantine"), schema)
