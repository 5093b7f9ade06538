"""Header-based parsing of raw CSV lines: column mapping by name and type inference for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.operators.joins import lookup_join
from purser.runtime import materialize
from purser.sources.lines import (
    RECORD_SCHEMA,
    filter_data_lines,
    is_training_file,
    split_fields,
    validate_fields,
)
from purser.sources.schemas import CSV_HEADERS

# Field values treated as missing, in addition to the empty string.
NULL_MARKERS = ["NaN", "nan", "NA", "N/A", "n/a", "NULL", "null"]
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``headings``, stripping any BOM and skipping empty or malformed headers."""
    text_without_bom = F.regexp_replace(
        "line_text", "\\A\N{BYTE ORDER MARK}", ""
    ).alias("line_text")
    header_lines = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", text_without_bom)
        .distinct()
    )
    parsed_df = split_fields(header_lines.filter(~F.col("line_text").isin("", "\r")))
    return parsed_df.filter("is_well_quoted").select(
        "file_name", F.col("fields").alias("headings")
    )


def validate_lines_by_header(lines: DataFrame) -> DataFrame:
    """Validate lines like :func:`purser.sources.lines.validate_lines`, but allow reordered and extra columns.

    All lines of a file are rejected as 'bad_header' unless its header has every required name exactly once.
    """
    header = F.col("headings")
    positions = F.col("positions")
    required = F.array(
        *(
            F.when(is_training_file() | F.lit(name != "survived"), CSV_HEADERS[name])
            for name in RECORD_SCHEMA
        )
    )
    is_valid_header = F.forall(
        F.array_compact(required),
        lambda name: F.size(F.filter(header, lambda h: h == name)) == 1,
    )
    header_positions = F.transform(
        required, lambda name: F.array_position(header, name).cast("int")
    ).alias("positions")
    layouts = (
        parse_headers(lines)
        .filter(is_valid_header)
        .select("file_name", header_positions, F.size(header).alias("width"))
    )

    parsed_df = lookup_join(
        split_fields(filter_data_lines(lines)), materialize(layouts), ["file_name"]
    )
    ordered_fields = F.transform(
        positions, lambda position: F.try_element_at("fields", position)
    )
    parse_error = (
        F.when(positions.isNull(), "bad_header")
        .when(~F.col("is_well_quoted"), "quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    return validate_fields(
        parsed_df.withColumns({"fields": ordered_fields, "fault": parse_error})
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and text values per file and column, and infer a type that fits them all.

    Only correctly quoted lines with as many fields as the header are counted. Counts are aggregated by file and
    field count before the join with the headers, so a very large file does not skew the join.
    """
    field = F.col("field")
    count_cols = ["n_missing", "n_integer", "n_decimal", "n_text"]
    category = (
        F.when(field.isNull() | field.isin(NULL_MARKERS), "n_missing")
        .when(
            field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(),
            "n_integer",
        )
        .when(field.rlike(_DECIMAL_PATTERN), "n_decimal")
        .otherwise("n_text")
    )
    valid_fields = F.when(F.col("is_well_quoted"), F.col("fields"))
    key_cols = ["file_name", "width", "position"]
    counts = (
        split_fields(filter_data_lines(lines))
        .select(
            "file_name",
            F.size("fields").alias("width"),
            F.posexplode(valid_fields).alias("position", "field"),
        )
        .select(*key_cols, category.alias("kind"))
        .groupBy(*key_cols)
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in count_cols))
    )
    columns_df = parse_headers(lines).select(
        "file_name",
        F.size("headings").alias("width"),
        F.posexplode("headings").alias("position", "column_name"),
    )
    is_integer = (F.col("n_integer") > 0) & (F.col("n_decimal") == 0)
    data_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(is_integer, "bigint")
        .otherwise("double")
        .alias("data_type")
    )
    stats_df = columns_df.join(counts, key_cols, "left").fillna(0, count_cols)
    return stats_df.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        data_type,
        *count_cols,
    )
