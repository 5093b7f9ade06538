"""CSV readers and writers that support lossless round trips, using a header row and doubled-quote escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructField

from purser.functions.columns import ColumnOrName, as_column
from purser.operators.ordering import add_row_index
from purser.runtime import checkpoint
from purser.sources.schemas import CSV_HEADERS
from purser.sources.stored import replace_output

# Column headers for prediction files.
ID_HEADER = "PassengerId"
PREDICTION_HEADER = "Survived"

# Lowercase markers parsed as null in numeric columns.
_NUMERIC_NULL_MARKERS = ["na", "n/a", "nan", "none", "null"]
# Use Unicode noncharacters as the reader's nullValue so that quoted empty fields remain empty strings.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, *, verbatim: bool = False
) -> DataFrame:
    """Read CSV files with a header. Without ``schema``, types are inferred, which requires a second scan.

    By default, empty fields are null and each record is one line, which lets Spark split large files.
    ``verbatim`` preserves quoted empty strings and quoted line breaks, as written by :func:`write_csv`.

    Schema fields are matched to the header by name or standard alias, ignoring order and case. The job fails on
    missing or duplicate columns, inconsistent headers across files, or records that do not match the schema.
    """
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    if verbatim:
        reader = reader.options(nullValue=_NULL_SENTINEL, multiLine=True, lineSep="\n")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path)
    fields = DataType.fromDDL(schema)
    return raw_df.select(
        *(
            _parse_field(_find_column_by_header(raw_df, field.name, path), field).alias(
                field.name
            )
            for field in fields
        )
    )


def _find_column_by_header(raw_df: DataFrame, name: str, path: str) -> Column:
    aliases = {name.lower(), CSV_HEADERS.get(name, name).lower()}
    matches = [header for header in raw_df.columns if header.lower() in aliases]
    if len(matches) != 1:
        raise ValueError(
            f"the header of {path} must have exactly one column for {name}, but is {raw_df.columns}"
        )
    return as_column(matches[0])


def _parse_field(column: Column, field: StructField) -> Column:
    """Cast a string column to its declared type.

    Accepts numeric null markers and integers formatted like ``3.0``, since other tools write both.
    """
    if isinstance(field.dataType, NumericType):
        normalised = (
            F.regexp_replace(column, r"\.0+$", "")
            if isinstance(field.dataType, IntegralType)
            else column
        )
        column = F.when(~F.lower(column).isin(_NUMERIC_NULL_MARKERS), normalised)
    return column.cast(field.dataType)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, replacing any existing output."""
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    replace_output(df, path, format="csv", header=True, escape='"', **options)


def write_indexed_csv(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Write rows sorted by ``order_by`` with a leading zero-based ``row_no``, and return the indexed rows.

    Reading the output files in filename order preserves the sort order.
    """
    indexed = checkpoint(
        add_row_index(df, order_by).select("row_no", *map(as_column, df.columns))
    )
    write_csv(indexed.sortWithinPartitions("row_no"), path)
    return indexed


def write_predictions(
    scored: DataFrame, path: str, key: str = "passenger_id", label: str = "prediction"
) -> None:
    """Write a prediction file with one line per row. Null predictions are written as empty fields."""
    write_csv(scored.select(key, label).toDF(ID_HEADER, PREDICTION_HEADER), path)


def write_indexed_predictions(
    scored: DataFrame, path: str, key: str = "passenger_id", label: str = "prediction"
) -> DataFrame:
    """Write a prediction file in key order with a leading row number, and return its rows."""
    submission = scored.select(key, label).toDF(ID_HEADER, PREDICTION_HEADER)
    return write_indexed_csv(submission, path, [ID_HEADER]).toDF("row_no", key, label)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file as ``passenger_id`` and ``prediction``."""
    schema = f"{ID_HEADER} bigint, {PREDICTION_HEADER} int"
    return read_csv(spark, path, schema).toDF("passenger_id", "prediction")
