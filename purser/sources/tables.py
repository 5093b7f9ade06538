"""Readers that load the input tables from a folder using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from purser.operators.relational import nullify_non_finite, union_datasets
from purser.sources import files
from purser.sources.csv import read_csv
from purser.sources.schemas import TABLE_SCHEMAS, to_ddl

# Composite key for the union of both manifests, and predicates that select each dataset.
ROW_KEY = ["dataset", "passenger_id"]
IS_TRAIN = "dataset = 'train'"
IS_SCORE = "dataset = 'score'"

_MANIFEST_TABLES = {"train": "train_passengers", "score": "score_passengers"}
# Conventional short file names for the manifest CSVs.
_SHORT_NAMES = {"train_passengers": "train", "score_passengers": "test"}


def read_table(
    spark: SparkSession, folder: str, name: str, *, stored_types: bool = False
) -> DataFrame:
    """Read ``name.parquet``, falling back to ``name.csv``. Either may be a file or a folder.

    CSV columns are matched by header. With ``stored_types``, Parquet keeps the schema it was written with.
    """
    schema = to_ddl(TABLE_SCHEMAS[name])
    path = files.join(folder, f"{name}.parquet")
    if files.exists(spark, path):
        return (spark.read if stored_types else spark.read.schema(schema)).parquet(path)
    for stem in (name, _SHORT_NAMES.get(name, name)):
        path = files.join(folder, f"{stem}.csv")
        if files.exists(spark, path):
            return read_csv(spark, path, schema)
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_manifest(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read the 'train' or 'score' manifest, replacing non-finite numbers with null."""
    return nullify_non_finite(read_table(spark, folder, _MANIFEST_TABLES[dataset]))


def read_manifests(
    spark: SparkSession, folder: str, *, stored_types: bool = False
) -> DataFrame:
    """Read and union both manifests, adding a ``dataset`` column; ``survived`` is null in the scoring rows."""
    tables = {
        dataset: read_table(spark, folder, name, stored_types=stored_types)
        for dataset, name in _MANIFEST_TABLES.items()
    }
    return nullify_non_finite(union_datasets(**tables))


def filter_valid_scores(run_scores: DataFrame) -> DataFrame:
    """Keep the scores whose probability is in [0, 1], which excludes null and NaN."""
    return run_scores.where(F.col("probability").between(0, 1))


def read_run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct valid probabilities for each saved model run and passenger."""
    scores = filter_valid_scores(read_table(spark, folder, "run_scores"))
    return scores.select("run_name", "passenger_id", "probability").distinct()


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from one dictionary per row, for small results such as model coefficients."""
    spark_schema = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
