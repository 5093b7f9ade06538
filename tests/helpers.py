"""Test helpers for inspecting results and generating small classification datasets."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import DataType

from purser.sources.tables import from_records


def frame(spark, schema, rows):
    names = DataType.fromDDL(schema).names
    return from_records(spark, (dict(zip(names, row)) for row in rows), schema)


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def assert_parquet_compatible(schema: pa.Schema) -> None:
    """Assert that Spark can write the schema to Parquet: case-insensitively unique names and no null-typed columns."""
    assert (
        len({name.lower() for name in schema.names}) == len(schema)
        and pa.null() not in schema.types
    )


def to_pandas(df, *sort_cols) -> pd.DataFrame:
    assert_parquet_compatible((table := df.toArrow()).schema)
    return (
        table.to_pandas()
        .sort_values(list(sort_cols) or df.columns[0])
        .reset_index(drop=True)
    )


def values(df, column, sort_col="id"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[sort_col])]


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def approx_values(expected: list) -> list:
    return [
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
        for value in expected
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    assert_parquet_compatible(actual.schema)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = approx_values(expected_values)
        assert actual[field.name].to_pylist() == expected_values, field.name


def read_csv_folder(folder) -> pd.DataFrame:
    """Read and concatenate all CSV part files in file name order."""
    parts = [pd.read_csv(path) for path in sorted(Path(folder).glob("part-*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FEATURES = ["a", "b", "c"]
INPUTS = {"features": FEATURES, "label": "y"}


def make_noisy_data(n_rows=600, seed=0, levels=5) -> pd.DataFrame:
    """Generate low-cardinality integer features and noisy labels sampled from a logistic model."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, levels, (n_rows, 3))
    log_odds = (x / (levels - 1) - 0.5) @ [5.0, -3.0, 0.0] - 0.3
    labels = (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype("int32")
    return pd.DataFrame(
        {"id": rng.permutation(n_rows) * 3, **dict(zip(FEATURES, x.T)), "y": labels}
    ).sort_values("id", ignore_index=True)


def make_xor_data(n_rows=400, seed=0) -> pd.DataFrame:
    """Generate four clusters with XOR labels, which are not linearly separable."""
    rng = np.random.default_rng(seed)
    centroids = rng.integers(0, 2, (n_rows, 3))
    x = centroids + rng.normal(0, 0.1, centroids.shape)
    labels = (centroids[:, 0] ^ centroids[:, 1]).astype("int32")
    return pd.DataFrame(
        {"id": np.arange(n_rows), **dict(zip(FEATURES, x.T)), "y": labels}
    )


def stratified_folds(labels: np.ndarray, n_folds: int) -> np.ndarray:
    """Return each row's stratified fold index. Rows must be sorted by key."""
    folds = np.empty(len(labels), int)
    for label in np.unique(labels):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), n_folds)
        ):
            folds[indices] = fold
    return folds


def fit_reference_logit(x: np.ndarray, y: np.ndarray, l2: float = 0.0) -> np.ndarray:
    """Fit a logistic regression on unaggregated rows with Newton's method and return the intercept and weights."""
    design = np.c_[np.ones(len(x)), x]
    penalty = np.diag([0.0] + [l2] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = logit_probability(weights, x)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - y) + penalty @ weights
        )
    return weights


def logit_probability(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - x @ weights[1:]))


def mean_log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels == 1, probabilities, 1 - probabilities).clip(1e-15))
    )


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean(
        (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2
    )
