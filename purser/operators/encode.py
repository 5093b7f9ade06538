"""Categorical encoders. Vocabularies are stored as DataFrames to support high-cardinality columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, count
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import RFormula
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purser.functions.columns import as_column
from purser.functions.recode import indicators, map_values
from purser.operators.joins import lookup_join
from purser.operators.ordering import add_row_index
from purser.operators.relational import (
    all_not_missing,
    drop_missing,
    known,
    melt,
    nullify_non_finite,
)
from purser.runtime import SizedTable, checkpoint
from purser.stages import Setting, Stage, fit_transform

MAX_DUMMY_COLUMNS = 1000
_ENTRY_BYTES = 24


class LabelEncoder(Stage, Estimator):
    """Assigns zero-based codes to each column's distinct values, sorted as strings in code point order."""

    columns = Setting("maps each column to encode to the name of its code")
    fit_where = Setting("a SQL condition that picks the rows to learn from", "true")

    def _fit(self, df: DataFrame) -> LabelEncoderModel:
        s = self.settings
        values = checkpoint(
            melt(df.filter(s.fit_where), list(s.columns), "string").distinct()
        )
        size_agg = F.array(F.count("*"), F.sum(F.octet_length("value") + _ENTRY_BYTES))
        sizes = dict.fromkeys(s.columns, [0, 0]) | dict(
            values.groupBy("column_name").agg(size_agg).collect()
        )
        n_values = sum(n for n, _ in sizes.values())
        vocabulary = checkpoint(
            add_row_index(values, ["value"], ["column_name"], "code", n_values)
        )
        return LabelEncoderModel(columns=s.columns, vocabulary=vocabulary, sizes=sizes)


class LabelEncoderModel(Stage, Model):
    """Appends the label-encoded columns. Null and unseen values are encoded as null.

    Each code is also the index of the active indicator in the column's one-hot encoding.
    """

    columns = Setting("maps each encoded column to the name of its code")
    vocabulary = Setting("the code of every column_name and value")
    sizes = Setting("the number of values of each column, and their bytes")

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        for name, output in s.columns.items():
            entries = s.vocabulary.filter(F.col("column_name") == name)
            codes = SizedTable(
                entries.select("value", "code").toDF("_text", output), *s.sizes[name]
            )
            df = lookup_join(
                df.withColumn("_text", as_column(name).cast("string")), codes, ["_text"]
            ).drop("_text")
        return df

    def feature_vectors(
        self, df: DataFrame, numeric_cols: Sequence[str], output: str = "features"
    ) -> DataFrame:
        """Append a sparse vector of numeric and one-hot features to a DataFrame transformed by this model."""
        s = self.settings
        return assemble_features(
            df,
            numeric_cols,
            {s.columns[name]: s.sizes[name][0] for name in s.columns},
            output,
        )

    def feature_names(self, numeric_cols: Sequence[str]) -> DataFrame:
        """Return the ``feature_name`` for each vector index ``feature_no``. Indicators are named ``column=value``."""
        s = self.settings
        offsets = accumulate(
            (s.sizes[name][0] for name in s.columns), initial=len(numeric_cols)
        )
        indicator_names = s.vocabulary.select(
            (
                map_values("column_name", dict(zip(s.columns, offsets))) + F.col("code")
            ).alias("feature_no"),
            F.concat_ws("=", "column_name", "value").alias("feature_name"),
        )
        numeric_names = indicator_names.sparkSession.range(1, numPartitions=1).select(
            F.posexplode(F.lit(list(numeric_cols)))
        )
        return indicator_names.union(numeric_names)


def assemble_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    cardinalities: Mapping[str, int] | None = None,
    output: str = "features",
) -> DataFrame:
    """Append an MLlib vector of ``numeric_cols`` and the one-hot encoding of each code column in ``cardinalities``.

    A null code sets no indicator. A missing numeric value makes the whole vector null. MLlib's VectorAssembler
    stores schema metadata for every indicator, which does not scale to large vocabularies.
    """
    cardinalities = cardinalities or {}
    *offsets, size = accumulate(cardinalities.values(), initial=len(numeric_cols))
    indicator_indices = (
        as_column(name) + offset for name, offset in zip(cardinalities, offsets)
    )
    indices = F.array_compact(
        F.array(*map(F.lit, range(len(numeric_cols))), *indicator_indices)
    )
    values = F.array(
        *(as_column(name).cast("double") for name in numeric_cols),
        *[F.lit(1.0)] * len(offsets),
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": F.slice(values, 1, F.size(indices)),
    }
    sparse = F.struct(*(value.alias(name) for name, value in fields.items()))
    # A JSON round trip is the only built-in way to convert a struct to VectorUDT without leaving the JVM.
    vector = F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return df.withColumn(
        output, F.when(all_not_missing(df, numeric_cols), vector["vector"])
    )


def sorted_levels(df: DataFrame, column: str) -> list:
    """Return a column's sorted distinct non-missing values, raising if there are too many for dummy encoding."""
    distinct = (
        drop_missing(df, [column]).select(as_column(column).alias("level")).distinct()
    )
    levels = [
        row.level for row in distinct.orderBy("level").take(MAX_DUMMY_COLUMNS + 1)
    ]
    if len(levels) > MAX_DUMMY_COLUMNS:
        raise ValueError(
            f"{column} has too many values for dummy columns; use LabelEncoder's feature vectors"
        )
    return levels


def _dummy_names(
    levels: Mapping[str, list], existing_names: Iterable[str]
) -> dict[str, list[tuple[str, Any]]]:
    """Pair each level with a case-insensitively unique column name of letters, digits and underscores."""
    used_names = {name.lower() for name in existing_names}
    dummies = {column: [] for column in levels}
    for column, column_levels in levels.items():
        for level in column_levels:
            base_name = re.sub(r"\W", "_", f"{column}_{level}", flags=re.ASCII)
            candidates = (
                f"{base_name}_{suffix}" if suffix > 1 else base_name
                for suffix in count(1)
            )
            name = next(name for name in candidates if name.lower() not in used_names)
            used_names.add(name.lower())
            dummies[column].append((name, level))
    return dummies


class OneHot(Stage, Estimator):
    """Replaces each column with one 0/1 column per level, named ``<column>_<level>``, in sorted order.

    Characters other than ASCII letters and digits become underscores. Spark column names are case-insensitive, so
    collisions get a numeric suffix: the ports 'S' and 's' produce ``embarked_S`` and ``embarked_s_2``.
    """

    columns = Setting("the columns to expand")
    drop_first = Setting(
        "leave out each column's first level, as the baseline of a regression", False
    )
    fit_where = Setting("a SQL condition that picks the rows to learn from", "true")

    def _fit(self, df: DataFrame) -> OneHotModel:
        s = self.settings
        train_df = df.filter(s.fit_where)
        start = int(s.drop_first)
        levels = {name: sorted_levels(train_df, name)[start:] for name in s.columns}
        return OneHotModel(levels=_dummy_names(levels, df.columns))


class OneHotModel(Stage, Model):
    """One-hot encodes columns using the fitted levels. Null and unseen values set no indicator."""

    levels = Setting("for each column, the name and level of every dummy")

    def _transform(self, df: DataFrame) -> DataFrame:
        dummies = {}
        for name, levels in self.settings.levels.items():
            dummies |= indicators(name, dict(levels))
        passthrough_cols = [
            as_column(name) for name in df.columns if name not in self.settings.levels
        ]
        return df.select(
            *passthrough_cols, *(dummy.alias(name) for name, dummy in dummies.items())
        )


class LabelBinarizer(Stage, Estimator):
    """Learns the sorted classes of each column, allowing at most two per column."""

    columns = Setting("maps each two-valued column to the name of its flag")
    fit_where = Setting("a SQL condition that picks the rows to learn from", "true")

    def _fit(self, df: DataFrame) -> LabelBinarizerModel:
        s = self.settings
        classes = {
            name: sorted_levels(df.filter(s.fit_where), name) for name in s.columns
        }
        for name, column_classes in classes.items():
            if len(column_classes) > 2:
                raise ValueError(f"{name} has {len(column_classes)} classes, not 2")
        return LabelBinarizerModel(columns=s.columns, classes=classes)


class LabelBinarizerModel(Stage, Model):
    """Encodes a column's first class as 0 and its second as 1. Null and unseen values become null."""

    columns = Setting("maps each two-valued column to the name of its flag")
    classes = Setting("the classes of each column")

    def _transform(self, df: DataFrame) -> DataFrame:
        s, flags = self.settings, {}
        for name, output in s.columns.items():
            value, classes = known(df, name), s.classes[name]
            flags[output] = F.when(
                value.isin(classes), value.isin(classes[1:]).cast("int")
            )
        return df.withColumns(flags)


def label_binarize(df: DataFrame, column: str) -> DataFrame:
    """Encode a two-class column as 0 for the smaller value and 1 for the larger."""
    return fit_transform(LabelBinarizer(columns={column: column}), df)


def design_matrix(
    df: DataFrame,
    factors: Mapping[str, tuple[Any, Mapping[str, Any]]],
    numeric_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a design matrix of the ``keep`` columns, an ``intercept``, factor dummies and ``numeric_cols``.

    ``factors`` maps each categorical column to its baseline level and a mapping of dummy names to the other
    levels. Rows with a missing numeric value or an unlisted level are dropped.
    """
    valid_df, dummies = drop_missing(df, numeric_cols), {}
    for name, (baseline, levels) in factors.items():
        valid_df = valid_df.filter(as_column(name).isin(baseline, *levels.values()))
        dummies |= indicators(name, levels)
    dummy_cols = (dummy.alias(name) for name, dummy in dummies.items())
    return valid_df.select(
        *keep, F.lit(1).alias("intercept"), *dummy_cols, *numeric_cols
    )


def formula_vectors(
    df: DataFrame, formula: str, factors: Sequence[str] = ()
) -> DataFrame:
    """Append MLlib ``features`` and ``label`` from an R-style formula, such as ``y ~ age + sex + sex:pclass``.

    String columns and the numeric ``factors`` are treated as categorical, with the first level as the baseline.
    Rows with a missing term are dropped.
    """
    prepared_df = nullify_non_finite(df).withColumns(
        {name: as_column(name).cast("string") for name in factors}
    )
    return fit_transform(
        RFormula(
            formula=formula, stringIndexerOrderType="alphabetDesc", handleInvalid="skip"
        ),
        prepared_df,
    )
