from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline

from purser.operators import encode, impute, scale
from purser.recipes.ordinal import OrdinalFeatureEncoder
from purser.sources.schemas import ATTRIBUTES, to_ddl
from purser.sources.tables import from_records
from purser.stages import fit_transform
from tests.helpers import frame, to_pandas, values
from tests.odd_tables import DEFAULT_PASSENGER


def numbers(spark, *x_values):
    return frame(spark, "id int, x double", enumerate(x_values))


def create_string_df(spark, *x_values):
    return frame(spark, "id int, x string", enumerate(x_values))


def test_constant_mean_median_and_mode_imputation(spark):
    df = numbers(spark, 1, 2, 3, 10, None, nan)
    assert values(impute.fill_constant(df, "x", 0.0), "x")[3:] == [10, 0, 0]
    assert values(fit_transform(impute.FillMean(columns=["x"]), df), "x")[3:] == [
        10,
        4,
        4,
    ]
    assert values(fit_transform(impute.FillMedian(column="x"), df), "x")[3:] == [
        10,
        2.5,
        2.5,
    ]
    assert (
        values(
            fit_transform(
                impute.FillMode(column="x"), create_string_df(spark, *"bacbac", None)
            ),
            "x",
        )[-1]
        == "a"
    )


def test_imputer_fitted_on_no_rows_preserves_nulls(spark):
    imputer = impute.FillMedian(column="x", fit_where="id > 9")
    assert values(fit_transform(imputer, numbers(spark, 1, None)), "x") == [1, None]


def test_fallback_median_ignores_imputed_values(spark):
    records = [
        ("a", 1),
        ("a", None),
        ("a", None),
        ("b", 5),
        ("b", 9),
        ("c", None),
        (None, None),
    ]
    df = frame(
        spark,
        "id int, g string, x double",
        [(row_id, *record) for row_id, record in enumerate(records)],
    )
    assert values(
        fit_transform(impute.fill_with_fallback("x", ["g"], []), df), "x"
    ) == [1, 1, 1, 5, 9, 5, 5]


def test_random_imputer_samples_uniformly_within_range(spark):
    imputer = impute.FillRandom(column="x", key=["id"])
    imputed = values(
        fit_transform(imputer, numbers(spark, 10.5, 13.5, 16.5, *[None] * 1200)), "x"
    )
    sampled_values, counts = np.unique(imputed[3:], return_counts=True)
    assert imputed[:3] == [10.5, 13.5, 16.5]
    assert sampled_values.tolist() == [10, 11, 12, 13, 14, 15]
    assert np.abs(counts - 200).max() < 60
    assert values(fit_transform(imputer, numbers(spark, 4, 4, None)), "x") == [4, 4, 4]
    assert values(fit_transform(imputer, numbers(spark, 4, None)), "x") == [4, None]


@pytest.mark.parametrize(
    ("scaler", "expected"),
    [(scale.MinMaxScaler, [0, 1, 2]), (scale.StandardScaler, [-1, 1, 3])],
)
def test_scalers_handle_constant_columns_and_do_not_clip(spark, scaler, expected):
    stage = scaler(columns={"x": "z"})
    assert values(
        stage.fit(numbers(spark, 1, 3)).transform(numbers(spark, 1, 3, 5, None)), "z"
    ) == [*expected, None]
    pipeline = Pipeline(stages=[impute.FillMean(columns=["x"]), stage])
    assert values(
        fit_transform(pipeline, numbers(spark, 0.1, 0.1, 0.1, None)), "z"
    ) == [0, 0, 0, 0]


def test_one_hot_matches_pandas_and_ignores_unseen_categories(spark):
    train_values = ["S", "C", None, "Q.1", "S"]
    dummies = to_pandas(
        encode.OneHot(columns=["x"])
        .fit(create_string_df(spark, *train_values))
        .transform(create_string_df(spark, *train_values, "new"))
    )
    expected = pd.get_dummies(
        pd.DataFrame({"x": [*train_values, None]}), dtype="int32"
    ).rename(columns={"x_Q.1": "x_Q_1"})
    pd.testing.assert_frame_equal(dummies.drop(columns="id"), expected)
    drop_first_encoder = encode.OneHot(columns=["x"], drop_first=True)
    assert fit_transform(
        drop_first_encoder, create_string_df(spark, *train_values)
    ).columns == ["id", "x_Q_1", "x_S"]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many values"):
        encode.OneHot(columns=["id"]).fit(spark.range(encode.MAX_DUMMY_COLUMNS + 1))


def test_one_hot_column_names_are_unique_and_parquet_safe(spark, tmp_path):
    df = create_string_df(spark, "", " C", "S", "_C", "s")
    encode.OneHot(columns=["x"]).fit(df).transform(df).write.parquet(
        str(tmp_path / "dummies")
    )
    dummies = to_pandas(spark.read.parquet(str(tmp_path / "dummies"))).drop(
        columns="id"
    )
    assert list(dummies) == ["x_", "x__C", "x_S", "x__C_2", "x_s_2"]
    assert dummies.to_numpy().tolist() == [
        [int(row == column) for column in range(5)] for row in range(5)
    ]


def test_label_binarizer_maps_single_class_to_zero_and_unseen_to_null(spark):
    model = encode.LabelBinarizer(columns={"x": "flag"}).fit(
        create_string_df(spark, "yes", None)
    )
    assert values(
        model.transform(create_string_df(spark, "yes", "no", None)), "flag"
    ) == [0, None, None]


def test_label_binarize(spark):
    assert values(
        encode.label_binarize(create_string_df(spark, "no", "yes", None), "x"), "x"
    ) == [0, 1, None]
    with pytest.raises(ValueError, match="3 classes"):
        encode.label_binarize(create_string_df(spark, *"abc"), "x")


def test_label_codes_align_with_feature_vectors_and_names(spark):
    model = encode.LabelEncoder(columns={"x": "code"}).fit(
        create_string_df(spark, "b", "B", "", None)
    )
    encoded_df = model.transform(create_string_df(spark, "b", "", "new", None))
    assert values(encoded_df, "code") == [2, 0, None, None]
    vectors = [
        vector.toArray().tolist()
        for vector in values(model.feature_vectors(encoded_df, ["id"]), "features")
    ]
    assert vectors == [[0, 0, 0, 1], [1, 1, 0, 0], [2, 0, 0, 0], [3, 0, 0, 0]]
    assert values(model.feature_names(["id"]), "feature_name", "feature_no") == [
        "id",
        "x=",
        "x=B",
        "x=b",
    ]


def test_formula_vectors_match_explicit_design_matrix(spark):
    records = [
        (1, 1, 1, 30.0),
        (2, 0, 2, 4.5),
        (3, 1, 3, 9.0),
        (4, 0, None, 1.0),
        (5, 1, 2, nan),
    ]
    df = frame(spark, "id int, y int, level int, x double", records)
    design = to_pandas(
        encode.design_matrix(
            df, {"level": (1, {"second": 2, "third": 3})}, ["x"], keep=["id"]
        )
    )
    vectors = values(
        encode.formula_vectors(df, "y ~ level + x", factors=["level"]), "features"
    )
    assert design.id.tolist() == [1, 2, 3]
    assert [vector.toArray().tolist() for vector in vectors] == design[
        ["third", "second", "x"]
    ].to_numpy().tolist()


def test_keep_top_raw_uses_age_in_years_for_top_band(spark):
    df = from_records(
        spark,
        ({**DEFAULT_PASSENGER, "age": age} for age in (16.9, 64.0, 67.5)),
        to_ddl(ATTRIBUTES),
    )
    assert values(OrdinalFeatureEncoder().transform(df), "age_band", "age") == [0, 3, 4]
    assert values(
        OrdinalFeatureEncoder(keep_top_raw=True).transform(df), "age_class", "age"
    ) == [0, 9, 201]
