import numpy as np
import pytest
from pyspark.ml import Pipeline
from purser.models.bayes import NaiveBayes
from purser.models.linear import Logistic
from purser.operators.scale import StandardScaler
from purser.operators.splits import assign_folds
from tests.helpers import (
    FEATURES,
    INPUTS,
    make_noisy_data,
    stratified_folds,
    to_pandas,
    to_spark,
)

ROWS = make_noisy_data()
X = ROWS[FEATURES].to_numpy(float)
Y = ROWS.y.to_numpy()


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark(spark, ROWS)


def test_digest_ignores_floating_point_error(rows):
    scaled_dfs = (
        rows.withColumn("a", rows.a * factor) for factor in (0.3, 0.1 + 0.2, 0.31)
    )
    digests = [Logistic(**INPUTS).condense(df).digest for df in scaled_dfs]
    assert digests[0] == digests[1] != digests[2]


def test_pipeline_stages_accept_param_maps(rows):
    logistic = Logistic(features=["z"], label="y")
    pipeline = Pipeline(stages=[StandardScaler(columns={"a": "z"}), logistic])
    model = pipeline.fit(rows, {logistic.penalty: "l1", logistic.c: 1e-6})
    assert model.stages[-1].settings.weights == [0]
    assert logistic.settings.c == 1
