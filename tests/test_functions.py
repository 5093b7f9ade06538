from math import inf, log, nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from purser.functions import draws, losses, numeric, recode, text
from purser.functions.columns import as_column
from purser.recipes.titles import TITLE_PATTERN
from tests.helpers import frame, approx_values, values

# These names are synthetic test data.
PASSENGER_NAMES = [
    "Doe, the Countess. of X",
    "Doe, Jane",
    "Doe",
    "Doe,\N{NO-BREAK SPACE}Mr . A, Jr.",
    None,
]

CASES = {
    "finite": (
        numeric.finite,
        "double",
        [1.5, nan, inf, -inf, None],
        [1.5, None, None, None, None],
    ),
    "truncate": (numeric.truncate, "double", [7.9, -1.5, 1e300], [7.0, -1.0, 1e300]),
    "whole_number": (
        numeric.whole_number,
        "double",
        [7.9, -1.5, 1e300, nan],
        [7, -1, None, None],
    ),
    "round_to_step": (
        numeric.round_to_step,
        "double",
        [21.24, 21.25, 21.75],
        [21.0, 21.5, 22.0],
    ),
    "binarize": (numeric.binarize, "double", [0.5, 0.500001, None], [0, 1, None]),
    "sigmoid": (numeric.sigmoid, "double", [0.0, -1e4, 1e4], [0.5, 0.0, 1.0]),
    "as_percent": (
        lambda x: numeric.as_percent(x, F.lit(20_000)),
        "int",
        [1, 3, 201, 20_000],
        [0.0, 0.02, 1.0, 100.0],
    ),
    "sum_columns": (
        lambda x: numeric.sum_columns([x, x], 1),
        "int",
        [2**31 - 1, None],
        [2**32 - 1, None],
    ),
    "interaction": (lambda x: numeric.interaction(x, x), "int", [3, 2**30], [9, None]),
    "per_unit": (
        lambda x: numeric.per_unit(F.lit(7), x),
        "int",
        [2, -2, 0],
        [3, -3, None],
    ),
    "bin_edges": (
        lambda x: numeric.bin_edges(x, [7.91, 14.454, 31]),
        "double",
        [7.91, 14.454, 14.4542, 31.0, 31.1, None],
        [0, 1, 2, 2, 3, None],
    ),
    "labelled_bins": (
        lambda x: numeric.bin_edges(x, [1], ["low", "high"]),
        "int",
        [1, 2, None],
        ["low", "high", None],
    ),
    "bin_in_range": (
        lambda x: numeric.bin_in_range(x, 0.0, 8.0, 4),
        "int",
        [0, 1, 2, 8, None],
        [0, 0, 1, 3, None],
    ),
    "bin_in_empty_range": (
        lambda x: numeric.bin_in_range(x, 1.0, 1.0, 4),
        "int",
        [1],
        [0],
    ),
    "extract_pattern": (
        lambda x: text.extract_pattern(x, TITLE_PATTERN),
        "string",
        PASSENGER_NAMES,
        ["Countess", None, None, "Jr", None],
    ),
    "extract_between": (
        lambda x: text.extract_between(x, ",", "."),
        "string",
        PASSENGER_NAMES,
        ["the Countess", "Jane", None, "Mr", None],
    ),
    "prefix": (text.prefix, "string", ["PC 1", "", None], ["P", "", None]),
    "map_values": (
        lambda x: recode.map_values(x, {"a": 1}, 0),
        "string",
        ["a", "A", None],
        [1, 0, 0],
    ),
    "replace_values": (
        lambda x: recode.replace_values(x, {"a": "b"}),
        "string",
        ["a", "c", None],
        ["b", "c", None],
    ),
    "label_codes": (
        lambda x: recode.label_codes(x, {1: "one"}),
        "int",
        [1, -4, None],
        ["one", "-4", None],
    ),
    "keep_or_other": (
        lambda x: recode.keep_or_other(x, ["a"], "z"),
        "string",
        ["a", "b", None],
        ["a", "z", "z"],
    ),
    "flag": (
        lambda x: recode.flag(as_column(x) > 1, "yes", "no"),
        "int",
        [2, 1, None],
        ["yes", "no", "no"],
    ),
    "differs": (
        lambda x: recode.differs(x, 3),
        "int",
        [3, 1, None],
        [False, True, True],
    ),
    "log_loss": (
        lambda x: losses.log_loss(F.lit(0), x),
        "double",
        [0.75, 1.0, None],
        [log(4), -log(1e-15), None],
    ),
    "logit_loss": (
        lambda x: losses.logit_loss(F.lit(1), x),
        "double",
        [0.0, -900.0, 900.0],
        [log(2), 900.0, 0.0],
    ),
    "squared_error": (
        lambda x: losses.squared_error(F.lit(1), x),
        "double",
        [0.75],
        [0.0625],
    ),
    "deviance": (
        lambda x: losses.deviance_residual(x, F.lit(0.0)),
        "int",
        [0, 1],
        [-sqrt(log(4)), sqrt(log(4))],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, data_type, inputs, expected = CASES[name]
    df = frame(spark, f"id int, `odd.name` {data_type}", enumerate(inputs))
    assert values(
        df.withColumn("result", function("odd.name")), "result"
    ) == approx_values(expected)


def test_bin_edges_rejects_wrong_label_count(spark):
    with pytest.raises(ValueError, match="need 3 labels"):
        numeric.bin_edges("x", [1, 2], ["only", "two"])


def test_uniform_samples_are_evenly_distributed_and_independent_of_partitioning(spark):
    def sample_uniform(n_partitions, seed):
        return values(
            spark.range(5000, numPartitions=n_partitions).withColumn(
                "u", draws.uniform(["id"], seed)
            ),
            "u",
        )

    samples = sample_uniform(1, seed=1)
    assert samples == sample_uniform(7, seed=1) != sample_uniform(1, seed=2)
    assert np.abs(np.histogram(samples, bins=10, range=(0, 1))[0] - 500).max() < 100


def test_uniform_samples_have_expected_mean_and_variance(spark):
    samples = (
        spark.range(20_000).select(draws.uniform(["id"], 0)).toArrow()[0].to_numpy()
    )
    assert (samples.mean(), samples.var()) == pytest.approx((1 / 2, 1 / 12), rel=0.03)
