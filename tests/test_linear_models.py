from statistics import NormalDist

import numpy as np
import pytest
from pyspark.ml import classification

from purser.models import kernel, linear
from purser.models.bayes import NaiveBayes
from purser.models.descent import HingeSgd, Perceptron
from purser.models.kernel import KernelEmbedding, Kernel, KernelSvm, solve_svm
from purser.models.linear import LinearSvm, Logistic, Logit
from purser.operators.encode import assemble_features
from purser.stages import fit_transform
from tests.helpers import (
    FEATURES,
    INPUTS,
    make_xor_data,
    frame,
    logit_probability,
    mean_log_loss,
    fit_reference_logit,
    make_noisy_data,
    get_executed_plan,
    to_pandas,
    to_spark,
    values,
)

ROWS = make_noisy_data()
X = ROWS[FEATURES].to_numpy(float)
Y = ROWS.y.to_numpy()
DESIGN = np.c_[np.ones(len(X)), X]
SIGNS = 2 * Y - 1


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark(spark, ROWS)


def get_coefficients(model):
    return np.r_[model.settings.intercept, model.settings.weights]


def test_logistic_matches_reference_fit(rows):
    scored = to_pandas(fit_transform(Logistic(**INPUTS, c=0.5), rows))
    assert scored.probability.tolist() == pytest.approx(
        logit_probability(fit_reference_logit(X, Y, l2=2.0), X), abs=1e-10
    )


@pytest.mark.parametrize(
    ("penalty", "l1", "l2", "n_zeros"), [("l1", 40, 0, 1), ("elasticnet", 20, 20, 0)]
)
def test_sparse_penalties_satisfy_optimality_conditions(rows, penalty, l1, l2, n_zeros):
    weights = get_coefficients(Logistic(**INPUTS, penalty=penalty, c=1 / 40).fit(rows))
    gradient = DESIGN.T @ (logit_probability(weights, X) - Y)
    expected_gradient = np.where(
        weights == 0, gradient.clip(-l1, l1), -l1 * np.sign(weights) - l2 * weights
    )
    assert gradient == pytest.approx([0, *expected_gradient[1:]], abs=1e-6)
    assert (weights == 0).sum() == n_zeros


def test_category_codes_match_one_hot_encoding(spark):
    encoded = ROWS.assign(code=ROWS.a.where(ROWS.a < 4).astype("Int64"))
    scored = to_pandas(
        fit_transform(
            Logistic(features=["b"], categories=["code"], label="y"),
            to_spark(spark, encoded),
        )
    )
    x_one_hot = np.c_[ROWS.b, np.eye(5)[ROWS.a][:, :4]]
    expected = logit_probability(fit_reference_logit(x_one_hot, Y, l2=1.0), x_one_hot)
    assert scored.probability.tolist() == pytest.approx(expected, abs=2e-3)


def test_logit_summary(spark, rows):
    summary = Logit(**INPUTS).fit(rows).summary(spark).toPandas()
    weights = fit_reference_logit(X, Y)
    probabilities = logit_probability(weights, X)
    std_errors = np.sqrt(
        np.diag(
            np.linalg.inv((DESIGN.T * probabilities * (1 - probabilities)) @ DESIGN)
        )
    )
    assert summary.term.tolist() == ["intercept", *FEATURES]
    assert summary.z.tolist() == pytest.approx(weights / std_errors, rel=1e-7)
    assert summary.ci_high.tolist() == pytest.approx(
        weights + 1.959964 * std_errors, rel=1e-7
    )
    assert summary.p_value[1] == 0
    assert summary.p_value[3] == pytest.approx(2 * NormalDist().cdf(-abs(summary.z[3])))
    assert summary.log_likelihood[0] == pytest.approx(
        -len(Y) * mean_log_loss(Y, probabilities)
    )
    assert summary.pseudo_r2[0] == pytest.approx(
        1 - mean_log_loss(Y, probabilities) / mean_log_loss(Y, Y.mean())
    )


@pytest.mark.parametrize(
    "change",
    [{"c": ROWS.a + ROWS.b}, {"c": 0}, {"c": ROWS.y}, {"c": ROWS.y * (ROWS.id % 2)}],
    ids=["collinear", "absent level", "separated", "partly separated"],
)
def test_logit_rejects_data_without_unique_fit(spark, change):
    with pytest.raises(ValueError, match="no finite unique fit"):
        Logit(**INPUTS).fit(to_spark(spark, ROWS.assign(**change)))


@pytest.mark.parametrize(
    ("condition", "label", "message"),
    [
        ("y = 1", "y", "only one label"),
        ("y > 1", "y", "no labelled rows"),
        ("true", "a", "must be 0 or 1"),
    ],
)
def test_fit_rejects_invalid_labels(rows, condition, label, message):
    with pytest.raises(Exception, match=message):
        Logistic(features=["b"], label=label).fit(rows.where(condition))


def test_unpenalised_fit_warns_on_separable_data(spark):
    with pytest.warns(UserWarning, match="did not converge"):
        Logistic(**INPUTS, penalty="none").fit(to_spark(spark, ROWS.assign(c=ROWS.y)))


def test_linear_svm_minimises_squared_hinge_objective(rows):
    weights = get_coefficients(LinearSvm(**INPUTS).fit(rows))
    neg_loss_gradient = (
        2 * DESIGN.T @ (SIGNS * np.maximum(0, 1 - SIGNS * (DESIGN @ weights)))
    )
    assert neg_loss_gradient == pytest.approx(np.r_[0, weights[1:]], abs=1e-7)


def test_naive_bayes_matches_mllib(rows):
    gaussian_nb = classification.NaiveBayes(labelCol="y", modelType="gaussian")
    mllib_df = fit_transform(gaussian_nb, assemble_features(rows, FEATURES))
    expected = [probabilities[1] for probabilities in values(mllib_df, "probability")]
    assert values(
        fit_transform(NaiveBayes(**INPUTS), rows), "probability"
    ) == pytest.approx(expected, abs=1e-8)
    assert set(
        values(
            NaiveBayes(**INPUTS).fit(rows.where("y = 1")).transform(rows), "probability"
        )
    ) == {1}


@pytest.mark.parametrize("name", ["linear", "rbf", "poly"])
@pytest.mark.parametrize("c", [0.001, 1, 1e4, 100 * 2e9 / len(ROWS)])
def test_kernel_svm_solver_closes_duality_gap(name, c):
    counts = ROWS.groupby(FEATURES, as_index=False).y.agg(["sum", "count"])
    points = counts[FEATURES].to_numpy(float)
    pos_cost = c * counts["sum"]
    neg_cost = c * (counts["count"] - counts["sum"])
    gram = Kernel(name, 0.2, 3)(points, points)
    (intercept, *weights), duals, gap = solve_svm(
        KernelEmbedding.of(gram), pos_cost.to_numpy(), neg_cost.to_numpy()
    )
    margin = gram @ weights + intercept
    primal = (
        weights @ gram @ weights / 2
        + pos_cost @ np.maximum(0, 1 - margin)
        + neg_cost @ np.maximum(0, 1 + margin)
    )
    dual = (
        np.minimum(2 * pos_cost - duals, 2 * neg_cost + duals).sum()
        - duals @ gram @ duals / 2
    )
    assert gap <= kernel.GAP_TOLERANCE
    assert sum(duals) == pytest.approx(0, abs=1e-6 * c)
    assert ((-neg_cost - 1e-5 * c <= duals) & (duals <= pos_cost + 1e-5 * c)).all()
    assert primal == pytest.approx(dual, rel=1e-5)


def test_solvers_warn_at_iteration_limit(rows, monkeypatch):
    monkeypatch.setattr(kernel, "MAX_ITERATIONS", 3)
    assert (
        solve_svm(KernelEmbedding.of(X @ X.T), 1.0 * Y, 1.0 - Y).gap
        > kernel.GAP_TOLERANCE
    )
    monkeypatch.setattr(kernel, "GAP_TOLERANCE", 0)
    with pytest.warns(UserWarning, match="did not converge"):
        KernelSvm(**INPUTS).fit(rows)
    monkeypatch.setattr(linear, "_LBFGS_ITERATIONS", 2)
    with pytest.warns(UserWarning, match="within 2 iterations"):
        Logistic(features=["b"], categories=["a"], label="y").fit(rows)


def test_large_vocabulary_is_not_inlined_in_query_plan(spark, large_table_methods):
    encoded_df = to_spark(spark, ROWS.assign(code=ROWS.a * 50_000))
    scored_df = fit_transform(
        Logistic(features=["b"], categories=["code"], label="y"), encoded_df
    )
    x_one_hot = np.c_[ROWS.b, np.eye(5)[ROWS.a]]
    expected = logit_probability(fit_reference_logit(x_one_hot, Y, l2=1.0), x_one_hot)
    assert values(scored_df, "probability") == pytest.approx(expected, abs=2e-3)
    assert len(get_executed_plan(scored_df)) < 50_000


def test_rbf_svm_with_merged_prototypes_separates_xor_data(spark):
    train_df = to_spark(spark, make_xor_data())
    test_df = to_spark(spark, make_xor_data(seed=1))
    rbf_scored = to_pandas(
        KernelSvm(**INPUTS, gamma=2.0, max_prototypes=40)
        .fit(train_df)
        .transform(test_df)
    )
    linear_scored = to_pandas(
        KernelSvm(**INPUTS, kernel="linear").fit(train_df).transform(test_df)
    )
    assert (rbf_scored.prediction == rbf_scored.y).mean() > 0.98
    assert (linear_scored.prediction == linear_scored.y).mean() < 0.8


def test_sharded_hinge_sgd_converges_near_optimum(spark):
    data = make_noisy_data(1500, levels=40)
    df = to_spark(spark, data)
    x = data[FEATURES].to_numpy(float)
    signs = 2 * data.y.to_numpy() - 1

    def objective(weights):
        return (
            np.maximum(0, 1 - signs * (weights[0] + x @ weights[1:])).mean()
            + 1e-4 * weights[1:] @ weights[1:] / 2
        )

    cost = 1 / (1e-4 * len(x))
    exact = solve_svm(
        KernelEmbedding.of(x @ x.T), cost * (signs > 0), cost * (signs < 0)
    ).machine
    assert objective(get_coefficients(HingeSgd(**INPUTS).fit(df))) <= 1.01 * objective(
        np.r_[exact[0], exact[1:] @ x]
    )


def test_perceptron_is_partition_invariant_and_close_to_logistic_accuracy(rows):
    weights = get_coefficients(Perceptron(**INPUTS).fit(rows.repartition(1)))
    assert (
        weights.tolist()
        == get_coefficients(Perceptron(**INPUTS).fit(rows.repartition(7))).tolist()
    )
    assert (
        np.mean((DESIGN @ weights > 0) == Y)
        >= np.mean((DESIGN @ fit_reference_logit(X, Y) > 0) == Y) - 0.03
    )


@pytest.mark.parametrize("classifier", [Logistic, NaiveBayes, KernelSvm])
def test_missing_feature_yields_null_prediction(spark, rows, classifier):
    incomplete_df = frame(
        spark,
        "id int, a double, b int, c int",
        [(1, None, 1, 1), (2, np.nan, 1, 1), (3, 4, 0, 1)],
    )
    assert values(
        classifier(**INPUTS).fit(rows).transform(incomplete_df), "prediction"
    ) == [None, None, 1]
