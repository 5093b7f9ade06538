"""End-to-end tests of the training jobs on edge-case data, using logistic regression as the reference model."""

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from purser.models.kernel import KernelEmbedding, Kernel, solve_svm
from purser.plans import classifiers, formula
from purser.plans.features_sql import FORMULA_DESIGN_MATRIX_SQL, ORDINAL_FEATURES_SQL
from purser.plans.inputs_sql import PASSENGERS
from purser.plans.manifests_sql import MANIFEST_CSV_LOAD_SQL
from purser.recipes.formula import DESIGN_COLUMNS, LOGIT_TERMS
from purser.recipes.ordinal import ORDINAL_FEATURES
from purser.sources.schemas import TABLE_SCHEMAS
from purser.sources.tables import ROW_KEY, read_manifest
from purser.stages import fit_transform
from tests.helpers import (
    logit_probability,
    mean_log_loss,
    fit_reference_logit,
    read_csv_folder,
    run_sql,
    stratified_folds,
    to_pandas,
)


def compute_reference_logistic_scores(folder):
    """Fit the reference logistic model on the ordinal features and score both manifests, sorted by row key."""
    sql = f"SELECT f.*, survived, sex FROM ({ORDINAL_FEATURES_SQL}) f JOIN ({PASSENGERS}) USING (dataset, passenger_id)"
    rows = run_sql(folder, sql).to_pandas().sort_values(ROW_KEY, ignore_index=True)
    train = rows.dropna()
    weights = fit_reference_logit(
        train[ORDINAL_FEATURES].to_numpy(), train.survived.to_numpy(), l2=1.0
    )
    rows["chance"] = logit_probability(weights, rows[ORDINAL_FEATURES].to_numpy())
    train = rows.dropna()
    return SimpleNamespace(
        rows=rows,
        weights=weights,
        scoring=rows[rows.dataset == "score"],
        accuracy=((train.chance > 0.5) == train.survived).mean(),
        log_loss=mean_log_loss(train.survived, train.chance),
    )


@pytest.fixture(scope="module")
def yardstick(odd_tables):
    return compute_reference_logistic_scores(odd_tables)


@pytest.fixture(scope="module")
def design(odd_tables):
    rows = (
        run_sql(odd_tables, FORMULA_DESIGN_MATRIX_SQL)
        .to_pandas()
        .sort_values(ROW_KEY, ignore_index=True)
    )
    weights = fit_reference_logit(
        rows.dropna()[LOGIT_TERMS].to_numpy(), rows.survived.dropna().to_numpy()
    )
    return rows.assign(chance=logit_probability(weights, rows[LOGIT_TERMS].to_numpy()))


def add_labels(predictions_df, reference):
    scored = to_pandas(predictions_df, *ROW_KEY)
    assert scored[ROW_KEY].equals(reference.rows[ROW_KEY])
    return scored.assign(survived=reference.rows.survived)


def accuracy(scored):
    return (scored.dropna().prediction == scored.dropna().survived).mean()


def assert_submission(folder, expected, numbered=False):
    submission = read_csv_folder(folder)
    assert list(submission) == ["row_no"] * numbered + ["PassengerId", "Survived"]
    assert sorted(submission.PassengerId) == sorted(expected.passenger_id)
    if "prediction" in expected:
        predictions_by_id = submission.set_index("PassengerId").Survived
        np.testing.assert_array_equal(
            predictions_by_id[expected.passenger_id], expected.prediction
        )


def test_logistic_scores_and_coefficients(spark, odd_tables, yardstick):
    scored = add_labels(classifiers.logistic_classifier(spark, odd_tables), yardstick)
    np.testing.assert_allclose(scored.probability, yardstick.rows.chance, atol=1e-10)
    ranked = to_pandas(classifiers.logistic_coefficients(spark, odd_tables), "place")
    assert ranked.coefficient.is_monotonic_decreasing
    np.testing.assert_allclose(
        ranked.set_index("feature").coefficient[ORDINAL_FEATURES], yardstick.weights[1:]
    )


@pytest.mark.parametrize(
    ("job", "least_lead"),
    [
        (classifiers.linear_svm_classifier, -0.02),
        (classifiers.rbf_svm_classifier, -0.01),
        (classifiers.perceptron_classifier, -0.05),
        (classifiers.sgd_classifier, -0.03),
    ],
)
def test_classifier_accuracy_is_comparable_to_logistic_reference(
    spark, odd_tables, yardstick, job, least_lead
):
    scored = add_labels(job(spark, odd_tables), yardstick)
    assert 0 < scored.prediction.isna().mean() < 0.03
    assert accuracy(scored) >= yardstick.accuracy + least_lead
    if "probability" in scored:
        assert (
            mean_log_loss(scored.dropna().survived, scored.dropna().probability)
            <= yardstick.log_loss
        )


def test_tree_and_forest_recover_survival_rate_per_feature_group(
    spark, odd_tables, yardstick
):
    grouped_labels = yardstick.rows.groupby(ORDINAL_FEATURES).survived
    tree = add_labels(
        classifiers.decision_tree_classifier(spark, odd_tables), yardstick
    )
    np.testing.assert_array_equal(tree.n_alike, grouped_labels.transform("count"))
    np.testing.assert_allclose(tree.seen_probability, grouped_labels.transform("mean"))
    assert tree.prediction.isna().equals(yardstick.rows.chance.isna())
    forest = add_labels(
        classifiers.random_forest_classifier(spark, odd_tables), yardstick
    )
    assert accuracy(forest) >= accuracy(tree) - 0.02
    assert (forest.probability - tree.seen_probability)[
        tree.dataset == "train"
    ].abs().mean() <= 0.07


def test_leaderboard(spark, odd_tables, yardstick, tmp_path):
    leaderboard = to_pandas(
        classifiers.classifier_leaderboard(spark, odd_tables, str(tmp_path))
    ).set_index("model_name")
    assert set(leaderboard.index) == set(classifiers.CLASSIFIERS) and set(
        leaderboard.n_rows
    ) == {len(yardstick.rows.dropna())}
    assert leaderboard.score["logistic"] == round(100 * yardstick.accuracy, 2)
    assert leaderboard.place["decision_tree"] == 1
    assert (
        leaderboard.place == leaderboard.n_correct.rank(method="min", ascending=False)
    ).all()
    assert_submission(tmp_path / "predictions", yardstick.scoring)


def exact_radial_margins(fitted, scored, gamma):
    counts = fitted.groupby(ORDINAL_FEATURES, as_index=False).survived.agg(
        ["sum", "count"]
    )
    points = counts[ORDINAL_FEATURES].to_numpy()
    kernel = Kernel("rbf", gamma, 3)
    pos_counts = counts["sum"].to_numpy()
    neg_counts = (counts["count"] - counts["sum"]).to_numpy()
    coefficients = solve_svm(
        KernelEmbedding.of(kernel(points, points)), pos_counts, neg_counts
    ).machine
    return (
        coefficients[0]
        + kernel(scored[ORDINAL_FEATURES].to_numpy(), points) @ coefficients[1:]
    )


def neighbour_margins(fitted, scored, k, p):
    differences = (
        scored[ORDINAL_FEATURES].to_numpy()[:, None]
        - fitted[ORDINAL_FEATURES].to_numpy()
    )
    distances = (np.abs(differences) ** p).sum(axis=2)
    votes = fitted.survived.to_numpy()[
        np.argsort(distances, axis=1, kind="stable")[:, :k]
    ]
    return np.where(np.isnan(distances[:, 0]), np.nan, votes.mean(axis=1) - 0.5)


@pytest.mark.parametrize(
    ("job", "by_hand"),
    [
        (classifiers.tuned_svm_submission, partial(exact_radial_margins, gamma=0.1)),
        (classifiers.tuned_knn_submission, partial(neighbour_margins, k=5, p=1)),
    ],
)
def test_tuned_submissions(spark, odd_tables, yardstick, tmp_path, job, by_hand):
    submission = to_pandas(job(spark, odd_tables, str(tmp_path)))
    assert submission.passenger_id.tolist() == yardstick.scoring.passenger_id.tolist()
    expected_margins = by_hand(yardstick.rows.dropna(), yardstick.scoring)
    np.testing.assert_array_equal(
        submission.prediction, np.heaviside(expected_margins, 0)
    )
    assert_submission(tmp_path / "predictions", submission, numbered=True)


def test_svm_with_merged_prototypes_approximates_exact_svm(
    spark, odd_tables, yardstick
):
    train = yardstick.rows.dropna()
    svm = classifiers.CLASSIFIERS["rbf_svm"].changed(
        max_prototypes=train.groupby(ORDINAL_FEATURES).ngroups // 2
    )
    scored = add_labels(
        fit_transform(svm, classifiers.load_ordinal_features(spark, odd_tables)),
        yardstick,
    )
    expected = np.heaviside(exact_radial_margins(train, yardstick.rows, 1 / 8), 0)
    assert (scored.prediction == expected)[~np.isnan(expected)].mean() >= 0.97


def test_backtest_evaluates_submission_files_on_holdout_fold(
    spark, odd_tables, yardstick, tmp_path
):
    metrics = to_pandas(
        classifiers.submission_backtest(spark, odd_tables, str(tmp_path))
    ).set_index("model_name")
    labelled = yardstick.rows[yardstick.rows.dataset == "train"]
    holdout = labelled[stratified_folds(labelled.survived.to_numpy(), 5) == 4]
    assert set(metrics.index) == {"baseline", *classifiers.CLASSIFIERS}
    for name, row in metrics.iterrows():
        assert_submission(tmp_path / name, holdout)
        y_pred = (
            read_csv_folder(tmp_path / name)
            .set_index("PassengerId")
            .Survived[holdout.passenger_id]
            .to_numpy()
        )
        confusion_counts = [
            ((y_pred == pred) & (holdout.survived == label)).sum()
            for pred, label in [(1, 1), (1, 0), (0, 0), (0, 1)]
        ]
        assert row.tolist()[:7] == [
            len(holdout),
            np.isnan(y_pred).sum(),
            *confusion_counts,
            (y_pred == holdout.survived).mean(),
        ]
    assert (
        metrics.accuracy["baseline"]
        == ((holdout.sex == "female") == holdout.survived).mean()
    )
    min_accuracy = metrics.accuracy[
        ["perceptron", "sgd", "decision_tree", "random_forest"]
    ].min()
    assert min_accuracy >= metrics.accuracy["logistic"] - 0.1
    assert (metrics.place == metrics.accuracy.rank(method="min", ascending=False)).all()


def test_csv_to_predictions_uses_latest_valid_records(spark, odd_tables, tmp_path):
    for dataset in ("train", "score"):
        dedup_sql = f"""
            SELECT {", ".join(TABLE_SCHEMAS[f"{dataset}_passengers"])} FROM ({MANIFEST_CSV_LOAD_SQL})
            WHERE reject_reason IS NULL AND dataset = '{dataset}'
            QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY file_name DESC, line_no DESC) = 1
        """
        pq.write_table(
            run_sql(odd_tables, dedup_sql), tmp_path / f"{dataset}_passengers.parquet"
        )
    scored = to_pandas(
        classifiers.csv_to_predictions(spark, odd_tables, str(tmp_path / "out"))
    )
    np.testing.assert_allclose(
        scored.probability,
        compute_reference_logistic_scores(tmp_path).scoring.chance,
        atol=1e-10,
    )
    assert_submission(tmp_path / "out" / "predictions", scored)
    assert pd.read_parquet(tmp_path / "out" / "quarantine").reject_reason.nunique() == 5


def test_saved_model_scores_raw_rows_with_training_statistics(
    spark, odd_tables, yardstick, tmp_path
):
    assert classifiers.saved_model_scoring(
        spark, odd_tables, str(tmp_path)
    ).count() == len(yardstick.scoring)
    train_subset = pq.read_table(f"{odd_tables}/train_passengers.parquet").drop_columns(
        "survived"
    )[:300]
    pq.write_table(train_subset, tmp_path / "score_passengers.parquet")
    scored = to_pandas(
        classifiers.score_with_saved_model(
            spark, str(tmp_path), str(tmp_path / "model")
        )
    )
    expected = yardstick.rows.set_index(ROW_KEY).chance["train"][scored.passenger_id]
    np.testing.assert_allclose(scored.probability, expected, atol=1e-10)


def test_logit_submission_summary_and_residuals(
    spark, odd_tables, yardstick, design, tmp_path
):
    scored = to_pandas(
        formula.formula_logit_submission(spark, odd_tables, str(tmp_path)), "row_no"
    )
    expected = (
        design.set_index(ROW_KEY)
        .chance["score"]
        .reindex(yardstick.scoring.passenger_id)
    )
    np.testing.assert_allclose(scored.probability, expected, atol=1e-10)
    np.testing.assert_allclose(
        read_csv_folder(tmp_path / "probabilities").probability, expected, atol=1e-10
    )
    summary = formula.logit_summary(spark, odd_tables).first()
    residuals = to_pandas(formula.logit_residuals(spark, odd_tables))
    assert read_csv_folder(tmp_path / "summary").n_rows.tolist() == [len(residuals)] * 8
    assert residuals.probability.sum() == pytest.approx(residuals.survived.sum())
    assert (residuals.residual**2).sum() == pytest.approx(-2 * summary.log_likelihood)


def test_logit_diagnostics_cover_all_training_rows(spark, odd_tables, design):
    train = design.dropna()
    curve = to_pandas(formula.logit_probability_density(spark, odd_tables))
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=1e-3)
    assert np.trapezoid(curve.density * curve.x, curve.x) == pytest.approx(
        train.chance.mean(), abs=1e-3
    )
    bin_counts = to_pandas(formula.logit_probability_by_term(spark, odd_tables))
    assert bin_counts.groupby("term").n.sum().tolist() == [len(train)] * 3
    low_probability_male_bins = bin_counts.query(
        "term == 'male' and term_bin == 19 and probability_bin < 2"
    )
    assert low_probability_male_bins.n.sum() == len(
        train.query("male == 1 and chance < 0.1")
    )


def test_logit_fit_by_position(spark, odd_tables, yardstick, design):
    ids = yardstick.rows.query("dataset == 'train'").passenger_id.to_numpy()
    train = design.dropna()
    likelihood = np.where(train.survived == 1, train.chance, 1 - train.chance)
    deviance_residual = np.sign(train.survived - 0.5) * np.sqrt(-2 * np.log(likelihood))
    train = train.assign(
        position=np.searchsorted(ids, train.passenger_id), residual=deviance_residual
    )
    stats = ["min", "mean", "max"]
    aggregations = {
        "position": ["min", "max", "count"],
        "survived": "sum",
        "chance": stats,
        "residual": stats,
    }
    expected = (
        train.groupby((20 * train.position // len(ids)).rename("bin"))
        .agg(aggregations)
        .reset_index()
    )
    np.testing.assert_allclose(
        to_pandas(formula.logit_fit_by_position(spark, odd_tables)), expected, atol=1e-8
    )


def test_formula_logit_names_terms_and_scores_raw_rows(
    spark, odd_tables, yardstick, design, tmp_path
):
    formulas = [
        "survived~age+C( embarked )+sibsp + C(sex)+C(pclass)",
        formula.FORMULAS[2],
    ]
    terms = to_pandas(
        formula.formula_driven_logit(spark, odd_tables, str(tmp_path), formulas)
    )
    train = design.dropna().merge(
        run_sql(odd_tables, PASSENGERS).to_pandas()[[*ROW_KEY, "pclass", "fare"]]
    )
    dummies = [
        "C(pclass)[T.2]",
        "C(pclass)[T.3]",
        "C(sex)[T.male]",
        "C(embarked)[T.Q]",
        "C(embarked)[T.S]",
    ]
    term_specs = [
        ([*dummies, "age", "sibsp"], LOGIT_TERMS),
        ([dummies[2], "pclass", "fare"], ["male", "pclass", "fare"]),
    ]
    for (_, actual), (names, columns) in zip(
        terms.groupby("formula_no"), term_specs, strict=True
    ):
        weights = fit_reference_logit(
            train[columns].to_numpy(), train.survived.to_numpy()
        )
        assert dict(zip(actual.term, actual.coefficient)) == pytest.approx(
            dict(zip(["Intercept", *names], weights))
        )
    assert set(terms.n_rows) == {len(train)}
    expected = (
        design.set_index(ROW_KEY)
        .chance["score"]
        .reindex(yardstick.scoring.passenger_id)
    )
    np.testing.assert_allclose(
        read_csv_folder(tmp_path / "probabilities_1").probability, expected, atol=1e-10
    )
    for invalid_formula, message in [
        ("survived ~ height", "unknown columns"),
        ("survived ~ log(age)", "not of the form"),
    ]:
        with pytest.raises((KeyError, ValueError), match=message):
            formula.formula_driven_logit(spark, odd_tables, formulas=[invalid_formula])


def test_svm_comparison_selects_feature_pairs_by_index(
    spark, odd_tables, design, tmp_path
):
    comparison = to_pandas(
        formula.svm_feature_pair_comparison(spark, odd_tables, str(tmp_path), [(7, 3)])
    )
    rows = (
        to_pandas(formula.formula_svm_submission(spark, odd_tables))
        .query("kernel == 'rbf'")
        .merge(design)
    )
    train = rows[~rows.held_out].dropna()
    columns = ["sibsp", "male"]
    x = train[columns].to_numpy(float)
    y = train.survived.to_numpy()
    assert comparison.kernel.tolist() == formula.KERNELS
    for row in comparison.itertuples():
        kernel = Kernel(row.kernel, 3.0, 3)
        coefficients = solve_svm(KernelEmbedding.of(kernel(x, x)), y, 1 - y).machine
        rows["margin"] = (
            coefficients[0]
            + kernel(rows[columns].to_numpy(float), x) @ coefficients[1:]
        )
        rows["prediction"] = (rows.margin > 0).astype(int)
        assert [row.first_feature, row.second_feature, row.n_fitted] == [
            *columns,
            len(train),
        ]
        assert row.holdout_accuracy == pytest.approx(accuracy(rows[rows.held_out]))
        assert row.hinge_loss == pytest.approx(
            (1 - (2 * y - 1) * rows.margin[train.index]).clip(0).mean(), abs=1e-5
        )
    assert_submission(
        tmp_path / "predictions_1", rows.query("dataset == 'score'"), numbered=True
    )
    with pytest.raises(IndexError, match="outside the 9 columns"):
        formula.svm_feature_pair_comparison(spark, odd_tables, pairs=[(-1, 9)])


def test_svm_submission_and_decision_surface_per_kernel(
    spark, odd_tables, design, tmp_path
):
    scored = to_pandas(
        formula.formula_svm_submission(spark, odd_tables, str(tmp_path))
    ).merge(design)
    assert (
        scored.groupby("kernel").held_out.sum().tolist()
        == [math.ceil(len(design.dropna()) / 10)] * 3
    )
    group_means = (
        scored[~scored.held_out]
        .groupby(["kernel", "class_3", "male"])[["margin", "survived"]]
        .mean()
    )
    np.testing.assert_allclose(
        group_means.margin["rbf"], np.sign(group_means.survived["rbf"] - 0.5), atol=1e-4
    )
    assert_submission(
        tmp_path / "predictions",
        scored.query("kernel == 'poly' and dataset == 'score'"),
        numbered=True,
    )
    surface = to_pandas(
        formula.svm_decision_surface(spark, odd_tables), "kernel", "x", "y"
    )
    assert len(surface) == 120_000
    np.testing.assert_allclose(
        surface.query("x in (0, 1) and y in (0, 1)").margin, group_means.margin
    )


def test_formula_forest_accuracy_is_close_to_upper_bound(spark, odd_tables, design):
    scored = to_pandas(formula.formula_forest_accuracy(spark, odd_tables))
    feature_groups = design.dropna().groupby(DESIGN_COLUMNS)
    max_accuracy = (
        0.5 + (feature_groups.survived.transform("mean") - 0.5).abs()
    ).mean()
    assert set(scored.accuracy) == {accuracy(scored)}
    assert max_accuracy - 0.02 <= accuracy(scored) <= max_accuracy + 1e-12
