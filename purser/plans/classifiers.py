"""Jobs that train, compare and deploy the nine classifiers on the ordinal features.

Each classifier is fitted on the training passengers with all eight features present and scores both manifests.
Passengers with a missing feature get null scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import as_percent
from purser.functions.recode import flag
from purser.models.base import Classifier
from purser.models.bayes import NaiveBayes
from purser.models.descent import HingeSgd, Perceptron
from purser.models.kernel import KernelSvm
from purser.models.knn import NearestNeighbours
from purser.models.linear import LinearSvm, Logistic
from purser.models.trees import DecisionTree, RandomForest
from purser.models.tuning import leaderboard
from purser.operators import metrics
from purser.operators.joins import lookup_join
from purser.operators.ordering import rank_by_rate
from purser.operators.relational import latest_per_key, union_datasets, union_all
from purser.operators.splits import FOLD_COLUMN, assign_folds
from purser.recipes.codes import LABEL
from purser.recipes.ordinal import ORDINAL_FEATURES, build_ordinal_pipeline
from purser.runtime import (
    checkpoint,
    run_concurrently,
    measure_size,
    resolve_output_dir,
    stash,
)
from purser.sources import files
from purser.sources.csv import (
    read_predictions,
    write_indexed_predictions,
    write_predictions,
)
from purser.sources.lines import (
    LINE_KEY,
    get_valid_records,
    read_lines,
    get_rejected_lines,
    validate_lines,
)
from purser.sources.saved_models import load_model, save_model
from purser.sources.stored import append_new_rows
from purser.sources.tables import IS_SCORE, ROW_KEY, read_manifest, read_manifests
from purser.stages import fit_transform

_INPUTS = {"features": ORDINAL_FEATURES, "label": LABEL}
CLASSIFIERS = {
    "logistic": Logistic(**_INPUTS),
    "rbf_svm": KernelSvm(**_INPUTS),
    "knn": NearestNeighbours(**_INPUTS, key="passenger_id", k=3),
    "naive_bayes": NaiveBayes(**_INPUTS),
    "perceptron": Perceptron(**_INPUTS),
    "linear_svm": LinearSvm(**_INPUTS),
    "sgd": HingeSgd(**_INPUTS),
    "decision_tree": DecisionTree(**_INPUTS),
    "random_forest": RandomForest(**_INPUTS),
}
BACKTEST_FOLDS = 5


def load_ordinal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Load the key, label and ordinal features of both manifests, materialized for reuse in fitting and scoring."""
    features_df = fit_transform(
        build_ordinal_pipeline(per_dataset=True), read_manifests(spark, folder)
    )
    return stash(features_df.select(*ROW_KEY, LABEL, *ORDINAL_FEATURES))


def _fit_and_score(
    spark: SparkSession, input_dir: str, model_name: str, *output_columns: str
) -> DataFrame:
    scored_df = fit_transform(
        CLASSIFIERS[model_name], load_ordinal_features(spark, input_dir)
    )
    return scored_df.select(*ROW_KEY, *output_columns, "prediction")


def logistic_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with L2-regularised logistic regression."""
    return _fit_and_score(spark, input_dir, "logistic", "probability")


def logistic_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank features by logistic regression coefficient to show their effect on the odds of survival."""
    features_df = fit_transform(
        build_ordinal_pipeline(), read_manifest(spark, input_dir, "train")
    )
    return CLASSIFIERS["logistic"].fit(features_df).coefficient_table(spark)


def linear_svm_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each passenger's margin using a linear SVM with squared hinge loss."""
    return _fit_and_score(spark, input_dir, "linear_svm", "margin")


def rbf_svm_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each passenger's margin using an SVM with an RBF kernel."""
    return _fit_and_score(spark, input_dir, "rbf_svm", "margin")


def knn_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each passenger with k-NN (k=3), including the votes and the distance to the farthest neighbour."""
    return _fit_and_score(spark, input_dir, "knn", "votes", "radius")


def naive_bayes_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with Gaussian naive Bayes."""
    return _fit_and_score(spark, input_dir, "naive_bayes", "probability")


def perceptron_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each passenger's margin using an averaged perceptron."""
    return _fit_and_score(spark, input_dir, "perceptron", "margin")


def sgd_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each passenger's margin using a hinge-loss model trained by stochastic gradient descent."""
    return _fit_and_score(spark, input_dir, "sgd", "margin")


def decision_tree_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict survival with a fully grown decision tree, including supporting training statistics.

    ``n_alike`` is the number of training passengers with identical features, and ``seen_probability`` is
    their survival rate.
    """
    features_df = load_ordinal_features(spark, input_dir)
    tree = CLASSIFIERS["decision_tree"]
    patterns = tree.condense(features_df)
    scored_df = lookup_join(
        tree.fit_patterns(patterns).transform(features_df),
        measure_size(patterns.frame),
        ORDINAL_FEATURES,
    )
    return scored_df.select(
        *ROW_KEY,
        F.when(F.isnotnull("prediction"), F.coalesce("n", F.lit(0))).alias("n_alike"),
        F.when(F.col("n") > 0, F.col("probability")).alias("seen_probability"),
        "prediction",
    )


def random_forest_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with a random forest of 100 fully grown trees."""
    return _fit_and_score(spark, input_dir, "random_forest", "probability")


def classifier_leaderboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the nine classifiers by training accuracy and write the random forest's ``predictions``."""
    folder = resolve_output_dir(spark, output_dir, "classifier_leaderboard")
    features_df = load_ordinal_features(spark, input_dir)
    # The k-NN feature patterns contain everything the other models need, so aggregate the rows only once.
    ranking_df, models = leaderboard(
        CLASSIFIERS, CLASSIFIERS["knn"].condense(features_df)
    )
    write_predictions(
        models["random_forest"].transform(features_df.filter(IS_SCORE)),
        files.join(folder, "predictions"),
    )
    score = as_percent("n_correct", "n_rows").alias("score")
    return ranking_df.select("model_name", "n_rows", "n_correct", score, "place")


def _write_indexed_submission(
    spark: SparkSession, input_dir: str, folder: str, classifier: Classifier
) -> DataFrame:
    features_df = load_ordinal_features(spark, input_dir)
    scored_df = classifier.fit(features_df).transform(features_df.filter(IS_SCORE))
    return write_indexed_predictions(scored_df, files.join(folder, "predictions"))


def tuned_svm_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write indexed ``predictions`` from an RBF SVM (gamma=0.1) without rerunning hyperparameter search."""
    folder = resolve_output_dir(spark, output_dir, "tuned_svm_submission")
    return _write_indexed_submission(
        spark, input_dir, folder, CLASSIFIERS["rbf_svm"].changed(gamma=0.1)
    )


def tuned_knn_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write indexed ``predictions`` from k-NN (k=5, Manhattan distance) without rerunning hyperparameter search."""
    folder = resolve_output_dir(spark, output_dir, "tuned_knn_submission")
    return _write_indexed_submission(
        spark, input_dir, folder, CLASSIFIERS["knn"].changed(k=5, p=1)
    )


def _predict_baseline(passengers_df: DataFrame) -> DataFrame:
    return passengers_df.withColumn("prediction", flag(F.col("sex") == "female"))


def baseline_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baseline ``predictions``: a passenger survives if and only if they are female."""
    path = files.join(
        resolve_output_dir(spark, output_dir, "baseline_submission"), "predictions"
    )
    write_predictions(_predict_baseline(read_manifest(spark, input_dir, "score")), path)
    return read_predictions(spark, path).withColumnRenamed("prediction", LABEL)


def submission_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the baseline and the nine classifiers on a 20% holdout of the training data.

    Writes one prediction file per model, named after the model, and evaluates those files.
    """
    folder = resolve_output_dir(spark, output_dir, "submission_backtest")
    folds_df = assign_folds(
        read_manifest(spark, input_dir, "train"), LABEL, "passenger_id", BACKTEST_FOLDS
    )
    is_holdout = F.col(FOLD_COLUMN) == BACKTEST_FOLDS - 1
    holdout_df = folds_df.filter(is_holdout).drop(LABEL)
    labels_df = folds_df.filter(is_holdout).select("passenger_id", LABEL)

    manifests_df = union_datasets(train=folds_df.filter(~is_holdout), score=holdout_df)
    features_df = fit_transform(build_ordinal_pipeline(per_dataset=True), manifests_df)
    features_df = stash(features_df.select(*ROW_KEY, LABEL, *ORDINAL_FEATURES))
    patterns = CLASSIFIERS["knn"].condense(features_df)
    unlabelled_df = features_df.filter(IS_SCORE)

    def write_submission(name: str) -> DataFrame:
        is_model = name in CLASSIFIERS
        path = files.join(folder, name)
        scored_df = (
            CLASSIFIERS[name].fit_patterns(patterns).transform(unlabelled_df)
            if is_model
            else _predict_baseline(holdout_df)
        )
        write_predictions(scored_df, path)
        return read_predictions(spark, path).withColumn("model_name", F.lit(name))

    predictions_df = union_all(
        run_concurrently(spark, write_submission, ["baseline", *CLASSIFIERS])
    ).join(labels_df, "passenger_id")
    counts = F.count("*").alias("n_rows"), F.count_if(F.isnull("prediction")).alias(
        "n_missing"
    )
    metrics_df = (
        metrics.to_outcome_table(predictions_df, LABEL)
        .groupBy("model_name")
        .agg(*counts, *metrics.confusion_counts())
    )
    accuracy = (F.col("true_positives") + F.col("true_negatives")) / F.col("n_rows")
    return rank_by_rate(
        checkpoint(metrics_df.withColumn("accuracy", accuracy)), "accuracy"
    )


def csv_to_predictions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines, route invalid ones to ``quarantine``, and write logistic regression ``predictions``.

    Passengers are deduplicated by keeping the last valid line from the last file.
    """
    folder = resolve_output_dir(spark, output_dir, "csv_to_predictions")
    validated_df = stash(validate_lines(read_lines(spark, input_dir)))
    append_new_rows(
        get_rejected_lines(validated_df), files.join(folder, "quarantine"), LINE_KEY
    )
    passengers_df = stash(
        latest_per_key(get_valid_records(validated_df), ROW_KEY, LINE_KEY)
    )
    model = Pipeline(
        stages=[build_ordinal_pipeline(per_dataset=True), CLASSIFIERS["logistic"]]
    ).fit(passengers_df)
    scored_df = model.transform(passengers_df.filter(IS_SCORE)).select(
        "passenger_id", "probability", "prediction"
    )
    write_predictions(scored_df, files.join(folder, "predictions"))
    return scored_df


def fit_and_save_model(
    spark: SparkSession, input_dir: str, model_dir: str
) -> DataFrame:
    """Fit and save a pipeline of ordinal preprocessing and logistic regression, and return its coefficients."""
    model = Pipeline(stages=[build_ordinal_pipeline(), CLASSIFIERS["logistic"]]).fit(
        read_manifest(spark, input_dir, "train")
    )
    save_model(spark, model, model_dir)
    return model.stages[-1].coefficient_table(spark)


def score_with_saved_model(
    spark: SparkSession, input_dir: str, model_dir: str
) -> DataFrame:
    """Score the raw scoring manifest with a saved model, without reading the training data."""
    scored_df = load_model(spark, model_dir).transform(
        read_manifest(spark, input_dir, "score")
    )
    return scored_df.select("passenger_id", "probability", "prediction")


def saved_model_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessing and classifier pipeline, save it as ``model``, then reload it for scoring."""
    model_dir = files.join(
        resolve_output_dir(spark, output_dir, "saved_model_scoring"), "model"
    )
    fit_and_save_model(spark, input_dir, model_dir)
    return score_with_saved_model(spark, input_dir, model_dir)
