"""Jobs that fit logistic regression, three kernel SVMs and a random forest on the complete cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.losses import deviance_residual
from purser.models.formula import FormulaLogit
from purser.models.kernel import KernelSvm, KernelSvmModel
from purser.models.linear import Logit
from purser.models.trees import RandomForest
from purser.operators import distributions, metrics
from purser.operators.ordering import add_row_index
from purser.operators.relational import select_positions, union_all
from purser.operators.splits import split_random
from purser.recipes.codes import LABEL
from purser.recipes.formula import (
    DESIGN_COLUMNS,
    LOGIT_TERMS,
    filter_complete_cases,
    build_design_matrix,
)
from purser.runtime import run_concurrently, resolve_output_dir, stash
from purser.sources import files
from purser.sources.csv import write_csv, write_indexed_csv, write_indexed_predictions
from purser.sources.saved_models import load_model, save_model
from purser.sources.tables import (
    IS_SCORE,
    IS_TRAIN,
    ROW_KEY,
    from_records,
    read_manifest,
    read_manifests,
)
from purser.stages import fit_transform

LOGIT = Logit(features=LOGIT_TERMS, label=LABEL)
PLOTTED_TERMS = ["class_3", "male", "age"]
SVM = KernelSvm(features=["class_3", "male"], label=LABEL, gamma=3.0)
KERNELS = ["linear", "rbf", "poly"]
SVM_HOLDOUT_FRACTION = 0.1
FORMULAS = (
    "survived ~ C(pclass) + C(sex) + age + sibsp + C(embarked)",
    "survived ~ C(pclass) + C(sex) + age + sibsp + C(embarked) + parch",
    "survived ~ C(sex) + pclass + fare",
)
POSITION_PAIRS = ((2, 3), (3, 1), (7, 3), (3, 6))
POSITION_BINS = 20


def _load_training_design(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_design_matrix(
        read_manifest(spark, input_dir, "train"), keep=["passenger_id", LABEL]
    )


def _load_combined_design(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_design_matrix(read_manifests(spark, input_dir), keep=[*ROW_KEY, LABEL])


def logit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unregularised logit's coefficients, standard errors, significance, intervals and goodness of fit."""
    return LOGIT.fit(_load_training_design(spark, input_dir)).summary(spark)


def logit_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the logit's fitted probability and deviance residual for each complete training case."""
    scored = fit_transform(LOGIT, _load_training_design(spark, input_dir))
    return scored.select(
        "passenger_id",
        LABEL,
        "probability",
        deviance_residual(LABEL, "margin").alias("residual"),
    )


def logit_fit_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate logit probabilities, labels and residuals into 20 row-position bins to diagnose lack of fit."""
    passengers = read_manifest(spark, input_dir, "train")
    n_rows = passengers.count()
    model = LOGIT.fit(_load_training_design(spark, input_dir))
    indexed = add_row_index(
        passengers, ["passenger_id"], output="position", n_rows=n_rows
    )
    scored = model.transform(build_design_matrix(indexed, keep=["position", LABEL]))
    scored = scored.withColumn("residual", deviance_residual(LABEL, "margin"))
    agg_exprs = [
        agg_fn(column).alias(f"{name}_{column}")
        for column in ("probability", "residual")
        for name, agg_fn in {"min": F.min, "mean": F.avg, "max": F.max}.items()
    ]
    return scored.groupBy(
        F.expr(f"int({POSITION_BINS} * position div {n_rows})").alias("position_bin")
    ).agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.count("*").alias("n"),
        F.sum(LABEL).alias("survivors"),
        *agg_exprs,
    )


def formula_driven_logit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    formulas: Sequence[str] = FORMULAS,
) -> DataFrame:
    """Fit and summarise one logit per formula, using the same complete cases so that likelihoods are comparable.

    Saves each model as ``model_<number>``, then reloads it to write ``probabilities_<number>`` for the scoring dataset.
    """
    output_path = resolve_output_dir(spark, output_dir, "formula_driven_logit")
    train = filter_complete_cases(read_manifest(spark, input_dir, "train"))

    def fit_and_score(number: int) -> DataFrame:
        model = FormulaLogit(formula=formulas[number - 1]).fit(train)
        path = files.join(output_path, f"model_{number}")
        save_model(spark, model, path)
        scored = load_model(spark, path).transform(
            read_manifest(spark, input_dir, "score")
        )
        probabilities = scored.select("passenger_id", "probability")
        write_indexed_csv(
            probabilities,
            files.join(output_path, f"probabilities_{number}"),
            ["passenger_id"],
        )
        return model.summary(spark).withColumn("formula_no", F.lit(number))

    summaries = union_all(
        run_concurrently(spark, fit_and_score, range(1, len(formulas) + 1))
    )
    return summaries.select(
        "formula_no", "term", "coefficient", "std_error", "n_rows", "log_likelihood"
    )


def logit_probability_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the logit's fitted probabilities to show model confidence."""
    return distributions.score_density(
        fit_transform(LOGIT, _load_training_design(spark, input_dir)), "probability"
    )


def logit_probability_by_term(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of the logit's fitted probabilities against each of third class, sex and age."""
    scored = fit_transform(LOGIT, _load_training_design(spark, input_dir))

    def bin_by_term(term: str, value_range: tuple[float, float]) -> DataFrame:
        bin_counts = distributions.binned_scatter(
            scored, {"probability": (0.0, 1.0), term: value_range}, LABEL
        )
        return bin_counts.select(F.lit(term).alias("term"), "*").withColumnRenamed(
            f"{term}_bin", "term_bin"
        )

    ranges = distributions.value_ranges(scored, PLOTTED_TERMS)
    return union_all(bin_by_term(*item) for item in ranges.items()).withColumnRenamed(
        "positives", "survivors"
    )


def formula_logit_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the logit's probability for each passenger in the scoring dataset, or null for incomplete cases.

    Writes the model ``summary`` and the row-indexed ``probabilities``.
    """
    output_path = resolve_output_dir(spark, output_dir, "formula_logit_submission")
    design = _load_combined_design(spark, input_dir)
    model = LOGIT.fit(design)
    write_csv(model.summary(spark).coalesce(1), files.join(output_path, "summary"))
    scored = model.transform(design.filter(IS_SCORE)).select(
        "passenger_id", "probability"
    )
    submission = (
        read_manifest(spark, input_dir, "score")
        .select("passenger_id")
        .join(scored, "passenger_id", "left")
    )
    indexed = write_indexed_csv(
        submission, files.join(output_path, "probabilities"), ["passenger_id"]
    )
    return indexed.select("passenger_id", "row_no", "probability")


def _with_holdout(design: DataFrame) -> DataFrame:
    return split_random(
        design, ["passenger_id"], SVM_HOLDOUT_FRACTION, among=F.isnotnull(LABEL)
    )


def _fit_svms(split_df: DataFrame) -> list[KernelSvmModel]:
    patterns = SVM.condense(split_df.filter("NOT held_out"))
    estimators = [SVM.changed(kernel=kernel) for kernel in KERNELS]
    return run_concurrently(
        split_df.sparkSession,
        lambda estimator: estimator.fit_patterns(patterns),
        estimators,
    )


def _score_with_svms(models: list[KernelSvmModel], df: DataFrame) -> DataFrame:
    return union_all(
        model.transform(df).select(F.lit(kernel).alias("kernel"), "*")
        for kernel, model in zip(KERNELS, models)
    )


def formula_svm_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from third class and sex with linear, RBF and polynomial SVMs fitted on a random 90% training split.

    Writes the polynomial SVM's row-indexed ``predictions``.
    """
    output_path = resolve_output_dir(spark, output_dir, "formula_svm_submission")
    split_df = _with_holdout(_load_combined_design(spark, input_dir))
    scored = _score_with_svms(_fit_svms(split_df.filter(IS_TRAIN)), split_df)
    write_indexed_predictions(
        scored.filter(f"kernel = 'poly' AND {IS_SCORE}"),
        files.join(output_path, "predictions"),
    )
    return scored.select("kernel", *ROW_KEY, "held_out", "margin", "prediction")


def svm_decision_surface(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the margins of the three SVMs on a 200x200 mesh grid over third class (x) and sex (y)."""
    design, (x, y) = _load_training_design(spark, input_dir), SVM.inputs
    surfaces = _score_with_svms(
        _fit_svms(_with_holdout(design)), distributions.build_mesh_grid(design, x, y)
    )
    return surfaces.withColumnsRenamed({x: "x", y: "y"})


def _evaluate_svm(
    model: KernelSvmModel, patterns: DataFrame
) -> dict[str, float | None]:
    """Return row counts and accuracy for the training and holdout splits, plus the training hinge loss."""
    metric_fns = {"accuracy": metrics.accuracy, "hinge_loss": metrics.hinge_loss}
    by_split = {
        row.held_out: row
        for row in metrics.evaluate(
            model.transform(patterns), metric_fns, ["held_out"]
        ).collect()
    }
    train_metrics = by_split[False]
    holdout_metrics = by_split.get(True, {"n": 0, "accuracy": None})
    return {
        "n_fitted": train_metrics["n"],
        "n_held_out": holdout_metrics["n"],
        "train_accuracy": train_metrics["accuracy"],
        "holdout_accuracy": holdout_metrics["accuracy"],
        "hinge_loss": train_metrics["hinge_loss"],
    }


def svm_feature_pair_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pairs: Sequence[Sequence[int]] = POSITION_PAIRS,
) -> DataFrame:
    """Compare the accuracy and hinge loss of the three SVMs on pairs of design matrix columns selected by position.

    Writes the polynomial SVM's row-indexed ``predictions_<number>`` for each pair.
    """
    output_path = resolve_output_dir(spark, output_dir, "svm_feature_pair_comparison")
    design = _load_combined_design(spark, input_dir)
    feature_pairs = [
        select_positions(design.select(*DESIGN_COLUMNS), pair).columns for pair in pairs
    ]
    split_df = stash(_with_holdout(design))

    def evaluate_pair(number: int) -> list[dict]:
        first, second = feature_pairs[number - 1]
        df = split_df.select(
            *ROW_KEY,
            LABEL,
            "held_out",
            F.col(first).alias("first"),
            F.col(second).alias("second"),
        )
        svm = SVM.changed(features=["first", "second"])
        all_patterns = svm.condense(df, ["held_out"]).frame
        train_patterns = svm.condense(df.filter("NOT held_out"))
        models = {
            kernel: svm.changed(kernel=kernel).fit_patterns(train_patterns)
            for kernel in KERNELS
        }
        scored = models["poly"].transform(df.filter(IS_SCORE))
        write_indexed_predictions(
            scored, files.join(output_path, f"predictions_{number}")
        )
        pair = {"pair_no": number, "first_feature": first, "second_feature": second}
        return [
            pair | {"kernel": kernel} | _evaluate_svm(model, all_patterns)
            for kernel, model in models.items()
        ]

    schema = (
        "pair_no int, kernel string, first_feature string, second_feature string, n_fitted bigint, n_held_out bigint, "
        "train_accuracy double, holdout_accuracy double, hinge_loss double"
    )
    results = run_concurrently(spark, evaluate_pair, range(1, len(feature_pairs) + 1))
    return from_records(
        spark, (record for records in results for record in records), schema
    )


def formula_forest_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a 100-tree random forest on the complete cases and return its in-sample predictions and accuracy."""
    scored = fit_transform(
        RandomForest(features=DESIGN_COLUMNS, label=LABEL),
        _load_training_design(spark, input_dir),
    )
    accuracy = metrics.to_outcome_table(scored, LABEL).agg(metrics.accuracy()).scalar()
    return scored.select(
        "passenger_id", LABEL, "prediction", accuracy.alias("accuracy")
    )
