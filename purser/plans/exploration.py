"""Exploratory analysis of passenger survival, used to guide feature selection."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import truncate
from purser.functions.recode import differs, flag
from purser.operators import distributions, profile
from purser.operators.binning import BinEqualWidth, BinQuantile
from purser.operators.joins import lookup_join
from purser.operators.ordering import rank_by_rate
from purser.operators.quantiles import median
from purser.operators.relational import all_not_missing, drop_missing
from purser.recipes.codes import (
    LABEL,
    family_size,
    is_alone,
    build_port_imputer,
    relatives,
)
from purser.recipes.formula import build_design_matrix
from purser.recipes.ordinal import build_age_imputer
from purser.recipes.titles import NO_TITLE, with_word_title
from purser.runtime import materialize
from purser.sources.schemas import NUMERIC_ATTRIBUTES
from purser.sources.tables import read_manifest, read_manifests
from purser.stages import fit_transform

SURVIVAL_RATE_FEATURES = [
    "pclass",
    "sex",
    "sibsp",
    "parch",
    "family_size",
    "is_alone",
    "embarked",
]
AGE_FACETS = [["survived"], ["survived", "pclass"], ["pclass", "sex"]]


def survival_rate_by_title(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the titles extracted from passenger names by survival rate, grouping rare titles together."""
    passengers = with_word_title(read_manifest(spark, input_dir, "train"))
    rates = rank_by_rate(
        profile.target_rate(passengers, ["title_group"], LABEL), "rate"
    )
    return rates.withColumnsRenamed({"title_group": "title", "positives": "survivors"})


def survival_rate_by_feature(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the categories of each feature in ``SURVIVAL_RATE_FEATURES`` by survival rate."""
    passengers = fit_transform(
        build_port_imputer(), read_manifest(spark, input_dir, "train")
    )
    passengers = passengers.withColumns(
        {"family_size": family_size(), "is_alone": is_alone()}
    )
    rates = profile.target_rate_per_column(passengers, SURVIVAL_RATE_FEATURES, LABEL)
    renames = {"column_name": "feature", "value": "category", "positives": "survivors"}
    return rank_by_rate(rates, "rate", ["column_name"]).withColumnsRenamed(renames)


def _survival_by_band(passengers: DataFrame, binner: Estimator) -> DataFrame:
    bin_model = binner.fit(passengers)
    rates = profile.target_rate(bin_model.transform(passengers), ["band_no"], LABEL)
    all_bins = (
        bin_model.bins().join(rates, "band_no", "left").fillna(0, ["n", "positives"])
    )
    return all_bins.withColumnRenamed("positives", "survivors")


def survival_by_age_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the survival rate in five equal-width age bins, after imputing and truncating ages to whole years."""
    imputed = fit_transform(
        build_age_imputer(), read_manifest(spark, input_dir, "train")
    )
    truncated = imputed.withColumn("age", truncate("age"))
    return _survival_by_band(
        truncated, BinEqualWidth(column="age", n_bins=5, output="band_no")
    )


def survival_by_fare_quartile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the survival rate per fare quartile, using exact quantiles."""
    passengers = read_manifest(spark, input_dir, "train")
    return _survival_by_band(
        passengers, BinQuantile(column="fare", n_bins=4, output="band_no")
    )


def title_sex_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate raw titles by sex, including zero counts, to identify titles that can be merged."""
    passengers = with_word_title(read_manifest(spark, input_dir, "train"))
    return profile.crosstab(passengers, "word_title", "sex").withColumnRenamed(
        "word_title", "title"
    )


def title_group_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean of each numeric attribute by dataset and title."""
    passengers = with_word_title(read_manifests(spark, input_dir)).withColumns(
        {"title": F.coalesce("title_group", F.lit(NO_TITLE)), "relatives": relatives()}
    )
    return profile.group_means(
        passengers, ["dataset", "title"], [LABEL, *NUMERIC_ATTRIBUTES, "relatives"]
    )


def survival_shares_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the label distribution of the complete cases: overall, by sex, and by sex and class tier (high/low)."""
    complete_cases = build_design_matrix(
        read_manifest(spark, input_dir, "train"), keep=[LABEL, "sex", "pclass"]
    )
    class_tier = flag(differs("pclass", 3), "high", "low")
    segments = F.array(F.lit("all"), "sex", F.concat_ws("_", "sex", class_tier))
    return profile.group_share(
        complete_cases.withColumn("segment", F.explode(segments)), LABEL, ["segment"]
    )


def age_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 20-bin age histogram per facet: by outcome, by outcome and class, and by class and sex."""
    passengers = read_manifest(spark, input_dir, "train")
    facets = (
        F.struct(
            F.lit("/".join(columns)).alias("facet_by"),
            F.when(
                all_not_missing(passengers, columns), F.concat_ws("/", *columns)
            ).alias("facet"),
        )
        for columns in AGE_FACETS
    )
    faceted = passengers.select("age", F.inline(F.array(*facets)))
    return distributions.histogram(faceted, "age", by=["facet_by", "facet"])


def survival_rate_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the survival rate by port, class and sex, with a 95% bootstrap confidence interval."""
    passengers = read_manifest(spark, input_dir, "train")
    return distributions.mean_with_ci(passengers, LABEL, ["embarked", "pclass", "sex"])


def mean_fare_facets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean fare by port, outcome and sex."""
    passengers = read_manifest(spark, input_dir, "train")
    means = distributions.facet_mean(passengers, "fare", ["embarked", LABEL, "sex"])
    return means.withColumnsRenamed({"n_known": "n_fares", "mean": "mean_fare"})


def age_density_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of age per class at 1,000 points, using complete cases only."""
    complete_cases = build_design_matrix(
        read_manifest(spark, input_dir, "train"), keep=["pclass"]
    )
    densities = distributions.group_density(complete_cases, "age", ["pclass"])
    return densities.select("pclass", "point_no", F.col("x").alias("age"), "density")


def ticket_group_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each passenger's ticket group size, median age and mean fare, and their fare relative to the overall mean.

    Uses an aggregate and join instead of a window because of data skew: one charter ticket can cover much of the data.
    """
    passengers = read_manifest(spark, input_dir, "train")
    ticketed = drop_missing(passengers, ["ticket"])
    stats = ticketed.groupBy("ticket").agg(
        F.count("*").alias("group_size"), F.avg("fare").alias("group_mean_fare")
    )
    stats = stats.join(median(ticketed, "age", ["ticket"]), "ticket", "left")
    return lookup_join(passengers, materialize(stats), ["ticket"]).select(
        "passenger_id",
        "ticket",
        "group_size",
        F.col("median").alias("group_median_age"),
        "group_mean_fare",
        F.try_divide("fare", passengers.agg(F.avg("fare")).scalar()).alias(
            "fare_ratio"
        ),
    )
