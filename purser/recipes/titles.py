"""Title extraction from names of the form ``Surname, Title. Given``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from purser.functions.recode import keep_or_other, replace_values
from purser.functions.text import extract_between, extract_pattern

# Matches a word preceded by a space and followed by a dot.
TITLE_PATTERN = r" ([A-Za-z]+)\."
NO_TITLE = "NA"

# Group titles too infrequent to learn from, and normalise variants of common ones.
RARE_TITLES = [
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
    "Dona",
]
TITLE_GROUPS = {
    **dict.fromkeys(RARE_TITLES, "Rare"),
    "Mlle": "Miss",
    "Ms": "Miss",
    "Mme": "Mrs",
}

# Coarser grouping for the deep network: four common titles, their variants and a catch-all category.
COMMON_TITLES = ["Master", "Miss", "Mr", "Mrs"]
COMMON_TITLE_VARIANTS = {"Mlle": "Miss", "Mme": "Mrs", "Lady": "Mrs", "Ms": "Mrs"}
OTHER_TITLES = "Others"


def with_word_title(df: DataFrame) -> DataFrame:
    """Append ``word_title``, the first word of the name that ends in a dot, and its ``title_group``."""
    with_title = df.withColumn(
        "word_title", extract_pattern("full_name", TITLE_PATTERN)
    )
    return with_title.withColumn(
        "title_group", replace_values("word_title", TITLE_GROUPS)
    )


def with_field_title(df: DataFrame) -> DataFrame:
    """Append ``field_title``, the text between the comma and the dot, and its ``field_group``."""
    with_title = df.withColumn("field_title", extract_between("full_name", ",", "."))
    canonical_title = replace_values("field_title", COMMON_TITLE_VARIANTS)
    return with_title.withColumn(
        "field_group", keep_or_other(canonical_title, COMMON_TITLES, OTHER_TITLES)
    )
