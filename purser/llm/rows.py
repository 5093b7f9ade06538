"""Document row helpers shared by all operators, implemented with the DataFrame API only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import as_column
from purser.operators.joins import lookup_join
from purser.operators.ordering import add_row_index
from purser.runtime import SizedTable, measure_size, stash

_SAMPLING_RESOLUTION = 1 << 52
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(as_column(name).cast("string"), F.lit(""))


def id_as_long(name: str) -> Column:
    """Cast an integer id column to long."""
    return as_column(name).cast("long")


def content_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null composite key from the document id and a hash of its text."""
    return F.struct(
        id_as_long(id_column).alias("doc_id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def nest_row(
    df: DataFrame, columns: Sequence[str] | None, /, **working_columns: Column
) -> DataFrame:
    """Nest ``columns`` (default: all) in a ``row`` struct and add the working columns, avoiding name collisions."""
    row = F.struct(*map(as_column, columns or df.columns)).alias("row")
    return df.select(
        row, *(column.alias(name) for name, column in working_columns.items())
    )


def unnest_row(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    passthrough_columns = [F.col("row")[name].alias(name) for name in names]
    return df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in result_columns.items()),
    )


def checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and checkpoint the result so that the ids are stable across task retries."""
    return stash(df.withColumn("row_no", F.monotonically_increasing_id()))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately instead of at garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return stash(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def build_lookup_table(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` and measure its size for use in :func:`purser.operators.joins.lookup_join`."""
    return measure_size(stash(df))


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``key``, pre-filtering so few extra rows are sorted."""
    sample_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLING_RESOLUTION))
    fraction = min((1.1 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(sample_hash < int(fraction * _SAMPLING_RESOLUTION))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def salt_duplicate_keys(df: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
    """Salt duplicate values of the hash column ``key`` so that their rows are not all sent to one task.

    Duplicates are numbered by ``order_by`` using range partitioning, and the row number is hashed into the key.
    The set of salted keys therefore does not depend on the input partitioning.
    """
    duplicate_keys = build_lookup_table(
        df.groupBy("key").agg(F.count("*").alias("n_equal")).filter("n_equal > 1")
    )
    if not duplicate_keys.n_rows:
        return df
    with_counts = lookup_join(df, duplicate_keys, ["key"])
    duplicates = checkpoint_with_row_ids(
        with_counts.filter(F.col("n_equal").isNotNull())
    )
    duplicates = add_row_index(
        duplicates, [*order_by, "row_no"], by=["key"], output="copy_no"
    )
    duplicates = duplicates.withColumn("key", F.xxhash64("key", "copy_no")).select(
        *df.columns
    )
    return (
        with_counts.filter(F.col("n_equal").isNull())
        .drop("n_equal")
        .unionByName(duplicates)
    )


def filter_by_keep_flag(
    docs: DataFrame,
    flag_rows: Callable[..., DataFrame],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the rows, with all their columns, for which ``flag_rows`` sets ``kept`` to true.

    ``flag_rows`` passes through only an (id, text hash) key, and only the keys of dropped rows are joined back.
    When rows with the same id and text are deduplicated, an arbitrary one is retained.
    """
    key = content_key(id_column, text_column)
    rows = nest_row(
        docs,
        None,
        doc_id=id_as_long(id_column),
        text=text_or_empty(text_column),
        key=key,
    )
    keep_flags = (
        flag_rows(rows, keep=["key"])
        .groupBy("key")
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all"))
    )
    dropped_keys = build_lookup_table(keep_flags.filter(~F.col("all")).drop("all"))
    flagged = lookup_join(rows.select("row", "key"), dropped_keys, ["key"])
    retained = flagged.filter(F.col("one_stays").isNull())
    if not dropped_keys.frame.filter("one_stays").isEmpty():
        retained = retained.unionByName(
            flagged.filter("one_stays").dropDuplicates(["key"])
        )
    return unnest_row(retained)
