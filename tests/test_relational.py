from math import nan

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from purser.operators import joins, relational
from purser.runtime import materialize
from tests.helpers import frame, get_executed_plan, values


@pytest.fixture
def rows(spark):
    data = [
        (1, 1.5, "male", "S"),
        (2, nan, None, "male"),
        (3, None, "other", "Q"),
        (4, 0.0, "male", None),
    ]
    return frame(spark, "id int, `Age*Class` double, sex string, port string", data)


def test_select_and_drop_columns(rows):
    assert relational.select_positions(rows, [3, 1]).columns == ["port", "Age*Class"]
    assert relational.columns_of_type(rows, StringType) == ["sex", "port"]
    assert relational.drop_columns(rows, ["Age*Class"]).columns == ["id", "sex", "port"]
    with pytest.raises(KeyError, match="prot"):
        relational.drop_columns(rows, ["prot"])


def test_nan_counts_as_missing(rows):
    assert values(relational.filter_missing(rows, "Age*Class"), "id") == [2, 3]
    assert values(relational.drop_missing(rows), "id") == [1]
    assert values(relational.drop_missing(rows, ["sex"]), "id") == [1, 3, 4]


def test_update_where_preserves_unmatched_rows(rows):
    is_male = F.col("sex") == "male"
    assert values(relational.update_where(rows, is_male, "port", "C"), "port") == [
        "C",
        "male",
        "Q",
        "C",
    ]
    assert values(relational.update_where(rows, is_male, "new", 1), "new") == [
        1,
        None,
        None,
        1,
    ]


def test_replaces_exact_matches_in_all_string_columns(rows):
    encoded_df = relational.replace_string_values(
        rows, {"male": 0, "S": 5}, cast={"sex": "int"}
    )
    assert values(encoded_df, "sex") == [0, None, None, 0]
    assert values(encoded_df, "port") == ["5", "0", "Q", None]


def test_unmapped_numeric_strings_are_cast_to_null(spark):
    df = frame(spark, "id int, sex string", enumerate(["male", "7", " 9 "]))
    assert values(
        relational.replace_string_values(df, {"male": 0}, cast={"sex": "int"}), "sex"
    ) == [0, None, None]


def test_union_requires_matching_column_types(rows):
    union_df = relational.union_datasets(first=rows, second=rows.drop("sex"))
    assert union_df.filter("dataset = 'second' AND sex IS NULL").count() == 4
    with pytest.raises(TypeError, match="id is bigint in second"):
        relational.union_datasets(
            first=rows, second=rows.withColumn("id", F.col("id").cast("bigint"))
        )


def test_head_and_tail_sort_nulls_last(rows):
    assert [row.id for row in relational.head(rows, ["port"], 2).collect()] == [3, 1]
    assert [row.id for row in relational.tail(rows, ["port"], 2).collect()] == [2, 4]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )


def test_group_statistics_are_joined_to_every_row(skewed, either_method):
    result_df = joins.attach_group_stat(skewed, ["key"], F.count("*").alias("size"))
    assert result_df.columns == ["id", "key", "size"]
    assert values(result_df, "size") == [2000, 1, None] * 2000
    assert (
        values(joins.attach_group_stat(skewed, [], F.max("id").alias("last")), "last")
        == [5999] * 6000
    )


def test_large_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, large_table_methods
):
    joined_df = joins.lookup_join(
        skewed, materialize(skewed.groupBy("key").count()), ["key"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("count"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row[1] for row in partition_stats) < 2000


def test_tiles_are_bounded_and_cover_every_pair_once(skewed):
    def count_tile_rows(left, right):
        return pa.table({"left": [left.num_rows], "right": [right.num_rows]})

    hot_df = skewed.filter("key = -1")
    schema = DataType.fromDDL("left bigint, right bigint")
    tiles = joins.cogroup_in_tiles(
        hot_df,
        hot_df.filter("id < 1500"),
        ["key"],
        count_tile_rows,
        schema,
        tile_rows=200,
    ).collect()
    assert sum(tile.left * tile.right for tile in tiles) == 2000 * 500
    assert max(map(max, tiles)) < 300
