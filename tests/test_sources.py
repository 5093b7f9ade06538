from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from purser import runtime
from purser.plans import manifests
from purser.plans.manifests_sql import MANIFEST_UPSERT_SQL
from purser.sources import csv, lines, stored, tables
from tests.helpers import (
    assert_same_rows,
    frame,
    get_executed_plan,
    read_csv_folder,
    run_sql,
    to_pandas,
    values,
)
from tests.odd_tables import LINES


def test_csv_round_trip_preserves_values(spark, tmp_path):
    edge_cases = [
        "",
        None,
        " padded ",
        'a "b", c',
        '"',
        "back\\slash",
        "#x",
        "\N{SNOWMAN}",
        "null",
    ]
    edge_cases += [
        "two\nlines",
        "two\r\nlines",
        "end\r",
        "nul\0",
        '""',
        " ",
        "\N{BYTE ORDER MARK}x",
    ]
    df = frame(
        spark,
        "text string, id int, x double",
        [(text, n, 0.1 * n or None) for n, text in enumerate(edge_cases)],
    )
    csv.write_csv(df, str(tmp_path))
    reloaded_df = csv.read_csv(spark, str(tmp_path), df.schema.toDDL(), verbatim=True)
    assert reloaded_df.orderBy("id").collect() == df.collect()


def test_read_csv_infers_schema(spark, tmp_path):
    # The passenger name is fictitious.
    (tmp_path / "in.csv").write_bytes(
        b'Id,Name,Fare,Cabin\r\n1,"Roe, Mr. C ""D""",7.5,\r\n'
    )
    assert tuple(csv.read_csv(spark, str(tmp_path)).first()) == (
        1,
        'Roe, Mr. C "D"',
        7.5,
        None,
    )


def test_numeric_columns_accept_null_markers_and_reject_other_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n3.0,nan,NA\nNA,1e2,x\n")
    rows = csv.read_csv(spark, str(tmp_path), "a int, b double, c string").collect()
    assert list(map(tuple, rows)) == [(3, None, "NA"), (None, 100.0, "x")]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        csv.read_csv(spark, str(tmp_path), "a int, b double, c double").collect()


def test_schema_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Parch,Other,SibSp\n1,x,2\n")
    assert tuple(
        csv.read_csv(spark, str(tmp_path), "sibsp int, parch int").first()
    ) == (2, 1)
    with pytest.raises(ValueError, match="one column for fare"):
        csv.read_csv(spark, str(tmp_path), "sibsp int, fare double")
    (tmp_path / "b.csv").write_text("SibSp,Other,Parch\n2,x,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_csv(spark, str(tmp_path), "sibsp int, parch int").collect()


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    stored.write_table(spark.range(3), path)
    with pytest.raises(Exception, match="on purpose"):
        stored.write_table(
            spark.range(5).selectExpr(
                "if(id < 4, id, raise_error('on purpose')) AS id"
            ),
            path,
        )
    assert values(spark.read.parquet(path), "id") == [0, 1, 2]


def test_small_upsert_avoids_full_table_shuffle(spark, tmp_path):
    table = stored.KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], ["version"]
    )
    table.write_full(spark.range(1000).selectExpr("id", "1 AS version"))
    table.merge(frame(spark, table.schema, [(0, 0), (1, 2), (None, 3)]))
    assert (
        values(table.read().where("id < 3"), "version") == [1, 2, 1]
        and table.read().count() == 1001
    )
    assert "SortMergeJoin" not in get_executed_plan(
        table.read()
    ) and "LeftAnti" in get_executed_plan(table.read())


def test_reads_manifests_from_csv(spark, small_tables, tmp_path):
    csv.write_csv(
        tables.read_table(spark, small_tables, "train_passengers"),
        str(tmp_path / "train_passengers.csv"),
    )
    csv.write_csv(
        tables.read_table(spark, small_tables, "score_passengers"),
        str(tmp_path / "test.csv"),
    )
    expected_df = tables.read_manifests(spark, small_tables).replace("", None)
    assert_same_rows(
        tables.read_manifests(spark, str(tmp_path)).toArrow(), expected_df.toArrow()
    )
    with pytest.raises(FileNotFoundError, match="run_scores"):
        tables.read_table(spark, str(tmp_path), "run_scores")


def test_rerun_overwrites_output_but_not_unrelated_files(spark, tmp_path):
    scored_df = frame(spark, "passenger_id bigint, prediction int", [(1, 1), (2, None)])
    output_dir = tmp_path / "predictions"
    for df in (scored_df.limit(1), scored_df):
        csv.write_predictions(df, str(output_dir))
    assert list(read_csv_folder(output_dir)) == ["PassengerId", "Survived"]
    assert (
        sorted(csv.read_predictions(spark, str(output_dir)).collect())
        == scored_df.collect()
    )
    assert [
        len(read_csv_folder(backup_dir))
        for backup_dir in (tmp_path / "_superseded").iterdir()
    ] == [1]
    (output_dir / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv.write_predictions(scored_df, str(output_dir))


def test_export_preserves_sort_order_across_part_files(
    spark, small_tables, large_table_methods, tmp_path
):
    result_df = manifests.fare_sorted_export(spark, small_tables, str(tmp_path))
    exported_pdf = read_csv_folder(tmp_path / "by_fare")
    assert len(list((tmp_path / "by_fare").glob("part-*"))) > 1
    assert list(exported_pdf) == result_df.columns
    assert (
        exported_pdf.passenger_id.tolist()
        == to_pandas(result_df, "row_no").passenger_id.tolist()
    )


def test_scored_manifest_round_trip_preserves_values(spark, odd_tables, tmp_path):
    scored_df = manifests.manifest_with_scores(spark, odd_tables, str(tmp_path))
    reloaded_df = csv.read_csv(
        spark,
        str(tmp_path / "scored_manifest"),
        scored_df.schema.toDDL(),
        verbatim=True,
    )
    assert_same_rows(reloaded_df.toArrow(), scored_df.toArrow())


def test_invalid_lines_get_first_matching_reject_reason(spark):
    raw_lines = [
        ("train_1.csv", line_no, text) for line_no, text in enumerate(LINES, start=1)
    ]
    validated_df = lines.validate_lines(
        frame(spark, "file_name string, line_no bigint, line_text string", raw_lines)
    )
    assert values(validated_df, "reject_reason", "line_no") == [
        *[None] * 3,
        *["quoting"] * 3,
        "field_count",
        *["bad_number"] * 6,
        "missing_id",
        *["bad_label"] * 2,
        None,
        "field_count",
    ]
    assert values(validated_df, "full_name", "line_no")[:2] == ['Roe, Mr. C "D"', '"']


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    for name in ("train 1+%.csv", "score.csv"):
        (tmp_path / name).write_bytes(
            "".join(f"{name}:{line_no}\r\n" for line_no in range(1, 501)).encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        numbered_lines = lines.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(numbered_lines) == 1000
    assert all(text == f"{name}:{line_no}\r" for name, line_no, text in numbered_lines)


def test_csv_load_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        validated_df = manifests.manifest_csv_load(spark, odd_tables, str(tmp_path))
    records_df = lines.read_stored_records(spark, str(tmp_path))
    quarantine_df = lines.read_quarantine(spark, str(tmp_path))
    assert_same_rows(
        records_df.toArrow(), lines.get_valid_records(validated_df).toArrow()
    )
    assert (
        quarantine_df.where("line_text IS NOT NULL").count()
        == validated_df.count() - records_df.count()
        > 0
    )


def test_upsert_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    manifest_df = tables.read_manifest(spark, odd_tables, "score")
    updates_df = tables.read_table(spark, odd_tables, "passenger_updates")
    for predicate in ("update_id % 2 = 1", "update_id % 2 = 0", "update_id % 3 = 0"):
        merged_df = manifests.merge_updates(
            manifest_df, updates_df.where(predicate), str(tmp_path)
        )
    assert_same_rows(merged_df.toArrow(), run_sql(odd_tables, MANIFEST_UPSERT_SQL))
    assert (
        len(pq.read_table(tmp_path / "quarantine"))
        == updates_df.where("passenger_id IS NULL").distinct().count()
    )


def test_keyed_table_ignores_incomplete_write_and_compacts(spark, tmp_path):
    schema = "id int, version int"
    table = stored.KeyedTable(
        spark, str(tmp_path), schema, ["id"], ["version"], compact_after=2
    )
    assert table.read().count() == 0
    table.merge(frame(spark, schema, [(1, 5), (2, None)]))
    (tmp_path / "0000000002-changes").mkdir()
    (tmp_path / "0000000002-changes" / "part-0.parquet").write_text(
        "cut off on purpose"
    )
    assert values(table.read(), "version") == [5, None]
    table.merge(frame(spark, schema, [(1, 4), (2, 1)]))
    table.merge(frame(spark, schema, [(3, 0)]))
    assert values(table.read(), "version") == [5, 1, 0]
    assert all("-full" in path for path in table.read().inputFiles())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = runtime.materialize(
        spark.range(3).selectExpr("repeat('x', 100) AS text")
    )
    assert (materialized.n_rows, materialized.n_bytes) == (3, 324)
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in path
        for path in runtime.stash(materialized.frame).inputFiles()
    )
    assert Path(runtime.resolve_output_dir(spark, None, "job")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)
