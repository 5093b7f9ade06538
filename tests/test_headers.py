import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from purser.plans import manifests
from purser.plans.manifests_sql import (
    CSV_INFERRED_SCHEMA_SQL,
    MANIFEST_LOAD_BY_HEADER_SQL,
)
from purser.sources.schemas import CSV_HEADERS
from tests.helpers import assert_same_rows, run_sql

# The passenger record is synthetic test data.
COLUMN_NAMES = list(CSV_HEADERS.values())
CSV_FIELDS = [
    "7",
    "1",
    "3",
    '"Roe, Mr. C"',
    "male",
    "22.5",
    "1",
    "4",
    "A 1",
    "7.25",
    "",
    "S",
]
EXPECTED_RECORD = (7, 1, 3, "Roe, Mr. C", "male", 22.5, 1, 4, "A 1", 7.25, None, "S")
CSV_FILES = {
    "train_plain.csv": [
        COLUMN_NAMES,
        CSV_FIELDS,
        CSV_FIELDS[:-1],
        ['"open', *CSV_FIELDS[1:]],
        COLUMN_NAMES,
    ],
    "train_reversed.csv": [
        ["\N{BYTE ORDER MARK}Extra", *COLUMN_NAMES[::-1]],
        ["x", *CSV_FIELDS[::-1]],
    ],
    "score_labelled.csv": [[*COLUMN_NAMES, "Survived"], [*CSV_FIELDS, "maybe"]],
    "train_repeated.csv": [[*COLUMN_NAMES, "Age"], [*CSV_FIELDS, "3"]],
    "train_lacking.csv": [[name.lower() for name in COLUMN_NAMES], CSV_FIELDS],
    "train_misquoted.csv": [['"open', *COLUMN_NAMES], CSV_FIELDS],
    "train_headless.csv": [[""], CSV_FIELDS],
    "types.csv": [
        ["whole", "", "huge", "words", "gaps"],
        ["+1", "1.", "9223372036854775808", ".", "NA"],
        ['"-2"', ".5e-3", "1", " 1", '""'],
        ["too", "short"],
    ],
}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("delivered")
    for name, lines in CSV_FILES.items():
        (csv_dir / name).write_bytes(
            "".join(",".join(line) + "\r\n" for line in lines).encode()
        )
    records = [
        {"file_name": name, "line_no": line_no, "line_text": ",".join(line) + "\r"}
        for name, lines in CSV_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    parquet_dir = tmp_path_factory.mktemp("lines")
    pq.write_table(
        pa.Table.from_pylist(records * 2), parquet_dir / "manifest_lines.parquet"
    )
    return str(csv_dir), str(parquet_dir)


def test_columns_are_mapped_by_per_file_header(spark, delivered):
    loaded_df = manifests.manifest_load_by_header(spark, delivered[0])
    actual = {
        (row.file_name, row.line_no): row.reject_reason or row[4:]
        for row in loaded_df.collect()
    }
    assert actual == {
        ("train_plain.csv", 2): EXPECTED_RECORD,
        ("train_plain.csv", 3): "field_count",
        ("train_plain.csv", 4): "quoting",
        ("train_plain.csv", 5): "bad_number",
        ("train_reversed.csv", 2): EXPECTED_RECORD,
        ("score_labelled.csv", 2): (7, None, *EXPECTED_RECORD[2:]),
        **{
            (f"train_{fault}.csv", 2): "bad_header"
            for fault in ("repeated", "lacking", "misquoted", "headless")
        },
        **{("types.csv", line_no): "bad_header" for line_no in (2, 3, 4)},
    }
    assert_same_rows(
        loaded_df.toArrow(), run_sql(delivered[1], MANIFEST_LOAD_BY_HEADER_SQL)
    )


def test_schema_is_inferred_from_field_type_counts(spark, delivered):
    inferred = manifests.csv_inferred_schema(spark, delivered[1]).toArrow()
    assert sorted(
        tuple(row.values())[1:]
        for row in inferred.to_pylist()
        if row["file_name"] == "types.csv"
    ) == [
        (1, "whole", "bigint", 0, 2, 0, 0),
        (2, None, "double", 0, 0, 2, 0),
        (3, "huge", "double", 0, 1, 1, 0),
        (4, "words", "string", 0, 0, 0, 2),
        (5, "gaps", "double", 2, 0, 0, 0),
    ]
    assert_same_rows(inferred, run_sql(delivered[1], CSV_INFERRED_SCHEMA_SQL))
