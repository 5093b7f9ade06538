"""Edge-case rows for every input table. All names, CSV lines and malformed values are synthetic test data."""

from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
FIRST_ID = 9_000_000_000

DEFAULT_PASSENGER = {
    "pclass": 3,
    "full_name": "Roe, Mr. Al",
    "sex": "male",
    "age": 30.0,
    "sibsp": 0,
    "parch": 0,
    "ticket": "3",
    "fare": 8.0,
    "cabin": None,
    "embarked": "S",
}
EDGE_CASE_OVERRIDES = [
    dict.fromkeys(DEFAULT_PASSENGER),
    {"age": nan, "fare": nan},
    {"age": inf, "fare": -inf},
    {"age": -1.5, "fare": -0.0},
    {"age": 16.9, "fare": 14.4542},
    {"age": None, "sex": "", "pclass": 7},
    {"age": None, "sibsp": 11, "parch": 12},
    {"sibsp": -1, "parch": 0, "pclass": -2},
    {"full_name": "", "ticket": "", "cabin": "", "embarked": ""},
    {"full_name": "Doe, the Countess. of X", "embarked": None},
    {"full_name": "Doe, Jane", "cabin": "B1 B2|B3"},
    {"full_name": "No comma Dr. X", "ticket": " 3"},
    {"full_name": "Doe,", "ticket": "\N{GRINNING FACE}"},
    {
        "full_name": f"Doe,{NO_BREAK_SPACE}Mrs{NO_BREAK_SPACE}. B, Jr.",
        "ticket": "\N{FULLWIDTH TILDE}",
    },
    {"full_name": ' Roe, Mlle. C "D" \\ ', "ticket": "#1"},
    {"full_name": "Long" * 2000 + ", Rev. End", "ticket": "W./C. 1"},
]
LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    '1,1,1,"Roe, Mr. C ""D""",male,4.5,0,0,"",7,,\r',
    '"2","01",003,"""",female,,,, a ,0.0,",",Q',
    '1,0,2,"Again, Mr. Same Id",male,40,0,0,T,9,,S',
    '3,1,1,Roe "C",male,4,0,0,T,7,,S',
    '4,1,1,"Roe" C,male,4,0,0,T,7,,S',
    '5,1,1,"Roe,male,4,0,0,T,7,,S',
    "6,1,1,Roe,male,4,0,0,T,7,,S,",
    "7,1,1,Roe,male,4.,0,0,T,7,,S",
    "8,1,1,Roe,male,-4,0,0,T,7,,S",
    "9,1,2147483648,Roe,male,4,0,0,T,7,,S",
    "9223372036854775808,1,1,Roe,male,4,0,0,T,7,,S",
    "10,1,1,Roe,male,4,0,0,T," + "9" * 400 + ",,S",
    "11,1,1,Roe,male,\N{ARABIC-INDIC DIGIT FOUR},0,0,T,7,,S",
    ",2,1,Roe,male,4,0,0,T,7,,S",
    "12,2,1,Roe,male,4,0,0,T,7,,S",
    "13,,1,Roe,male,4,0,0,T,7,,S",
    '14,0,1,"' + 'a"",' * 20_000 + '",male,4,0,0,T,7,,S\r\r',
    " ",
    "\r",
    "",
    None,
]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    passengers = [
        {"passenger_id": FIRST_ID + i, **DEFAULT_PASSENGER, **overrides}
        for i, overrides in enumerate(EDGE_CASE_OVERRIDES)
    ]
    late = datetime(2030, 1, 2, tzinfo=UTC)
    early = datetime(2030, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    changes = [
        (1, late),
        (1, early),
        (1, None),
        (2, late),
        (2, late),
        (3, None),
        (3, None),
        (99, early),
    ]
    probabilities = [0.0, 1.0, 0.5, -0.1, 1.1, nan, inf, None, 0.25]
    return {
        "train_passengers": [
            {**row, "survived": i % 2} for i, row in enumerate(passengers)
        ],
        "score_passengers": passengers,
        "manifest_lines": 2
        * [
            {"file_name": name, "line_no": line_no, "line_text": line}
            for name in ("train_odd.csv", "Train_odd.csv")
            for line_no, line in enumerate(LINES, start=1)
        ],
        "passenger_updates": 2
        * [
            {
                **row,
                "update_id": FIRST_ID + i,
                "passenger_id": id_offset and FIRST_ID + id_offset,
                "changed_at": changed_at,
            }
            for i, (row, (id_offset, changed_at)) in enumerate(
                zip(passengers[1:], [*changes, (None, late)])
            )
        ],
        "run_scores": 3
        * [
            {
                "run_name": run,
                "passenger_id": FIRST_ID + step * i,
                "probability": probability,
                "scored_at": scored_at,
            }
            for run, step, scored_at in [
                ("logit_a", 1, early),
                ("Logit_A", 2, late),
                ("undated", 1, None),
            ]
            for i, probability in enumerate(probabilities)
        ],
        "network_weights": [
            {
                "model_name": "deep",
                "tensor_name": "w1",
                "unit_no": 41,
                "input_no": 1,
                "weight": 9.0,
            },
            {
                "model_name": "batch_norm",
                "tensor_name": "b1",
                "unit_no": 1,
                "input_no": 2,
                "weight": 9.0,
            },
            {
                "model_name": "Deep",
                "tensor_name": "b4",
                "unit_no": 1,
                "input_no": 1,
                "weight": 9.0,
            },
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Dropping the first row also leaves one saved network with a missing weight.
        table = pa.concat_tables([table[1:], pa.Table.from_pylist(rows, table.schema)])
        (target_dir / f"{name}.parquet").mkdir()
        for part_no, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                target_dir / f"{name}.parquet" / f"part-{part_no}.parquet",
            )
