"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

# Passenger attribute columns and their types, in source file order.
ATTRIBUTES = {
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
NUMERIC_ATTRIBUTES = [
    name for name, data_type in ATTRIBUTES.items() if data_type != "string"
]

# Maps each manifest column to its header in the source CSV files.
CSV_HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}

TABLE_SCHEMAS = {
    "train_passengers": {"passenger_id": "bigint", "survived": "int", **ATTRIBUTES},
    "score_passengers": {"passenger_id": "bigint", **ATTRIBUTES},
    "manifest_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "passenger_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "passenger_id": "bigint",
        **ATTRIBUTES,
    },
    "run_scores": {
        "run_name": "string",
        "passenger_id": "bigint",
        "probability": "double",
        "scored_at": "timestamp",
    },
    "network_weights": {
        "model_name": "string",
        "tensor_name": "string",
        "unit_no": "int",
        "input_no": "int",
        "weight": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
