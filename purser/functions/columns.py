"""Helpers for column references and literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal as a single expression regardless of length; dictionaries become structs."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
