"""Names for working columns that the caller's rows do not have."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column, whatever the case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
