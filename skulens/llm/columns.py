"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to clash with no column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name
