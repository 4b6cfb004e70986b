"""Names for helper columns that an input's own columns can't clash with."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `frame` has it in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
