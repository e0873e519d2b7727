"""Schema drift handling for source columns that are not in the declared schema.

Added columns are cast to string and never validated. In storage and SQL views they are top-level
columns. During processing they are nested in a single `added` struct to avoid name collisions
with columns that a job derives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tallyhouse.tables import Table

ADDED_STRUCT_COLUMN = "added"


def pack_added_columns(
    table: Table, columns: Iterable[tuple[str, Column]]
) -> list[Column]:
    """Return a list with one struct of the given columns, or an empty list if there are none.

    Name collisions are detected case-insensitively and resolved by appending underscores.
    """
    used_names = {"", *table.sequenced().stored_columns}
    fields = []
    for name, column in columns:
        name = name.replace("`", "_")
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(column.cast("string").alias(name))
    return [struct(*fields).alias(ADDED_STRUCT_COLUMN)] if fields else []


def get_added_column_names(df: DataFrame) -> list[str]:
    """Return the field names of the `added` struct, or an empty list if it is absent."""
    return (
        df.schema[ADDED_STRUCT_COLUMN].dataType.names
        if ADDED_STRUCT_COLUMN in df.columns
        else []
    )


def flatten_added_columns(df: DataFrame) -> DataFrame:
    """Flatten the `added` struct into top-level columns, placed after all other columns."""
    if ADDED_STRUCT_COLUMN not in df.columns:
        return df
    return df.select(
        *(name for name in df.columns if name != ADDED_STRUCT_COLUMN),
        f"{ADDED_STRUCT_COLUMN}.*",
    )
