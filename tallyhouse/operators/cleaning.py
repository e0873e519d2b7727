"""Deduplicate, validate and standardise raw rows into trusted rows, with no business logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.parsing import parse_as
from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.operators.frames import DedupStrategy, evaluate_once, latest
from tallyhouse.tables import TEXT, TIME, Table


def clean(
    raw: DataFrame, table: Table, dedup_strategy: DedupStrategy = latest
) -> DataFrame:
    """Return the trusted rows of a source table, from string or typed raw rows.

    Deduplication keeps the row with the highest `seq` per key. Validation runs afterwards, so an
    invalid latest version drops its key rather than exposing a stale version. Timestamps are
    truncated to seconds last. Strings are compared exactly and never modified; undeclared columns
    pass through.
    """
    keyed = cast_and_validate(raw, table).where(has_key(table))
    valid = (
        _deduplicate_by_key(keyed, table, dedup_strategy)
        .where("bad_field IS NULL")
        .drop("bad_field")
    )
    timestamp_cols = [name for name, dtype in table.columns.items() if dtype == TIME]
    return valid.withColumns(
        {name: truncate_to_seconds(col(name)) for name in timestamp_cols}
    )


def cast_and_validate(raw: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types, add the date column and flag errors in `bad_field`.

    Values that cannot be cast become null. `bad_field` names the first declared column that is
    unparseable, or required but missing, and is null for valid rows.
    """
    input_types = dict(raw.dtypes)
    table.require_columns(input_types)
    parsed, presence_flags, error_cases = {}, {}, []
    for name, dtype in table.columns.items():
        if input_types[name] != dtype:
            parsed[name] = parse_as(expr(f"CAST({name} AS STRING)"), dtype)
        if name not in table.optional:
            error_cases.append(f"WHEN NOT ({has_value(name, dtype)}) THEN '{name}'")
        elif name in parsed:
            presence_flags[f"_had_{name}"] = expr(has_value(name, input_types[name]))
            error_cases.append(f"WHEN _had_{name} AND {name} IS NULL THEN '{name}'")
    typed = table.dated(evaluate_once(raw, parsed | presence_flags) if parsed else raw)
    validated = typed.withColumn("bad_field", expr(f"CASE {' '.join(error_cases)} END"))
    return validated.drop(*presence_flags) if presence_flags else validated


def is_typed(raw: DataFrame, table: Table) -> bool:
    """Return whether `raw` already has the declared types, so rereading it needs no parsing."""
    return table.columns.items() <= dict(raw.dtypes).items()


def has_key(table: Table) -> Column:
    """Return a predicate that is true when no key column of a typed row is null or empty."""
    return expr(
        " AND ".join(has_value(name, table.stored_columns[name]) for name in table.key)
    )


def has_value(name: str, dtype: str) -> str:
    """Return a SQL predicate checking that a column is neither null nor an empty string."""
    return (
        f"{name} IS NOT NULL AND {name} <> ''"
        if dtype == TEXT
        else f"{name} IS NOT NULL"
    )


def _deduplicate_by_key(
    df: DataFrame, table: Table, dedup_strategy: DedupStrategy
) -> DataFrame:
    """Keep the most recently delivered row for each key."""
    if "seq" in df.columns:
        return dedup_strategy(df, table.key, "seq")
    if set(table.columns) != set(table.key):
        table.sequenced().require_columns(df.columns)
    # When every column is part of the key, duplicates are identical and need no ordering.
    distinct = df.dropDuplicates([*table.key, "bad_field"])
    return distinct.withColumn("seq", expr("CAST(NULL AS BIGINT)"))
