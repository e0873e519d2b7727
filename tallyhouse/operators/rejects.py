"""Identify the rows that cleaning excludes from the trusted layer, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, nullif

from tallyhouse.operators.cleaning import has_key, cast_and_validate
from tallyhouse.operators.joins import group_for_join, salted_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import Table

_VALIDATION_COLUMNS = ("lacks_time", "has_key", "bad_field")

_ROW_REASON = """
    CASE
        WHEN lacks_time THEN 'no_timestamp'
        WHEN NOT has_key THEN 'empty_key'
        WHEN superseded_by IS NOT NULL THEN 'superseded'
        ELSE 'missing_value'
    END
"""
_LINE_REASON = """
    CASE
        WHEN malformed THEN 'malformed'
        WHEN lacks_time THEN 'bad_timestamp'
        WHEN NOT has_key THEN 'bad_key'
        WHEN superseded_by IS NOT NULL THEN 'superseded'
        ELSE 'bad_value'
    END
"""


def find_rejected_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return the typed raw rows that cleaning rejects, with all columns and the first `reason`.

    For a row superseded by a later duplicate, `superseded_by` holds that duplicate's `seq`.
    """
    rejected = _filter_rejected(_with_validation_columns(raw, table), table)
    return rejected.withColumn("reason", expr(_ROW_REASON)).drop(*_VALIDATION_COLUMNS)


def find_rejected_lines(export: DataFrame, table: Table) -> DataFrame:
    """Return the export lines that cleaning rejects, with the first applicable `reason`.

    For a `bad_value` rejection, `bad_field` names the first invalid column. The lines are read
    twice and parsing dominates the cost, so validation results are materialized in scratch space.
    """
    # Null out the unreliable fields of malformed lines so they cannot supersede a valid record.
    fields = (f"IF(malformed, NULL, {name}) AS {name}" for name in table.columns)
    validated = _with_validation_columns(
        export.selectExpr("seq", "line", "malformed", *fields), table
    )
    validation_results = validated.select(
        "seq", "line", "malformed", *table.key, *_VALIDATION_COLUMNS
    )
    return (
        _filter_rejected(materialize(validation_results, "judged-lines"), table)
        .withColumn("reason", expr(_LINE_REASON))
        .selectExpr(
            "seq",
            "line",
            "reason",
            "IF(reason = 'bad_value', bad_field, NULL) bad_field",
        )
    )


def _with_validation_columns(raw: DataFrame, table: Table) -> DataFrame:
    """Add row-level validation columns, without checking for duplicates."""
    missing_timestamp = isnull("event_timestamp") if table.day_column else lit(False)
    return cast_and_validate(raw, table).withColumns(
        {"lacks_time": missing_timestamp, "has_key": has_key(table)}
    )


def _filter_rejected(validated: DataFrame, table: Table) -> DataFrame:
    """Return rows that have no key, have an invalid field, or are superseded by a duplicate."""
    # Rows without a key never match. Salt them with `seq` so they do not all land in one task.
    rows = validated.withColumn("_apart", expr("IF(has_key, 0, seq)"))
    join_keys = [*table.key, "_apart"]
    duplicate_keys = (
        group_for_join(rows.where("has_key"), join_keys)
        .agg(F.max("seq").alias("last_seq"), count("*").alias("count"))
        .where("count > 1")
    )
    return (
        salted_join(rows, duplicate_keys, join_keys, "seq", "left")
        .withColumn("superseded_by", nullif("last_seq", "seq"))
        .where("NOT has_key OR superseded_by IS NOT NULL OR bad_field IS NOT NULL")
        .drop("last_seq", "_apart")
    )
