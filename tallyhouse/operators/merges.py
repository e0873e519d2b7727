"""Idempotent merges of incremental data into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.days import Days
from tallyhouse.operators.frames import latest, union_all
from tallyhouse.tables import Table


def merge_last_logins(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert the user dimension, keeping every user and their latest `last_login`."""
    combined = union_all([stored, increment])
    return combined.groupBy("user_id").agg(F.max("last_login").alias("last_login"))


def merge_days(
    stored: DataFrame, increment: DataFrame, table: Table, days: Days
) -> DataFrame:
    """Replace the stored rows for `days` with the increment and deduplicate by key.

    The entire increment is applied, including rows outside `days`, and takes precedence over stored
    rows from any day. Duplicates within either input are resolved by `seq`, if present.
    """
    retained = table.dated(stored).where(~days.covers(table.day_column))
    combined = union_all(
        [
            retained.withColumn("_is_new", lit(False)),
            table.dated(increment).withColumn("_is_new", lit(True)),
        ]
    )
    order_cols = [name for name in ("_is_new", "seq") if name in combined.columns]
    return latest(combined, table.key, *order_cols).drop("_is_new")


def replace_rows_by_key(
    stored: DataFrame, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace stored rows matching `keys` with `new_rows`. Keys with no replacement are deleted."""
    return union_all([stored.join(keys, keys.columns, "left_anti"), new_rows])


def classify_change(old: Column, new: Column) -> Column:
    """Classify two differing values as an `insert`, `update` or `delete`. Null means absent."""
    return when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key, `change` type and new values of rows that differ from `before` to `after`.

    `change` is `insert`, `update` or `delete`. Value columns are null for deleted rows.
    """
    values = struct(*(name for name in after.columns if name not in key))
    old, new = col("old"), col("new")
    return (
        before.select(*key, values.alias("old"))
        .join(after.select(*key, values.alias("new")), list(key), "full")
        .where(~old.eqNullSafe(new))
        .select(*key, classify_change(old, new).alias("change"), "new.*")
    )
