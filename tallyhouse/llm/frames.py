"""DataFrame helpers for referencing input columns and filtering wide rows by a decision table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.sources.scratch import Materializer, materialize

MAX_LOOKUP_BYTES = 16 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def text_hash(name: str) -> Column:
    """Hash a text column to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def materialize_lookup(
    df: DataFrame, purpose: str, store: Materializer = materialize
) -> DataFrame:
    """Materialize a lookup table, and broadcast it if its size is at most `MAX_LOOKUP_BYTES`.

    Larger lookups use a shuffle join. Because the lookup is then a plain table, adaptive query
    execution can split skewed keys on the other side.
    """
    lookup = store(df, purpose)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(lookup) if size_bytes <= MAX_LOOKUP_BYTES else lookup


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter `docs` to the rows kept by `decisions` (id, text_hash, kept), preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    id_key, hash_key, keep_col, count_col = (
        unique_column_name(docs, name) for name in ("id", "hash", "stays", "rows")
    )
    affected_keys = materialize_lookup(
        decisions.groupBy(col("id").alias(id_key), col("text_hash").alias(hash_key))
        .agg(bool_or("kept").alias(keep_col), count("*").alias(count_col))
        .where(~col(keep_col) | (col(count_col) > 1))
        .drop(count_col),
        "contested-rows",
    )
    join_condition = column(id_col).eqNullSafe(col(id_key)) & (
        text_hash(text_col) == col(hash_key)
    )
    unaffected_docs = docs.join(affected_keys, join_condition, "left_anti")
    duplicate_keys = affected_keys.where(col(keep_col))
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduped_docs = (
        docs.join(duplicate_keys, join_condition)
        .dropDuplicates([id_key, hash_key])
        .drop(id_key, hash_key, keep_col)
    )
    return unaffected_docs.union(deduped_docs)
