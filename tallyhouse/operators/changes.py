"""Change data capture (CDC) for transaction facts, computed for all batches in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.operators.cleaning import has_key, cast_and_validate
from tallyhouse.operators.frames import latest
from tallyhouse.operators.merges import classify_change
from tallyhouse.tables import Table


def build_transaction_changes(raw: DataFrame, table: Table) -> DataFrame:
    """Return one row per `id` and `batch_date` where the batch changed that ID's fact row.

    `change` is `insert`, `update` or `delete`, and the other columns hold the row after the change.
    An invalid latest version deletes the ID, or reverts it to its row from an earlier event date.

    Rows are first deduplicated by ID, event date and batch, so the number of dates bounds the row
    count even for a hot key.
    """
    keyed = cast_and_validate(raw, table).where(has_key(table))
    deduplicated = latest(keyed, [*table.key, "batch_date"], "seq").repartition("id")
    key_window = Window.partitionBy(*table.key).orderBy("batch_date")
    versions = (
        deduplicated.withColumn("highest", F.max("seq").over(key_window))
        .where("seq = highest")
        .withColumn("replaced", lead("batch_date").over(key_window))
        .withColumn("batches", collect_set("batch_date").over(Window.partitionBy("id")))
        .withColumn("event_timestamp", truncate_to_seconds(col("event_timestamp")))
    )

    def is_current_as_of(batch_date: Column) -> Column:
        return (batch_date >= col("batch_date")) & coalesce(
            batch_date < col("replaced"), lit(True)
        )

    # The timestamp is the first struct field, so max() picks the row with the latest event date.
    value_cols = [
        name for name in table.columns if name not in ("id", "event_timestamp")
    ]
    valid_row = when(col("bad_field").isNull(), struct("event_timestamp", *value_cols))
    states = (
        versions.select(
            "id", valid_row.alias("row"), explode(F.filter("batches", is_current_as_of))
        )
        .groupBy("id", col("col").alias("batch_date"))
        .agg(F.max("row").alias("new"))
    )
    old, new = col("old"), col("new")
    return (
        states.withColumn(
            "old", lag(new).over(Window.partitionBy("id").orderBy("batch_date"))
        )
        .where(~old.eqNullSafe(new))
        .select("id", "batch_date", classify_change(old, new).alias("change"), "new.*")
    )
