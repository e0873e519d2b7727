"""Typed raw extracts from the source system, delivered as Parquet in daily batches."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.sources.added import pack_added_columns
from tallyhouse.tables import DEPOSIT, EVENT, ROSTER, USER_LEVEL, WITHDRAWAL, Table

ON_TIME = "batch_date <= event_date"

EXTRACT_NAMES = {
    ROSTER: "raw_users",
    EVENT: "raw_events",
    DEPOSIT: "raw_deposits",
    WITHDRAWAL: "raw_withdrawals",
    USER_LEVEL: "raw_user_levels",
}


def extract_columns(table: Table) -> dict[str, str]:
    """Return a table's extract schema. Dated tables add a sequence number and a batch date."""
    if table.day_column is None:
        return dict(table.columns)
    return {**table.sequenced().columns, "batch_date": "date"}


@dataclass(frozen=True, eq=False)
class Extracts:
    """A folder with one Parquet file or folder per source table, such as `raw_deposits.parquet`.

    A table's files are listed on first use, so all steps of a run see the same delivery.
    """

    spark: SparkSession
    folder: str
    conditions: tuple[Column, ...] = ()
    _opened: dict[Table, DataFrame] = field(default_factory=dict, repr=False)

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the rows for `days`. Rows with a null timestamp are included only for `ALL_DAYS`."""
        df = self._open(table)
        if table.day_column is None:
            return df
        for condition in self.conditions:
            df = df.where(condition)
        return table.on_days(df, days)

    def where(self, condition: Column) -> Extracts:
        """Return a copy that also filters every dated table by `condition`."""
        return replace(self, conditions=(*self.conditions, condition))

    def delivered(self, batch_days: Days) -> Extracts:
        """Return a copy filtered to rows whose batch date is in `batch_days`."""
        return self.where(batch_days.covers("batch_date"))

    def on_time(self) -> Extracts:
        """Return a copy filtered to rows whose batch date is on or before their event date."""
        return self.where(expr(ON_TIME))

    def _open(self, table: Table) -> DataFrame:
        if table not in self._opened:
            # Infer the schema from the files: an explicit one would read missing columns as null.
            df = self.spark.read.parquet(
                f"{self.folder}/{EXTRACT_NAMES[table]}.parquet"
            )
            table.require_columns(df.columns)
            declared_columns = [
                name for name in df.columns if name in extract_columns(table)
            ]
            added_columns = (
                (name, col(f"`{name}`"))
                for name in df.columns
                if name not in declared_columns
            )
            df = df.select(*declared_columns, *pack_added_columns(table, added_columns))
            self._opened.setdefault(table, table.dated(df))
        return self._opened[table]
