"""Table names, schemas and keys, defined once and shared by all layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.days import ALL_DAYS, Days

TEXT = "string"
TIME = "timestamp_ntz"
# Use decimals for monetary values so sums do not depend on the aggregation order across tasks.
AMOUNT = "decimal(28,8)"
TOTAL = "decimal(38,8)"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its table's schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key and partitioning.

    `day_column` names the date column, or is None for an undated table. If it is not one of the
    declared `columns`, it is derived from `event_timestamp`. Cleaning drops rows with a missing
    value in any column not listed in `optional`. A `compact` table has a date column but is stored
    unpartitioned, because its daily volume is small at any scale.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...]
    day_column: str | None = None
    optional: tuple[str, ...] = ()
    compact: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns plus the date column, if any."""
        return (
            {**self.columns, self.day_column: "date"}
            if self.day_column
            else {**self.columns}
        )

    def require_columns(self, input_columns: Iterable[str]) -> None:
        """Raise `MissingColumnsError` if any declared column is absent from `input_columns`."""
        available = set(input_columns)
        missing = [name for name in self.columns if name not in available]
        if missing:
            raise MissingColumnsError(
                f"The input of {self.name} lacks {', '.join(missing)}"
            )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the date column to a typed DataFrame if it is missing."""
        if self.day_column is None or self.day_column in df.columns:
            return df
        return df.withColumn(self.day_column, expr("CAST(event_timestamp AS DATE)"))

    def on_days(self, df: DataFrame, days: Days) -> DataFrame:
        """Add the date column and filter to `days`. `ALL_DAYS` also keeps null timestamps."""
        if self.day_column is None or days == ALL_DAYS:
            return self.dated(df)
        return self.dated(df).where(days.covers(self.day_column))

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the stored columns in schema order, then any `extra_columns` present."""
        self.require_columns(df.columns)
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.stored_columns.items()
        )
        return self.dated(df).selectExpr(
            *casts, *(name for name in extra_columns if name in df.columns)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the stored schema that the optimizer can prune."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in self.stored_columns.items()
        )
        return spark.range(1).selectExpr(*nulls).limit(0)

    def sequenced(self) -> Table:
        """Return a copy with `seq`, the ingestion sequence number, as the first column."""
        return replace(self, columns={"seq": "bigint", **self.columns})

    def as_text(self) -> Table:
        """Return a copy with every declared column typed as an unparsed string."""
        return replace(self, columns=dict.fromkeys(self.columns, TEXT))


class TableSource(Protocol):
    """Interface for reading tables by date from a lake layer, a directory or a view over them."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the returned DataFrames."""

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the rows for `days`, or all rows if the table has no date column."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Source tables. A row redelivered with the same key supersedes the earlier version.

ROSTER = Table("user_id", {"user_id": TEXT}, key=("user_id",))

EVENT = Table(
    "event",
    {"id": "bigint", "event_timestamp": TIME, "user_id": TEXT, "event_name": TEXT},
    key=("id", "event_date"),
    day_column="event_date",
)

DEPOSIT = Table(
    "deposit",
    {
        "id": "bigint",
        "event_timestamp": TIME,
        "user_id": TEXT,
        "amount": AMOUNT,
        "currency": TEXT,
        "tx_status": TEXT,
    },
    key=("id", "event_date"),
    day_column="event_date",
    optional=("amount",),
)

WITHDRAWAL = Table(
    "withdrawal",
    {
        "id": "bigint",
        "event_timestamp": TIME,
        "user_id": TEXT,
        "amount": AMOUNT,
        "interface": TEXT,
        "currency": TEXT,
        "tx_status": TEXT,
    },
    key=("id", "event_date"),
    day_column="event_date",
    optional=("amount",),
)

USER_LEVEL = Table(
    "user_level",
    {"user_id": TEXT, "jurisdiction": TEXT, "level": "int", "event_timestamp": TIME},
    key=("user_id", "jurisdiction", "event_timestamp"),
    day_column="event_date",
)

DATED_SOURCES = (EVENT, DEPOSIT, WITHDRAWAL, USER_LEVEL)
SOURCE_TABLES = (ROSTER, *DATED_SOURCES)

# The star schema.

DIM_USER = Table(
    "dim_user",
    {"user_id": TEXT, "last_login": TIME},
    key=("user_id",),
    optional=("last_login",),
)

DIM_USER_JURISDICTION = Table(
    "dim_user_jurisdiction",
    {"user_id": TEXT, "jurisdiction": TEXT, "current_level": "int"},
    key=("user_id", "jurisdiction"),
)

FACT_DEPOSIT = replace(DEPOSIT, key=("id",))
FACT_WITHDRAWAL = replace(WITHDRAWAL, key=("id",))
TRANSACTION_FACTS = {DEPOSIT: FACT_DEPOSIT, WITHDRAWAL: FACT_WITHDRAWAL}

FACT_USER_LEVEL = replace(USER_LEVEL, key=("user_id", "jurisdiction", "event_date"))

USER_DAILY_SNAPSHOT = Table(
    "user_daily_snapshot",
    {
        "user_id": TEXT,
        "date": "date",
        "qty_deposits": "bigint",
        "qty_withdrawals": "bigint",
        "qty_logins": "bigint",
        "is_active": "boolean",
    },
    key=("user_id", "date"),
    day_column="date",
)

DAILY_STATS = Table(
    "daily_stats",
    {
        "date": "date",
        "currency": TEXT,
        "level": "int",
        "jurisdiction": TEXT,
        "total_active_users": "bigint",
        "total_distinct_withdrawal_users": "bigint",
        "total_distinct_deposit_users": "bigint",
        "total_withdrawal_amount": TOTAL,
        "total_deposit_amount": TOTAL,
    },
    key=("date", "currency", "level", "jurisdiction"),
    day_column="date",
)

# The upstream dated source tables of each star schema table.
SOURCES_BY_TARGET = {
    DIM_USER: (EVENT,),
    DIM_USER_JURISDICTION: (USER_LEVEL,),
    FACT_DEPOSIT: (DEPOSIT,),
    FACT_WITHDRAWAL: (WITHDRAWAL,),
    FACT_USER_LEVEL: (USER_LEVEL,),
    USER_DAILY_SNAPSHOT: (EVENT, DEPOSIT, WITHDRAWAL),
    DAILY_STATS: (DEPOSIT, WITHDRAWAL, USER_LEVEL),
}
STAR_SCHEMA = tuple(SOURCES_BY_TARGET)

# Reporting tables, built on demand alongside the star schema.

DENSE_SNAPSHOT = replace(USER_DAILY_SNAPSHOT, name="dense_user_daily_snapshot")

DIM_CURRENCY = Table(
    "dim_currency",
    {
        "currency": TEXT,
        "first_seen": TIME,
        "last_seen": TIME,
        "deposit_count": "bigint",
        "withdrawal_count": "bigint",
        "user_count": "bigint",
    },
    key=("currency",),
)

DIM_JURISDICTION = Table(
    "dim_jurisdiction",
    {
        "jurisdiction": TEXT,
        "first_seen": TIME,
        "user_count": "bigint",
        "shared_users": "bigint",
        "lowest_level": "int",
        "highest_level": "int",
    },
    key=("jurisdiction",),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date": "date",
        "week_start": "date",
        "month_start": "date",
        "quarter_start": "date",
        "iso_weekday": "int",
        "is_month_end": "boolean",
        "deposit_count": "bigint",
        "withdrawal_count": "bigint",
    },
    key=("date",),
)

USER_PROFILE = Table(
    "user_profile",
    {
        "user_id": TEXT,
        "last_login": TIME,
        "qty_logins": "bigint",
        "qty_deposits": "bigint",
        "qty_withdrawals": "bigint",
        "first_deposit": TIME,
        "main_currency": TEXT,
        "jurisdiction_count": "bigint",
        "highest_level": "int",
    },
    key=("user_id",),
)

ACTIVE_USER_SKETCHES = Table(
    "active_user_sketches",
    {"date": "date", "users": "binary"},
    key=("date",),
    day_column="date",
    compact=True,
)

SEGMENT_USER_SKETCHES = Table(
    "segment_user_sketches",
    {"date": "date", "level": "int", "jurisdiction": TEXT, "users": "binary"},
    key=("date", "level", "jurisdiction"),
    day_column="date",
    compact=True,
)

TRANSACTION_CHANGES = Table(
    "transaction_changes",
    {
        "kind": TEXT,
        "id": "bigint",
        "batch_date": "date",
        "change": TEXT,
        **WITHDRAWAL.columns,
    },
    key=("kind", "id", "batch_date"),
    day_column="batch_date",
)

DEPOSIT_ALERTS = Table(
    "deposit_alerts",
    {"user_id": TEXT, "date": "date", "batch_id": "bigint"},
    key=("user_id", "date"),
)

# Quarantine tables. Not partitioned by date, because rejected rows may lack a valid timestamp.

REJECTED_LINES = Table(
    "landing_lines",
    {
        "seq": "bigint",
        "table_name": TEXT,
        "line": TEXT,
        "reason": TEXT,
        "bad_field": TEXT,
    },
    key=("table_name", "seq"),
)

REJECTED_ROWS = Table(
    "raw_rows",
    {
        "table_name": TEXT,
        "seq": "bigint",
        "reason": TEXT,
        "superseded_by": "bigint",
        **{
            name: dtype
            for table in DATED_SOURCES
            for name, dtype in table.columns.items()
        },
        "batch_date": "date",
    },
    key=("table_name", "seq"),
)
