"""Views that compute the trusted and curated layers on read, without a persisted lake."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.operators import dimensions, facts, levels
from tallyhouse.operators.cleaning import clean, is_typed
from tallyhouse.operators.frames import DedupStrategy, latest
from tallyhouse.operators.sieve import sifted_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import temporary_tables
from tallyhouse.tables import (
    DEPOSIT,
    EVENT,
    ROSTER,
    USER_LEVEL,
    WITHDRAWAL,
    Table,
    TableSource,
)


@dataclass(frozen=True, eq=False)
class Frames:
    """A table source backed by DataFrames, falling back to `otherwise` for other tables."""

    spark: SparkSession
    frames: Mapping[Table, DataFrame]
    otherwise: TableSource | None = None

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the rows for `days`. Rows with a null timestamp are included only for `ALL_DAYS`."""
        if table not in self.frames and self.otherwise is not None:
            return self.otherwise.read(table, days)
        return table.on_days(self.frames[table], days)


@dataclass(frozen=True)
class TrustedView:
    """Cleans the five source tables from `raw` on read. `pick` selects the latest row per key."""

    raw: TableSource
    pick: DedupStrategy = latest

    @property
    def spark(self) -> SparkSession:
        """The raw source's Spark session."""
        return self.raw.spark

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the trusted rows for `days`. Duplicates share a date, so no other dates are read."""
        return clean(self.raw.read(table, days), table, self.pick)


@dataclass(frozen=True)
class CuratedView:
    """Computes the star schema on read, equivalent to a full load of `trusted`.

    `pick` deduplicates transactions across dates, keeping the latest.
    """

    trusted: TableSource
    pick: DedupStrategy = latest

    @property
    def spark(self) -> SparkSession:
        """The trusted source's Spark session."""
        return self.trusted.spark

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Compute the curated rows for `days`."""
        trusted = self.trusted
        match table:
            case tables.DIM_USER:
                return dimensions.dim_user(
                    *read_tables(trusted, (ROSTER, EVENT)).values()
                )
            case tables.DIM_USER_JURISDICTION:
                return levels.get_current_levels(trusted.read(USER_LEVEL))
            case tables.FACT_DEPOSIT | tables.FACT_WITHDRAWAL:
                source_table = DEPOSIT if table == tables.FACT_DEPOSIT else WITHDRAWAL
                # Rows from later dates can supersede an ID in `days`; earlier rows cannot.
                transactions_df = trusted.read(source_table, Days.since(days.first))
                return table.on_days(
                    facts.build_transaction_fact(transactions_df, self.pick), days
                )
            case tables.FACT_USER_LEVEL:
                return levels.build_level_history(trusted.read(USER_LEVEL, days))
            case tables.USER_DAILY_SNAPSHOT:
                return build_snapshot(trusted, days)
            case tables.DAILY_STATS:
                return build_daily_stats(trusted, self, days)
        raise KeyError(f"{table.name} is not a table of the star schema")


class Layers(NamedTuple):
    """The trusted and curated layers of a dataset, either persisted or computed on read."""

    trusted: TableSource
    curated: TableSource

    @classmethod
    def computed_from(cls, raw: TableSource) -> Layers:
        """Create both layers as views over `raw`, without persisting anything."""
        trusted = TrustedView(raw)
        return cls(trusted, CuratedView(trusted))


def read_tables(
    source: TableSource, wanted: Iterable[Table], days: Days = ALL_DAYS
) -> dict[Table, DataFrame]:
    """Read tables concurrently to parallelize file listing, returning them in the given order."""
    readers = {table: partial(source.read, table, days) for table in wanted}
    return dict(zip(readers, run_concurrently(source.spark, readers.values())))


@contextmanager
def read_once(raw: TableSource, days: Days) -> Iterator[TableSource]:
    """Yield `raw` with its dated tables filtered to `days` and temporarily materialized."""
    raw_dfs = read_tables(raw, tables.DATED_SOURCES, days)
    with temporary_tables(raw.spark) as store:
        writers = (
            partial(store, df, f"raw-{table.name}") for table, df in raw_dfs.items()
        )
        yield Frames(
            raw.spark, dict(zip(raw_dfs, run_concurrently(raw.spark, writers))), raw
        )


@contextmanager
def cleaned_once(
    trusted: TableSource,
    wanted: Sequence[Table],
    days: Days = ALL_DAYS,
    for_facts: bool = False,
) -> Iterator[TableSource]:
    """Yield `trusted` with the `wanted` tables filtered to `days` and cleaned once for reuse.

    A view would otherwise reshuffle its raw rows on every read. With `for_facts`, potentially
    duplicated transaction IDs are flagged so `sifted_latest` does not have to detect them again.
    """
    if not (days and isinstance(trusted, TrustedView)):
        yield trusted
        return
    with temporary_tables(trusted.spark) as store:

        def clean_table(table: Table) -> DataFrame:
            raw_df = trusted.raw.read(table, days)
            if is_typed(raw_df, table):
                flag_duplicates = for_facts and table in tables.TRANSACTION_FACTS
                return clean(
                    raw_df,
                    table,
                    partial(sifted_latest, store=store, marking=flag_duplicates),
                )
            return store(clean(raw_df, table), f"trusted-{table.name}")

        cleaned_dfs = run_concurrently(
            trusted.spark, (partial(clean_table, table) for table in wanted)
        )
        yield Frames(trusted.spark, dict(zip(wanted, cleaned_dfs)), trusted)


@contextmanager
def with_shared_cleaning(curated: TableSource) -> Iterator[TableSource]:
    """Yield `curated` for reading multiple tables. If it is a view, each source is cleaned once."""
    if not isinstance(curated, CuratedView):
        yield curated
        return
    with cleaned_once(curated.trusted, tables.DATED_SOURCES) as trusted:
        yield CuratedView(trusted, sifted_latest)


def source_transactions(source: TableSource, days: Days = ALL_DAYS) -> DataFrame:
    """Read raw or trusted deposits and withdrawals as activity. IDs can repeat across dates."""
    return facts.build_activity(
        *read_tables(source, (DEPOSIT, WITHDRAWAL), days).values()
    )


def fact_transactions(curated: TableSource, days: Days = ALL_DAYS) -> DataFrame:
    """Read both transaction fact tables as activity. IDs are unique per transaction type."""
    fact_dfs = read_tables(curated, (tables.FACT_DEPOSIT, tables.FACT_WITHDRAWAL), days)
    return facts.build_activity(*fact_dfs.values())


def intervals_for(curated: TableSource, days: Days = ALL_DAYS) -> DataFrame:
    """Return the level intervals that may overlap `days`. This requires all earlier history."""
    history_df = curated.read(tables.FACT_USER_LEVEL, Days.through(days.last))
    return levels.build_level_intervals(history_df).where(
        f"(valid_to <= DATE'{days.first}') IS NOT TRUE"
    )


def segment_inputs(
    trusted: TableSource, curated: TableSource, days: Days = ALL_DAYS
) -> list[DataFrame]:
    """Return the inputs for per-segment metrics: trusted transactions, then level intervals."""
    readers = [
        partial(source_transactions, trusted, days),
        partial(intervals_for, curated, days),
    ]
    return run_concurrently(trusted.spark, readers)


def build_snapshot(trusted: TableSource, days: Days) -> DataFrame:
    """Build the daily user snapshot for `days`."""
    roster_df, *activity_dfs = read_tables(
        trusted, (ROSTER, DEPOSIT, WITHDRAWAL, EVENT), days
    ).values()
    return facts.user_daily_snapshot(roster_df, facts.build_activity(*activity_dfs))


def build_daily_stats(
    trusted: TableSource, curated: TableSource, days: Days
) -> DataFrame:
    """Build the daily stats for `days` from trusted transactions and the curated level history."""
    return facts.daily_stats(*segment_inputs(trusted, curated, days))
