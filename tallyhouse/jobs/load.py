"""Trusted to curated: build each table's increment for given dates and merge it into the lake."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.days import ALL_DAYS, NO_DAYS, Days
from tallyhouse.jobs.progress import set_loaded_days
from tallyhouse.operators.dimensions import dim_user, build_user_dimension_increment
from tallyhouse.operators.facts import build_transaction_fact
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import IdLookup
from tallyhouse.operators.levels import (
    extend_level_history,
    get_current_levels,
    build_level_history,
)
from tallyhouse.operators.merges import merge_last_logins
from tallyhouse.operators.sieve import sifted_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.lake import DayPartitionedTable, Lake
from tallyhouse.tables import (
    DAILY_STATS,
    DATED_SOURCES,
    DEPOSIT,
    DIM_USER,
    DIM_USER_JURISDICTION,
    EVENT,
    FACT_DEPOSIT,
    FACT_USER_LEVEL,
    FACT_WITHDRAWAL,
    ROSTER,
    STAR_SCHEMA,
    USER_DAILY_SNAPSHOT,
    USER_LEVEL,
    WITHDRAWAL,
    Table,
    TableSource,
)
from tallyhouse.views import (
    Frames,
    build_daily_stats,
    build_snapshot,
    cleaned_once,
    read_tables,
)

# An imported warehouse may omit the current levels, which are derived from its level history.
IMPORTED_TABLES = tuple(
    table for table in STAR_SCHEMA if table != DIM_USER_JURISDICTION
)


def load_star_schema(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Load `days` into all seven tables. Fails before writing anything if the roster is missing."""
    trusted.read(ROSTER)
    independent_loaders = (
        load_dim_user,
        load_deposits,
        load_withdrawals,
        load_snapshot,
        load_segments,
    )
    with cleaned_once(
        trusted, DATED_SOURCES, days, for_facts=not days.is_single
    ) as cleaned:
        run_concurrently(
            lake.spark,
            (partial(loader, lake, cleaned, days) for loader in independent_loaders),
        )


def import_star_schema(
    lake: Lake, curated: TableSource, last: date | None = None
) -> None:
    """Bootstrap the lake from an external warehouse, such as `CsvTables`, for incremental loads.

    All dates through `last` are marked as loaded, so catch-up loads skip them.
    `last` defaults to the latest date in any of the imported tables.
    """

    def import_table(table: Table, rows: DataFrame) -> None:
        if table == FACT_USER_LEVEL:
            _replace_level_history(lake, rows, ALL_DAYS)
            load_current_levels(lake, lake.curated)
        elif table.day_column:
            lake.curated.daily(table).replace(rows)
        else:
            lake.curated.whole(table).replace(rows)

    source_dfs = read_tables(curated, IMPORTED_TABLES)
    run_concurrently(
        lake.spark,
        (partial(import_table, table, df) for table, df in source_dfs.items()),
    )
    partitioned_dfs = read_tables(
        lake.curated, (table for table in IMPORTED_TABLES if table.day_column)
    )
    dates_df = union_all(
        df.select(table.day_column).toDF("day") for table, df in partitioned_dfs.items()
    )
    last = last or dates_df.agg(F.max("day")).first()[0]
    set_loaded_days(lake, Days.through(last) if last else NO_DAYS)


def load_dim_user(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Upsert every roster user with their last login within `days`."""
    increment = dim_user(*read_tables(trusted, (ROSTER, EVENT), days).values())
    lake.curated.whole(DIM_USER).merge(increment, merge_last_logins)


def load_dim_user_increment(lake: Lake, trusted: TableSource, day: date) -> None:
    """Upsert only the users returned by `build_user_dimension_increment` for `day`."""
    increment = build_user_dimension_increment(
        *read_tables(trusted, (ROSTER, EVENT), Days.on(day)).values()
    )
    lake.curated.whole(DIM_USER).merge(increment, merge_last_logins)


def load_deposits(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Overwrite the deposit fact partitions for `days`.

    Loaded ids are deleted from all other partitions, including later ones.
    """
    _load_transactions(lake.curated.daily(FACT_DEPOSIT), trusted, DEPOSIT, days)


def load_withdrawals(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Overwrite the withdrawal fact partitions for `days`.

    Loaded ids are deleted from all other partitions, including later ones.
    """
    _load_transactions(lake.curated.daily(FACT_WITHDRAWAL), trusted, WITHDRAWAL, days)


def load_snapshot(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Overwrite the daily user snapshot partitions for `days`."""
    lake.curated.daily(USER_DAILY_SNAPSHOT).replace(build_snapshot(trusted, days), days)


def load_level_history(lake: Lake, trusted: TableSource, days: Days = ALL_DAYS) -> None:
    """Overwrite the level history partitions for `days`."""
    _replace_level_history(
        lake, build_level_history(trusted.read(USER_LEVEL, days)), days
    )


def load_current_levels(lake: Lake, history: TableSource) -> None:
    """Overwrite `dim_user_jurisdiction` with the latest levels from `history`."""
    lake.curated.whole(DIM_USER_JURISDICTION).replace(
        get_current_levels(history.read(FACT_USER_LEVEL))
    )


def load_daily_stats(
    lake: Lake, trusted: TableSource, history: TableSource, days: Days = ALL_DAYS
) -> None:
    """Overwrite the daily stats partitions for `days`.

    `history` must provide the level history through those dates.
    """
    lake.curated.daily(DAILY_STATS).replace(
        build_daily_stats(trusted, history, days), days
    )


def load_segments(
    lake: Lake, trusted: TableSource, days: Days, restated: Days = NO_DAYS
) -> None:
    """Load the level history, then the current levels and daily stats derived from it.

    The stats are also recomputed for `restated`. An append-only load, such as the daily batch,
    starts from the current levels and reads no earlier partitions. Any other load reads the full
    history, because reloading a partition can remove a record and restore an older level.
    """
    history_table = lake.curated.daily(FACT_USER_LEVEL)
    stats_days = days | restated
    is_incremental = (
        _levels_in_step(lake).read_text()
        and history_table.days().last < stats_days.first
    )
    load_level_history(lake, trusted, days)
    history = lake.curated
    if is_incremental:
        history_df = extend_level_history(
            lake.curated.read(DIM_USER_JURISDICTION), history_table.read(days)
        )
        history = Frames(lake.spark, {FACT_USER_LEVEL: history_df})
    downstream_tasks = [
        partial(load_current_levels, lake, history),
        partial(load_daily_stats, lake, trusted, history, stats_days),
    ]
    run_concurrently(lake.spark, downstream_tasks)
    _levels_in_step(lake).write_text("yes")


def _replace_level_history(lake: Lake, rows: DataFrame, days: Days) -> None:
    _levels_in_step(lake).write_text("")
    lake.curated.daily(FACT_USER_LEVEL).replace(rows, days)


def _levels_in_step(lake: Lake) -> Location:
    """Return the marker file, non-empty only if the current levels are in sync with the history."""
    return lake.curated.folder / "_levels_in_step"


def _load_transactions(
    fact: DayPartitionedTable, trusted: TableSource, source: Table, days: Days
) -> None:
    # Cleaning already deduplicates by id within each day, so a single day needs no shuffle by id.
    if days.is_single:
        fact.replace(trusted.read(source, days), days)
    else:
        with cleaned_once(trusted, [source], days) as cleaned:
            fact.replace(
                build_transaction_fact(cleaned.read(source, days), sifted_latest), days
            )
    _evict_moved_ids(fact, days)


def _evict_moved_ids(fact: DayPartitionedTable, days: Days) -> None:
    """Delete the ids stored in `days` from all other partitions.

    Only the id column of the history is scanned, and only partitions with stale rows are rewritten.
    """
    stored_days = fact.days()
    if not (stored_days & days and stored_days - days):
        return
    loaded_ids = fact.read(days).select("id")
    stale_days = Days.found_in(
        IdLookup(loaded_ids).rows_in(fact.read(~days)), "event_date"
    )
    fact.rewrite(stale_days, lambda rows: rows.join(loaded_ids, "id", "left_anti"))
