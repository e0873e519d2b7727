"""Pipeline entry points: backfills, daily loads, resumable loads and end-to-end ETL."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial
from itertools import batched, chain

from tallyhouse.days import NO_DAYS, Days
from tallyhouse.jobs.clean import clean_table, clean_tables
from tallyhouse.jobs.ingest import ingest_export, ingest_exports
from tallyhouse.jobs.load import load_deposits, load_star_schema, load_withdrawals
from tallyhouse.jobs.progress import loaded_days, note_deliveries, set_loaded_days
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Exports
from tallyhouse.tables import (
    DATED_SOURCES,
    DEPOSIT,
    SOURCE_TABLES,
    WITHDRAWAL,
    Table,
    TableSource,
)
from tallyhouse.views import Frames, read_once, read_tables

# Every load scans the entire shared scratch copy, so a larger copy soon costs more than it saves.
MAX_DAYS_PER_COPY = 14

log = logging.getLogger(__name__)


def run_etl(lake: Lake, exports: Exports, first: date, last: date) -> None:
    """Load the five CSV exports through the raw and trusted layers into the star schema.

    All dates are ingested into the raw layer, but only `first` to `last` are processed downstream.
    """
    days = Days.between(first, last)
    ingest_exports(lake, exports)
    load_days(lake, lake.raw, days)


def load_transaction_exports(lake: Lake, exports: Exports) -> None:
    """Ingest, clean and load only the deposit and withdrawal exports into their fact tables.

    Only dates present in an export are overwritten. The snapshot and stats are not updated until
    those dates are loaded in full.
    """
    loaders = {DEPOSIT: load_deposits, WITHDRAWAL: load_withdrawals}

    def process_export(table: Table) -> None:
        ingest_export(lake, exports, table)
        days = Days.found_in(exports.read(table), table.day_column)
        clean_table(lake, lake.raw, table, days)
        loaders[table](lake, lake.trusted, days)

    run_concurrently(lake.spark, (partial(process_export, table) for table in loaders))


def backfill(lake: Lake, raw: TableSource, first: date, last: date) -> None:
    """Clean and load an inclusive date range of any length in one pass per table."""
    load_days(lake, raw, Days.between(first, last))


def load_day(lake: Lake, raw: TableSource, day: date) -> None:
    """Run the daily load: clean one day of data and merge it into every table."""
    load_days(lake, raw, Days.on(day))


def run_daily_loads(
    lake: Lake, raw: TableSource, first: date, last: date, days_per_load: int = 1
) -> Days:
    """Load a range in ascending order from its first incomplete date and return the dates loaded.

    To resume, call again with the same range. All dates after the incomplete one are loaded, even
    if already complete, because an id that occurs on several dates stays on the one loaded last.
    A larger `days_per_load` gives a chunked backfill that can resume after a failure.

    Extracts are not partitioned by date, so reading one day scans their full history. Small loads
    therefore share a scratch copy of their dates. Only the first load cleans the roster.
    """
    incomplete_days = Days.between(first, last) - loaded_days(lake)
    days_to_load = (
        Days.between(incomplete_days.first, last) if incomplete_days else NO_DAYS
    )
    chunks = batched(days_to_load, days_per_load)
    sources = SOURCE_TABLES
    use_scratch = isinstance(raw, Extracts) and days_per_load <= MAX_DAYS_PER_COPY
    for chunk_group in batched(
        chunks, MAX_DAYS_PER_COPY // days_per_load if use_scratch else 1
    ):
        with (
            read_once(raw, Days.of(chain(*chunk_group)))
            if use_scratch
            else nullcontext(raw)
        ) as raw_source:
            for chunk in chunk_group:
                load_days(lake, raw_source, Days.of(chunk), sources)
                sources = DATED_SOURCES
    return days_to_load


def load_days(
    lake: Lake, raw: TableSource, days: Days, sources: Sequence[Table] = SOURCE_TABLES
) -> None:
    """Clean and load `days`, marking them incomplete until all seven tables are written.

    Tables not listed in `sources` are loaded from the trusted layer without being cleaned again.
    """
    source_dfs = read_tables(raw, sources, days)
    set_loaded_days(lake, loaded_days(lake) - days)
    log.info("Cleaning %s", days)
    clean_task = partial(
        clean_tables, lake, Frames(lake.spark, source_dfs), days, sources
    )
    run_concurrently(
        lake.spark,
        [clean_task, partial(note_deliveries, lake, source_dfs.values(), days)],
    )
    log.info("Loading %s", days)
    load_star_schema(lake, lake.trusted, days)
    set_loaded_days(lake, loaded_days(lake) | days)
