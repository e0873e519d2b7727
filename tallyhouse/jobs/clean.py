"""Raw to trusted: clean the source tables and quarantine rejected records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.operators.cleaning import clean, is_typed
from tallyhouse.operators.frames import latest, union_all, union_tables
from tallyhouse.operators.rejects import find_rejected_lines, find_rejected_rows
from tallyhouse.operators.sieve import sifted_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Exports, split_lines
from tallyhouse.tables import (
    DATED_SOURCES,
    REJECTED_LINES,
    REJECTED_ROWS,
    SOURCE_TABLES,
    Table,
    TableSource,
)


def clean_tables(
    lake: Lake,
    raw: TableSource,
    days: Days = ALL_DAYS,
    sources: Sequence[Table] = SOURCE_TABLES,
) -> None:
    """Clean each source table (default: all five) for `days`, using its own key and schema."""
    run_concurrently(
        lake.spark, (partial(clean_table, lake, raw, t, days) for t in sources)
    )


def clean_table(
    lake: Lake, raw: TableSource, table: Table, days: Days = ALL_DAYS
) -> None:
    """Clean one table for `days` and write it to the trusted layer.

    A partition with raw rows is overwritten, even if all of them are rejected. A partition without
    raw rows is skipped, so archiving raw data does not delete the matching trusted partition.
    """
    raw_df = raw.read(table, days)
    if table.day_column is None:
        lake.trusted.whole(table).replace(clean(raw_df, table))
        return
    trusted_table = lake.trusted.daily(table)
    if trusted_table.days() & days:
        days = Days.found_in(raw_df, table.day_column)
    # `sifted_latest` scans its input three times, so untyped input would be parsed three times.
    trusted_table.replace(
        clean(raw_df, table, sifted_latest if is_typed(raw_df, table) else latest), days
    )


def quarantine_rows(lake: Lake, extracts: Extracts) -> None:
    """Quarantine the dated extract rows rejected by cleaning, with the rejection reason."""
    rejected_df = _build_and_union(
        lake, DATED_SOURCES, lambda t: find_rejected_rows(extracts.read(t), t)
    )
    lake.quarantine.whole(REJECTED_ROWS).replace(rejected_df)


def quarantine_lines(lake: Lake, lines: DataFrame) -> None:
    """Quarantine the export lines in `lines` rejected by cleaning, with the rejection reason."""
    rejected_df = _build_and_union(
        lake, SOURCE_TABLES, lambda t: find_rejected_lines(split_lines(lines, t), t)
    )
    unknown_table_df = lines.where(
        ~col("table_name").isin([table.name for table in SOURCE_TABLES])
    )
    dfs = [rejected_df, unknown_table_df.withColumn("reason", lit("malformed"))]
    lake.quarantine.whole(REJECTED_LINES).replace(union_all(dfs))


def quarantine_exports(lake: Lake, exports: Exports) -> None:
    """Quarantine the CSV export records rejected by cleaning, with the rejection reason."""
    rejected_df = _build_and_union(
        lake, SOURCE_TABLES, lambda t: find_rejected_lines(exports.scan(t), t)
    )
    lake.quarantine.whole(REJECTED_LINES).replace(rejected_df)


def _build_and_union(
    lake: Lake, tables: Sequence[Table], build: Callable[[Table], DataFrame]
) -> DataFrame:
    dfs = run_concurrently(lake.spark, (partial(build, table) for table in tables))
    return union_tables(dict(zip(tables, dfs)))
